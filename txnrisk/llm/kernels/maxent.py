"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Tokens are assigned to cells of a square grid with one row per class. Each frequent token has a dedicated cell,
and the remaining tokens are bucketed by suffix into shared cells at the end of the grid:

    P(token | history) = P(class | history) * P(cell | class, history) * P(token | cell, history)

The first two factors are softmaxes over hashed features of the preceding tokens and, as a back-off, of their cells.
The third is a product of binary decisions along a tree path, with one leaf for each token in a shared cell.
With all weights at zero, the model reduces to the smoothed unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pandas as pd

from txnrisk.llm.kernels.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    fixed_size_slices,
)
from txnrisk.llm.kernels.scatter import (
    CACHED_ROWS,
    CACHED_VALUES,
    ScatterAccumulator,
    SlotCounter,
    scatter_add_rows,
    align_to_cache_lines,
    aligned_zeros,
)
from txnrisk.llm.kernels.words import GOLDEN_RATIO_64, TokenizedTexts, mix
from txnrisk.ml.batches import register_pickle_by_value

SMOOTHING = 0.1
# The low bits of a token's key are derived from its suffix and select one of these shared cells.
SHARED_BUCKETS = 256
EOS_KEY = 0

# Lookback distances for each feature: the bigram, the trigram and two skip-grams.
_FEATURE_OFFSETS = ((1,), (1, 2), (2,), (3,))
_MAX_LOOKBACK = 3
# Feature ids, with token features before cell features. Single-position features are ordered by distance.
_SINGLE_TOKENS = (0, 2, 3)
_SINGLE_CELLS = (4, 6, 7)
_PAIRS = (1, 5)
# The merged table grows with the fourth power of the class count. Above this size, fall back to the hashed rows.
_MAX_MERGED_WEIGHTS = 1 << 22
_SUFFIX_BYTES = 2
_COUNT_BITS = 54
_MAX_SCORE = 40
# A node's weight counts twice: it raises the right branch's logit and lowers the left's.
_TREE_NODE_GAIN = 2
# "odds" holds the prior odds of the right branch from smoothed counts, negated if the path branches left.
_TREE_NODE_DTYPE = np.dtype([("hash", np.uint32), ("odds", np.float32)])


def token_keys(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit keys of whitespace-delimited words, with ``EOS_KEY`` after each text, and the text offsets."""
    words = TokenizedTexts(texts, b" \t\n\v\f\r")
    keys = words.hashes() * np.uint64(SHARED_BUCKETS) | words.endings(
        _SUFFIX_BYTES
    ) & np.uint64(SHARED_BUCKETS - 1)
    return np.insert(
        keys.view(np.int64), words.bounds[1:], EOS_KEY
    ), words.bounds + np.arange(len(words.bounds))


@dataclass(frozen=True)
class TokenHistories:
    """Token ``keys`` and 1-based ``cells``, zero-padded before each text. ``places`` holds the token positions."""

    keys: np.ndarray
    cells: np.ndarray
    places: np.ndarray

    def before(self, indices: np.ndarray) -> np.ndarray:
        """Return the positions preceding the tokens at ``indices``, one row per lookback distance starting at 1."""
        return self.places.take(indices) - np.arange(1, _MAX_LOOKBACK + 1)[:, None]


@dataclass(frozen=True)
class TreePaths:
    """Root-to-leaf paths. Path ``i`` is ``depths[i]`` packed 64-bit nodes in ``forks``, starting at ``starts[i]``."""

    starts: np.ndarray
    depths: np.ndarray
    forks: np.ndarray

    def take(self, indices: np.ndarray) -> TreePaths:
        return replace(
            self, starts=self.starts.take(indices), depths=self.depths.take(indices)
        )

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-depth paths as their indices and their nodes, with one row per tree level."""
        order = np.argsort(self.depths, kind="stable")
        for group in np.split(order, run_offsets(self.depths[order])[:-1])[1:]:
            if depth := int(self.depths[group[0]]):
                for chunk in fixed_size_slices(len(group), CACHED_VALUES // depth):
                    nodes = self.forks.take(
                        self.starts.take(group[chunk]) + np.arange(depth)[:, None]
                    )
                    yield group[chunk], nodes.view(_TREE_NODE_DTYPE)


@dataclass(frozen=True)
class TokenTrees:
    """One binary tree per shared cell, where each internal node splits its tokens' smoothed count roughly in half.

    Leaves are sorted by cell, count and tie rank (a token's index among those with the same cell and count), so the
    sizes of these ``groups`` define the trees for the whole vocabulary. ``bounds`` and ``masses`` are prefix sums.
    """

    groups: np.ndarray
    bounds: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(
        cls, suffixes: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> TokenTrees:
        """Build the trees from group sizes summed by suffix and count, adding an out-of-vocabulary leaf per cell."""
        keys = np.concatenate(
            [
                _pack_group_key(suffixes, counts),
                _pack_group_key(np.arange(SHARED_BUCKETS), 0),
            ]
        )
        groups, group_ids = np.unique(keys, return_inverse=True)
        sizes = np.bincount(
            group_ids, np.concatenate([sizes, np.ones(SHARED_BUCKETS)])
        ).astype(np.int64)
        groups = groups[sizes > 0]
        sizes = sizes[sizes > 0]
        masses = np.cumsum(sizes * (groups % (1 << _COUNT_BITS) + SMOOTHING))
        return cls(groups, sizes_to_offsets(sizes), np.concatenate([[0], masses]))

    def roots(self) -> np.ndarray:
        """Return the offsets of each cell's groups."""
        return np.searchsorted(
            self.groups, np.arange(SHARED_BUCKETS + 1) << _COUNT_BITS
        )

    def leaves(
        self, keys: np.ndarray, counts: np.ndarray, tie_ranks: np.ndarray
    ) -> np.ndarray:
        """Return each token's leaf index. Out-of-vocabulary tokens have count 0 and tie rank 0."""
        return (
            self.bounds[np.searchsorted(self.groups, _pack_group_key(keys, counts))]
            + tie_ranks
        )

    def paths(self, leaves: np.ndarray) -> TreePaths:
        """Return the path from the root to each of ``leaves``. A leaf index of -1 gives an empty path."""
        starts = np.zeros(len(leaves), np.int64)
        depths = np.zeros(len(leaves), np.uint8)
        order = np.argsort(leaves)
        nodes = [np.empty(0, np.uint64)]
        start = 0
        for chunk in fixed_size_slices(len(leaves), CACHED_VALUES):
            indices = order[chunk]
            levels = list(self._levels(leaves[indices]))
            chunk_depths = np.zeros(len(indices), np.uint8)
            for level, (active, _) in enumerate(levels):
                chunk_depths[active] = level + 1
            offsets = sizes_to_offsets(chunk_depths)
            nodes.append(np.empty(offsets[-1], np.uint64))
            for level, (active, level_nodes) in enumerate(levels):
                nodes[-1][offsets.take(active) + level] = level_nodes
            starts[indices], depths[indices], start = (
                start + offsets[:-1],
                chunk_depths,
                start + offsets[-1],
            )
        return TreePaths(starts, depths, np.concatenate(nodes))

    def _levels(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the sorted ``leaves`` below each level and their nodes, computing each node once."""
        offsets = self.bounds.astype(np.float64)
        roots = self.roots()
        # Each subtree boundary holds the next leaf index, the cumulative mass and the number of input leaves before it.
        boundaries = np.array(
            [
                offsets[roots],
                self.masses[roots],
                np.searchsorted(leaves, self.bounds[roots]),
            ]
        )
        lower, upper = boundaries[:, :-1], boundaries[:, 1:]
        while len(
            to_split := np.flatnonzero(
                (upper[0] - lower[0] > 1) & (upper[2] > lower[2])
            )
        ):
            lower, upper = lower.take(to_split, axis=1), upper.take(to_split, axis=1)
            (low, low_mass, first), (high, high_mass, last) = lower, upper
            mid = np.rint(
                np.interp((low_mass + high_mass) / 2, self.masses, offsets)
            ).clip(low + 1, high - 1)
            mid_mass = np.interp(mid, offsets, self.masses)
            split = np.searchsorted(leaves, mid.astype(np.int64))
            branches = np.empty((len(to_split), 2), _TREE_NODE_DTYPE)
            branches["hash"].T[:] = mix(mid.astype(np.uint64))
            branches["odds"].T[:] = (
                (high_mass - mid_mass) / (mid_mass - low_mass) * [[-1], [1]]
            )
            boundaries = np.array([mid, mid_mass, split])
            lower, upper = (
                np.stack(sides, axis=2).reshape(3, -1)
                for sides in ((lower, boundaries), (boundaries, upper))
            )
            sizes = (upper[2] - lower[2]).astype(np.int64)
            yield concat_ranges(lower[2].astype(np.int64), sizes), branches.view(
                np.uint64
            ).repeat(sizes)


@dataclass(frozen=True)
class MaxEnt:
    """Model state: the most frequent ``tokens`` by descending ``counts``, smoothed cell counts and hashed weights.

    ``leaves`` holds each token's leaf index in ``trees``, or -1 for a token with a dedicated cell.
    The first prediction caches tables derived from the weights, so do not modify the weights afterwards.
    """

    tokens: pd.Index
    counts: np.ndarray
    leaves: np.ndarray
    masses: np.ndarray
    trees: TokenTrees
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        top_tokens: Sequence[np.ndarray],
        groups: Sequence[np.ndarray],
        num_classes: int,
        num_rows: int,
    ) -> MaxEnt:
        """Create a model with all weights at zero.

        ``top_tokens`` is (tokens, counts, tie ranks). ``groups`` is (suffixes, counts, sizes) over all tokens.
        """
        tokens, counts, tie_ranks = top_tokens
        masses = np.full(num_classes**2, 1e-20)
        num_dedicated = min(len(masses) - SHARED_BUCKETS, len(tokens))
        group_decrements = (
            tokens[:num_dedicated],
            counts[:num_dedicated],
            np.full(num_dedicated, -1),
        )
        trees = TokenTrees.of(*map(np.concatenate, zip(groups, group_decrements)))
        masses[:num_dedicated] = counts[:num_dedicated] + SMOOTHING
        masses[-SHARED_BUCKETS:] = np.diff(trees.masses[trees.roots()])
        leaves = np.concatenate(
            [
                np.full(num_dedicated, -1),
                trees.leaves(
                    tokens[num_dedicated:],
                    counts[num_dedicated:],
                    tie_ranks[num_dedicated:],
                ),
            ]
        )
        weights = np.zeros((num_rows, num_classes), np.float32)
        return cls(
            pd.Index(tokens),
            counts,
            leaves,
            masses.reshape(num_classes, num_classes),
            trees,
            weights,
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in ``tokens`` (-1 if absent) and its cell."""
        token_ids = self.tokens.get_indexer(keys)
        num_dedicated = self.masses.size - SHARED_BUCKETS
        return token_ids, np.where(
            (token_ids >= 0) & (token_ids < num_dedicated),
            token_ids,
            num_dedicated + (keys & SHARED_BUCKETS - 1),
        )

    def in_trees(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the ``token_ids`` that refer to entries of ``tokens`` in a shared cell."""
        return np.flatnonzero(token_ids >= self.masses.size - SHARED_BUCKETS)

    @cached_property
    def paths(self) -> TreePaths:
        """The tree paths of all ``tokens``."""
        return self.trees.paths(self.leaves)

    @cached_property
    def _aligned(self) -> np.ndarray:
        return align_to_cache_lines(self.weights)

    @cached_property
    def softmaxes(self) -> HierarchicalSoftmax:
        return HierarchicalSoftmax(
            self.tokens[: self.masses.size - SHARED_BUCKETS].to_numpy(),
            self.masses,
            self._aligned,
        )

    def log10_chances(self, cells: np.ndarray, histories: TokenHistories) -> np.ndarray:
        """Return each token's partial log10 probability. The caller adds its log10 lift and log10 smoothed count."""
        probs = 1 / self.masses.ravel()[cells]
        for indices, targets, *inputs in self.softmaxes.batches(cells, histories):
            slots = np.arange(len(targets)) * len(self.masses) + targets
            chunks = self.softmaxes.odds(*inputs)
            target_probs = [
                odds.take(slots[chunk] - chunk.start * len(self.masses)) / total
                for chunk, odds, total in chunks
            ]
            np.multiply.at(
                probs, indices, np.concatenate(target_probs, dtype=np.float64)
            )
        return np.log10(probs)

    def log10_lifts(self, leaves: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return each token's log10 lift: P(token | cell, history) over its share of the cell's smoothed count."""
        return self.log10_path_lifts(self.trees.paths(leaves), contexts)

    def log10_path_lifts(self, paths: TreePaths, contexts: np.ndarray) -> np.ndarray:
        """Compute ``log10_lifts`` from precomputed ``paths``."""
        lifts = np.ones(len(paths.depths))
        for indices, nodes in paths.blocks():
            odds = np.abs(nodes["odds"])
            odds_ratios = self.factors(
                self.slots(nodes, contexts.take(indices, axis=1))
            )
            node_lifts = (
                np.where(nodes["odds"] > 0, odds_ratios, 1)
                * (1 + odds)
                / (1 + odds * odds_ratios)
            )
            lifts[indices] = node_lifts.prod(axis=0, dtype=np.float64)
        return np.log10(lifts)

    def slots(self, nodes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return the flat indices of each feature's active weights for a batch of ``nodes``."""
        return _hashes_to_indices(
            contexts[:, None] ^ nodes["hash"].copy(), self.weights.size
        )

    def factors(self, slots: np.ndarray) -> np.ndarray:
        """Return the factor by which each node's active weights multiply the odds of its right branch."""
        scores = _TREE_NODE_GAIN * self._aligned.take(slots, mode="wrap").sum(axis=0)
        return np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))


class HierarchicalSoftmax:
    """A softmax over the classes (id 0) and one softmax over each class's cells (ids starting at 1).

    Single-cell features have low cardinality, so their weight rows are copied into a contiguous table.
    For a dedicated cell, the token's weights are merged into the copy, which saves a lookup.
    ``sources`` maps each merged row to its two hashed rows. The second is -1 for a shared cell.
    """

    def __init__(
        self, dedicated_keys: np.ndarray, masses: np.ndarray, weights: np.ndarray
    ) -> None:
        masses, self._symbols = np.vstack([masses.sum(axis=1), masses]), masses.size + 1
        self._biases = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._weights = self._cell_weights = weights
        self.sources = np.empty((2, 0), np.int64)
        self._merged_symbols = 0
        score_bound = np.abs(self._biases).max() + 2 * len(_FEATURE_OFFSETS) * max(
            weights.max(), -weights.min()
        )
        self._needs_clipping = score_bound > _MAX_SCORE
        self._fetched, self._odds = np.split(
            aligned_zeros(2 * CACHED_ROWS, weights.shape[1]), 2
        )
        if masses.size * _MAX_LOOKBACK * self._symbols <= _MAX_MERGED_WEIGHTS:
            self._merge(np.concatenate([[0], dedicated_keys]).view(np.uint64))

    def batches(self, cells: np.ndarray, histories: TokenHistories) -> Iterator[tuple]:
        """Yield batches of (token indices, targets, softmax ids, single-cell feature rows, other active rows).

        Each token appears in two batches: one for its class and one for its cell.
        """
        classes, columns = np.divmod(cells.astype(np.uint32), self._weights.shape[1])
        # Sort by a bitmask of the distances with unmerged token rows, then by class, whose tokens share most rows.
        unmerged = (histories.cells >= self._merged_symbols).view(np.uint8)
        bitmasks = sum(
            np.roll(unmerged, bit + 1) << bit for bit in range(_MAX_LOOKBACK)
        ).take(histories.places)
        order = np.lexsort((classes.astype(np.uint16), bitmasks))
        for start, end in pairwise(run_offsets(bitmasks[order])):
            unmerged_ids = [
                feature_id
                for bit, feature_id in enumerate(_SINGLE_TOKENS)
                if bitmasks[order[start]] >> bit & 1
            ]
            for indices in np.array_split(
                order[start:end], -((start - end) // CACHED_VALUES)
            ):
                positions = histories.before(indices)
                class_ids = classes.take(indices).astype(np.int64)
                history = histories.keys.take(positions), histories.cells.take(
                    positions
                ).astype(np.uint64)
                hashes = _hash_features([*_PAIRS, *unmerged_ids], *history)
                for targets, softmax_ids in (class_ids, np.zeros_like(class_ids)), (
                    columns[indices],
                    class_ids + 1,
                ):
                    yield indices, targets, softmax_ids, self._cell_rows(
                        history, softmax_ids
                    ), self._rows(hashes, softmax_ids)

    def odds(
        self, softmax_ids: np.ndarray, cell_rows: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (slice, unnormalised probabilities, row sums) for each chunk of a batch.

        The probability buffer is reused, so each chunk overwrites the previous one.
        """
        for chunk in fixed_size_slices(len(softmax_ids), CACHED_ROWS):
            size = len(softmax_ids[chunk])
            scores = self._biases.take(softmax_ids[chunk], 0, self._odds[:size], "clip")
            buffer = self._fetched[:size]
            for table, feature_rows in (self._cell_weights, cell_rows), (
                self._weights,
                rows,
            ):
                for active_rows in feature_rows[:, chunk]:
                    scores += table.take(active_rows, 0, buffer, "clip")
            if self._needs_clipping:
                scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
            np.exp(scores, out=scores)
            yield chunk, scores, np.einsum("ij->i", scores)

    def priors(self) -> np.ndarray:
        """Return each softmax's distribution when all weights are zero."""
        odds = np.exp(self._biases.clip(-_MAX_SCORE, _MAX_SCORE))
        return odds / odds.sum(axis=1, keepdims=True)

    def _merge(self, keys: np.ndarray) -> None:
        history = [keys] * _MAX_LOOKBACK, [
            np.arange(self._symbols, dtype=np.uint64)
        ] * _MAX_LOOKBACK
        softmax_ids = np.arange(len(self._biases))[:, None, None]
        sources = np.full((2, len(softmax_ids), _MAX_LOOKBACK, self._symbols), -1)
        sources[0] = self._rows(_hash_features(_SINGLE_CELLS, *history), softmax_ids)
        sources[1, ..., : len(keys)] = self._rows(
            _hash_features(_SINGLE_TOKENS, *history), softmax_ids
        )
        self.sources, self._merged_symbols = sources.reshape(2, -1), len(keys)
        self._cell_weights = aligned_zeros(sources[0].size, self._weights.shape[1])
        for merged, cell_rows, token_rows in zip(
            self._cell_weights.reshape(*sources[0].shape, -1), *sources
        ):
            merged[:] = self._weights.take(cell_rows, axis=0)
            merged[:, : len(keys)] += self._weights.take(
                token_rows[:, : len(keys)], axis=0
            )

    def _cell_rows(
        self, history: tuple[np.ndarray, np.ndarray], softmax_ids: np.ndarray
    ) -> np.ndarray:
        if not self._merged_symbols:
            return self._rows(_hash_features(_SINGLE_CELLS, *history), softmax_ids)
        return (
            softmax_ids * _MAX_LOOKBACK + np.arange(_MAX_LOOKBACK)[:, None]
        ) * self._symbols + history[1].view(np.int64)

    def _rows(self, hashes: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        return _hashes_to_indices(
            hashes + softmax_ids.view(np.uint64) * GOLDEN_RATIO_64 >> 32,
            len(self._weights),
        )


class FeatureCounts:
    """Accumulates the observed and model-expected feature counts for each weight."""

    def __init__(self, model: MaxEnt) -> None:
        (num_rows, num_columns), num_merged = (
            model.weights.shape,
            model.softmaxes.sources.shape[1],
        )
        # Counts for merged rows are stored after the hashed rows and added to their source rows in ``finish``.
        self._model = model
        self._first_cell_row = num_rows if num_merged else 0
        self._observed = SlotCounter(num_rows + num_merged, num_columns)
        self._expected = ScatterAccumulator(num_rows + num_merged, num_columns)
        self._chances = aligned_zeros(CACHED_VALUES, num_columns)
        # With all weights at zero, predictions ignore the history, so counting row accesses per softmax is enough.
        self._visits = (
            None
            if model.weights.any()
            else SlotCounter(num_rows + num_merged, num_columns + 1)
        )

    def add_cells(self, cells: np.ndarray, histories: TokenHistories) -> None:
        """Accumulate counts for the class and cell softmaxes."""
        for _, targets, softmax_ids, cell_rows, rows in self._model.softmaxes.batches(
            cells, histories
        ):
            active_rows = np.concatenate([cell_rows + self._first_cell_row, rows])
            self._observed.add_columns(active_rows, targets)
            if self._visits:
                self._visits.add_columns(active_rows, softmax_ids)
                continue
            probs = self._chances[: len(targets)]
            for chunk, odds, total in self._model.softmaxes.odds(
                softmax_ids, cell_rows, rows
            ):
                np.einsum("ij,i->ij", odds, 1 / total, out=probs[chunk])
            self._expected.add_repeated_rows(active_rows[: len(cell_rows)], probs)
            self._expected.add_scattered_rows(rows, probs)

    def add_paths(self, paths: TreePaths, contexts: np.ndarray) -> None:
        """Accumulate counts of right branches at the nodes along ``paths``."""
        for indices, nodes in paths.blocks():
            odds = np.abs(nodes["odds"])
            slots = self._model.slots(nodes, contexts.take(indices, axis=1))
            if not self._visits:
                odds *= self._model.factors(slots)
            self._observed.add(
                slots.reshape(len(slots), -1).compress(
                    (nodes["odds"] > 0).ravel(), axis=1
                )
            )
            self._expected.add(slots, odds / (1 + odds))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed and expected counts for the flattened weights. Call once, after adding all events."""
        observed = self._observed.counts()
        expected = self._expected.sums()
        num_rows = len(self._model.weights)
        if self._visits:
            visits = self._visits.counts()
            priors = self._model.softmaxes.priors().astype(np.float64)
            for chunk in fixed_size_slices(len(visits), CACHED_VALUES // len(priors)):
                expected[chunk] += visits[chunk] @ priors
        visited = observed[num_rows:].any(axis=1)
        for sources in self._model.softmaxes.sources:
            merged = np.flatnonzero(visited & (sources >= 0))
            for table, chunk in product(
                (observed, expected), fixed_size_slices(len(merged), CACHED_ROWS)
            ):
                scatter_add_rows(
                    table,
                    sources[None, merged[chunk]],
                    table.take(num_rows + merged[chunk], axis=0),
                )
        return observed[:num_rows].ravel(), expected[:num_rows].ravel()


def history_features(
    keys: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> TokenHistories:
    """Build the token and cell histories used for feature hashing, with zero padding before each text."""
    positions = np.arange(len(keys)) + _MAX_LOOKBACK * (parent_indices(offsets) + 1)
    size = len(keys) + _MAX_LOOKBACK * len(offsets)
    histories = TokenHistories(
        np.zeros(size, np.uint64), np.zeros(size, np.uint32), positions
    )
    histories.keys[positions], histories.cells[positions] = (
        keys.view(np.uint64),
        cells.astype(np.uint32) + 1,
    )
    return histories


def tree_contexts(histories: TokenHistories, indices: np.ndarray) -> np.ndarray:
    """Return the tree contexts of the tokens at ``indices``: a 32-bit hash per feature of the preceding tokens."""
    contexts = np.empty((len(_FEATURE_OFFSETS), len(indices)), np.uint32)
    for chunk in fixed_size_slices(len(indices), CACHED_VALUES):
        contexts[:, chunk] = _hash_features(
            range(len(_FEATURE_OFFSETS)),
            histories.keys.take(histories.before(indices[chunk])),
        )
    return contexts


def _hash_features(
    feature_ids: Sequence[int], *history: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row of hashes per feature. ``history`` holds the preceding keys and cells, one row per distance."""
    rows = []
    for feature_id in feature_ids:
        source, template = divmod(feature_id, len(_FEATURE_OFFSETS))
        hashes = np.full(1, feature_id + 1, np.uint64)
        for distance in _FEATURE_OFFSETS[template]:
            hashes = mix(hashes * GOLDEN_RATIO_64 + history[source][distance - 1])
        rows.append(hashes)
    return np.array(rows)


def _hashes_to_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map 32-bit hashes to indices in ``[0, size)``."""
    indices = hashes.astype(np.uint64)
    indices *= size
    indices >>= 32
    return indices.view(np.int64)


def _pack_group_key(keys: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    return (keys & SHARED_BUCKETS - 1) << _COUNT_BITS | counts


register_pickle_by_value(__name__)
