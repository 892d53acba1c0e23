"""Sliding-window SimHash fingerprints (Charikar, 2002) with multi-index hashing for lookup (Norouzi et al., 2012)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

from txnrisk.llm.kernels.ragged import (
    sizes_to_offsets,
    distinct,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)
from txnrisk.llm.kernels.words import TokenizedTexts, mix, rolling_hashes
from txnrisk.ml.batches import register_pickle_by_value

# Items of similar length share a window size, so that a text is fingerprinted only a few times.
_WINDOW_SIZES = sorted({round(255 / 1.25**step) for step in range(26)})
_SLAB_WORDS = 1 << 15
_MAX_PAIRS = 1 << 20


class PrefixBitCounts:
    """Prefix sums of each of the 64 bit positions over a sequence of word hashes.

    Eight counters are packed into each integer. They overflow into each other, but the carries cancel
    out in the difference of two prefixes as long as these are at most 255 words apart.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._prefixes = np.zeros((len(words) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=self._prefixes[1:],
        )

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of ``window_size`` words."""
        counts = (self._prefixes[window_size:] - self._prefixes[:-window_size]).view(
            np.uint8
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    With more than ``radius / 2`` blocks, at least one block of a matching pair differs in at most one bit. Each
    block is therefore indexed under its own value and all single-bit flips, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        num_blocks = radius // 2 + 1
        self._bits = min(64 // num_blocks, 16)
        flip_masks = np.array([0, *(1 << bit for bit in range(self._bits))])
        self._tables = []
        for block in range(num_blocks):
            keys = (self._block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=1 << self._bits)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    postings,
                )
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (query indices, fingerprint indices) within the radius. Pairs are not deduplicated."""
        for block, (occupied, bounds, postings) in enumerate(self._tables):
            keys = self._block(queries, block)
            hits = np.flatnonzero(occupied.take(keys))
            starts = bounds[keys[hits]]
            sizes = bounds[keys[hits] + 1] - starts
            for chunk in chunk_by_size(sizes, _MAX_PAIRS):
                query_idx = np.repeat(hits[chunk], sizes[chunk])
                entry_idx = postings[concat_ranges(starts[chunk], sizes[chunk])]
                in_radius = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints.take(entry_idx)
                    )
                    <= self._radius
                )
                if in_radius.any():
                    yield query_idx[in_radius], entry_idx[in_radius]

    def _block(self, fingerprints: np.ndarray, block: int) -> np.ndarray:
        return fingerprints.view(np.int64) >> block * self._bits & (1 << self._bits) - 1


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item's word hashes and shingle weights. Shingles missing from ``weights`` default to 1."""

    item_id: int | None
    words: np.ndarray
    weights: Mapping[int, float]


class ShingleBags:
    """Weighted shingle multisets of the benchmark items, for vectorized comparison with passages."""

    def __init__(self, items: Sequence[BenchmarkItem], shingle_size: int) -> None:
        bags = [
            np.unique(rolling_hashes(item.words, shingle_size), return_counts=True)
            for item in items
        ]
        item_shingles = [
            (item, shingles.view(np.int64).tolist())
            for item, (shingles, _) in zip(items, bags)
        ]
        item_idx = parent_indices(
            sizes_to_offsets([len(shingles) for _, shingles in item_shingles])
        )
        shingles, self._repeats = map(np.concatenate, zip(*bags))
        self._entries = pd.Index(self._keys(item_idx, shingles))
        self._weights = np.array(
            [
                item.weights.get(shingle, 1.0)
                for item, hashes in item_shingles
                for shingle in hashes
            ]
        )
        self._totals = np.bincount(item_idx, self._weights * self._repeats)

    def similarity(
        self, item_idx: np.ndarray, shingles: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the weighted Jaccard similarity between each item in ``item_idx`` and its passage's shingles."""
        passage_idx = parent_indices(bounds)
        entry_idx = self._entries.get_indexer(
            self._keys(item_idx[passage_idx], shingles)
        )
        unmatched_counts = np.bincount(
            passage_idx[entry_idx < 0], minlength=len(item_idx)
        )
        matches = np.sort(passage_idx[entry_idx >= 0] << 32 | entry_idx[entry_idx >= 0])
        counts = np.diff(run_offsets(matches))
        unique_matches = matches[run_offsets(matches)[:-1]]
        passage_idx, entry_idx = unique_matches >> 32, unique_matches.astype(np.int32)
        overlap = np.minimum(counts, self._repeats[entry_idx])
        intersection, excess = (
            np.bincount(passage_idx, self._weights[entry_idx] * n, len(item_idx))
            for n in (overlap, counts - overlap)
        )
        return intersection / (self._totals[item_idx] + excess + unmatched_counts)

    def best_parts(
        self,
        item_idx: np.ndarray,
        shingles: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
    ) -> tuple:
        """Return the start and size of each segment's best span. Every segment must share a shingle with its item.

        A span matches if its shared weight, minus ``threshold`` per unmatched shingle, reaches ``threshold``
        times the item's total weight. The maximum-sum subarray is therefore the span to verify.
        """
        segment_idx = parent_indices(bounds)
        entry_idx = self._entries.get_indexer(
            self._keys(item_idx[segment_idx], shingles)
        )
        positions = np.flatnonzero(entry_idx >= 0)
        segment_idx = segment_idx[positions]
        weights = self._weights[entry_idx[positions]]
        sizes = np.diff(run_offsets(segment_idx))
        positions -= bounds[segment_idx]
        inclusive_sum = pd.Series(weights).groupby(segment_idx).cumsum() - threshold * (
            positions - concat_ranges(0, sizes)
        )
        exclusive_sum = inclusive_sum - weights
        running_min = exclusive_sum.groupby(segment_idx).cummin()
        last = (
            (inclusive_sum - running_min)
            .groupby(segment_idx)
            .idxmax()
            .to_numpy(np.int64)
        )
        first = np.maximum.accumulate(
            np.arange(len(positions)) * (exclusive_sum == running_min).to_numpy()
        )[last]
        return positions[first], positions[last] + 1 - positions[first]

    @staticmethod
    def _keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        return shingles ^ mix(item_idx.astype(np.uint64))


class AnchorIndex:
    """Prefix-filter index of each item's highest-weight shingles (anchors).

    Enough anchors are indexed that a passage containing none of them cannot reach the threshold.
    """

    def __init__(
        self, items: Sequence[BenchmarkItem], shingle_size: int, threshold: float
    ) -> None:
        anchors = []
        for i, item in enumerate(items):
            shingles = rolling_hashes(item.words, shingle_size)
            weights = np.array(
                [
                    item.weights.get(shingle, 1.0)
                    for shingle in shingles.view(np.int64).tolist()
                ]
            )
            order = np.argsort(weights, kind="stable")
            # The tolerance prevents rounding error from dropping an anchor exactly at the threshold.
            offsets = order[
                np.cumsum(weights[order]) >= (threshold - 1e-9) * weights.sum()
            ]
            anchors.append((shingles[offsets], np.full(len(offsets), i), offsets))
        shingles, item_idx, offsets = map(np.concatenate, zip(*anchors))
        order = np.argsort(shingles)
        self._numbers = item_idx[order]
        self._offsets = offsets[order]
        self._bounds = run_offsets(shingles[order])
        self._shingles = pd.Index(shingles[order][self._bounds[:-1]])

    def matches(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of anchor matches as (positions in ``shingles``, item indices, offsets within the items)."""
        entry_idx = self._shingles.get_indexer(shingles)
        hits = np.flatnonzero(entry_idx >= 0)
        starts = self._bounds[entry_idx[hits]]
        sizes = self._bounds[entry_idx[hits] + 1] - starts
        for chunk in chunk_by_size(sizes, _MAX_PAIRS):
            anchor_idx = concat_ranges(starts[chunk], sizes[chunk])
            yield np.repeat(hits[chunk], sizes[chunk]), self._numbers[
                anchor_idx
            ], self._offsets[anchor_idx]


class BenchmarkMatcher:
    """Finds passages that are near-duplicates of benchmark items.

    An item's window size is roughly the length of its shortest span that could reach the threshold, and windows
    are indexed at every offset. A text containing such a span verbatim therefore always becomes a candidate.
    Edits can push every window's fingerprint outside the radius, so anchor matches also generate candidates.
    An item or text shorter than a shingle is treated as a single shingle and requires an exact match.
    """

    def __init__(
        self,
        items: Sequence[BenchmarkItem],
        shingle_size: int,
        threshold: float,
        radius: int,
    ) -> None:
        self._shingle_words = shingle_size
        self._threshold = threshold
        self._bags = ShingleBags(items, shingle_size)
        self._ids = [item.item_id for item in items]
        self._lengths = np.array([len(item.words) for item in items])
        self._anchors = AnchorIndex(items, shingle_size, threshold)
        windows_by_size = defaultdict(list)
        self._short = defaultdict(list)
        for i, item in enumerate(items):
            if len(item.words) < shingle_size:
                self._short[item.words.tobytes()].append(i)
                continue
            min_match_words = (
                math.ceil(threshold * (len(item.words) - shingle_size + 1))
                + shingle_size
                - 1
            )
            window_size = max(size for size in _WINDOW_SIZES if size <= min_match_words)
            fingerprints = PrefixBitCounts(item.words).fingerprints(window_size)
            windows_by_size[window_size].append(
                (
                    fingerprints,
                    np.full(len(fingerprints), i),
                    np.arange(len(fingerprints)),
                )
            )
        self._indexes = {}
        for window_size, windows in windows_by_size.items():
            fingerprints, item_idx, offsets = map(np.concatenate, zip(*windows))
            self._indexes[window_size] = (
                HammingIndex(fingerprints, radius),
                item_idx,
                offsets,
            )

    def find(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return, for each text, the best passage per matching item as (item id, start, end, similarity)."""
        tokenized = TokenizedTexts.normalized(texts)
        hashes = tokenized.hashes()
        bounds = tokenized.bounds
        best = [{} for _ in texts]
        for row in np.flatnonzero(np.diff(bounds) < self._shingle_words):
            text_hashes = hashes[bounds[row] : bounds[row + 1]]
            best[row] = {
                item: [-1.0, 0, len(text_hashes)]
                for item in self._short.get(text_hashes.tobytes(), ())
            }
        for text_idx, item_idx, starts, sizes, similarity in self._passages(
            hashes, bounds
        ):
            ends = starts + sizes + self._shingle_words - 1
            columns = (
                text_idx,
                item_idx,
                -similarity,
                starts - bounds[text_idx],
                ends - bounds[text_idx],
            )
            for row, item, *passage in zip(
                *(column[similarity >= self._threshold].tolist() for column in columns)
            ):
                best[row][item] = min(best[row].get(item, passage), passage)
        return [
            [
                (self._ids[item], *span, -neg_score)
                for item, (neg_score, *span) in matches.items()
            ]
            for matches in best
        ]

    def _passages(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield chunks of passages as (text indices, item indices, starts, shingle counts, exact similarities).

        Each candidate is first scored over a passage of its item's length. A partial match may be a copy with
        truncation or inserted words, so the best span in the surrounding region is verified too.
        """
        shingles = rolling_hashes(hashes, self._shingle_words)

        def clip_to_text(
            text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            span_starts = np.maximum(starts, bounds[text_idx])
            return (
                span_starts,
                np.minimum(ends, bounds[text_idx + 1])
                - span_starts
                - self._shingle_words
                + 1,
            )

        def gather_shingles(
            span_starts: np.ndarray, sizes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return shingles[concat_ranges(span_starts, sizes)], sizes_to_offsets(sizes)

        for candidates in chain(
            self._candidates(hashes, bounds), self._anchored(shingles, bounds)
        ):
            text_idx, item_idx, starts = candidates
            aligned_spans = clip_to_text(
                text_idx, starts, starts + self._lengths[item_idx]
            )
            similarity = self._bags.similarity(
                item_idx, *gather_shingles(*aligned_spans)
            )
            yield text_idx, item_idx, *aligned_spans, similarity

            text_idx, item_idx, starts = candidates[
                :, (similarity > 0) & (similarity < 1)
            ]
            if len(text_idx):
                max_lengths = np.ceil(self._lengths[item_idx] / self._threshold).astype(
                    np.int64
                )
                span_starts, sizes = clip_to_text(
                    text_idx,
                    starts + self._lengths[item_idx] - max_lengths,
                    starts + max_lengths,
                )
                offsets, sizes = self._bags.best_parts(
                    item_idx, *gather_shingles(span_starts, sizes), self._threshold
                )
                span_starts += offsets
                yield text_idx, item_idx, span_starts, sizes, self._bags.similarity(
                    item_idx, *gather_shingles(span_starts, sizes)
                )

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunks of (text index, item index, aligned start word) candidates from SimHash matches."""
        for slab_start in range(0, len(hashes), _SLAB_WORDS):
            bit_counts = PrefixBitCounts(
                hashes[slab_start : slab_start + _SLAB_WORDS + _WINDOW_SIZES[-1]]
            )
            for window_size, (index, item_idx, offsets) in self._indexes.items():
                matches = list(
                    index.within_radius(
                        bit_counts.fingerprints(window_size)[:_SLAB_WORDS]
                    )
                )
                if matches:
                    pairs = distinct(
                        np.concatenate(
                            [
                                query_idx << 32 | entry_idx
                                for query_idx, entry_idx in matches
                            ]
                        )
                    )
                    positions, entry_idx = slab_start + (pairs >> 32), pairs.astype(
                        np.int32
                    )
                    yield from self._aligned(
                        positions,
                        window_size,
                        item_idx[entry_idx],
                        offsets[entry_idx],
                        bounds,
                    )

    def _anchored(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield chunks of (text index, item index, aligned start word) candidates from anchor matches."""
        for positions, item_idx, offsets in self._anchors.matches(shingles):
            yield from self._aligned(
                positions, self._shingle_words, item_idx, offsets, bounds
            )

    def _aligned(
        self,
        positions: np.ndarray,
        size: int,
        item_idx: np.ndarray,
        offsets: np.ndarray,
        bounds: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Convert matches of ``size`` words to deduplicated candidates, dropping any that cross a text boundary."""
        text_idx = np.searchsorted(bounds, positions, side="right") - 1
        candidates = np.stack([text_idx, item_idx, positions - offsets])
        candidates = np.unique(
            candidates[:, positions + size <= bounds[text_idx + 1]], axis=1
        )
        return (
            candidates[:, chunk]
            for chunk in chunk_by_size(self._lengths[candidates[1]], _MAX_PAIRS)
        )


register_pickle_by_value(__name__)
