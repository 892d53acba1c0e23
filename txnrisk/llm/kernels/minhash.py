"""MinHash signatures, Bayesian candidate pruning (Satuluri and Parthasarathy, 2012), and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from txnrisk.llm.kernels.collisions import binomial_quantile
from txnrisk.llm.kernels.ragged import (
    sizes_to_offsets,
    distinct,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)
from txnrisk.llm.kernels.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    mix,
    rolling_hashes,
)
from txnrisk.ml.batches import register_pickle_by_value

# A tile is either a self-join of one block or a cross join of a left and a right block.
ALONE, LEFT, RIGHT = 0, 1, 2

_VALUES_PER_STEP = 32
_MAX_PAIRS = 1 << 15
_MAX_COLUMNS = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Near-duplicates have a word-shingle Jaccard similarity of at least ``threshold``.

    Two texts are a candidate pair if they match on any of ``bands`` bands of ``band_values`` MinHash values. A
    pair is pruned once its posterior probability of reaching the threshold falls below ``tolerance``. With the
    defaults, the combined false negative rate is about 5 per million at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes and their per-text offsets.

        A short text produces one shingle, hashed from its words or, if it has none, from its raw bytes.
        """
        words = TokenizedTexts.normalized(texts)
        lengths = np.diff(words.bounds)
        offsets = sizes_to_offsets(np.maximum(lengths, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = words.hashes()
        for text_id in np.flatnonzero(lengths == 0):
            padded[offsets[text_id]] = int.from_bytes(
                blake2b(texts[text_id], digest_size=8).digest()
            )
        counts = np.diff(offsets) - self.shingle_words + 1
        return rolling_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ], sizes_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 16-bit MinHash values per text."""
        odd_hashes = (mix(shingles) >> 32).astype(np.uint32) | 1
        seeds = (
            np.arange(1, self.bands * self.band_values + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        minima = [
            np.minimum.reduceat(odd_hashes * factor, offsets[:-1])
            for factor in mix(seeds).astype(np.uint32) | 1
        ]
        return mix(np.column_stack(minima).astype(np.uint64)).astype(np.uint16)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs by comparing their signatures incrementally, and return the remaining pairs.

        Under a uniform prior, the probability of reaching the threshold t after m matches in n values equals
        the probability of at most m successes in n + 1 trials with success probability t.
        """
        matches = np.zeros(len(left), np.int32)
        for start in range(0, signatures.shape[1], _VALUES_PER_STEP):
            values = np.ascontiguousarray(
                signatures[:, start : start + _VALUES_PER_STEP]
            )
            equal = values.take(left, axis=0) == values.take(right, axis=0)
            matches += np.einsum("ij->i", equal.view(np.uint8))
            is_candidate = matches >= binomial_quantile(
                start + values.shape[1] + 1, self.threshold, self.tolerance
            )
            is_candidate |= matches == start + values.shape[1]
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def exact_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity for pairs of texts within a tile.

    Intersection sizes come from multiplying the incidence matrix of shared shingles by its transpose.
    """
    num_texts = len(offsets) - 1
    entries = distinct(
        np.unique(shingles, return_inverse=True)[1] * num_texts
        + parent_indices(offsets)
    )
    text_ids = entries % num_texts
    doc_freqs = np.diff(run_offsets(entries // num_texts))
    sizes = np.bincount(text_ids, minlength=num_texts)
    text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros(len(left))
    for start in range(0, len(column_offsets) - 1, _MAX_COLUMNS):
        chunk_offsets = column_offsets[start : start + _MAX_COLUMNS + 1]
        incidence = np.zeros((num_texts, len(chunk_offsets) - 1), np.float32)
        incidence[
            text_ids[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        intersections += (incidence @ incidence.T)[left, right]
    return intersections / (sizes[left] + sizes[right] - intersections)


def iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no tile is split across tables. Input must be sorted by ``tile``."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [batch] if pending is None else [*pending.to_batches(), batch]
        )
        last_tile_start = run_offsets(table["tile"].to_numpy())[-2]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:]
    if pending is not None:
        yield pending


def tile_pairs(
    tiles: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs to compare within each tile. Rows must be sorted by tile and side."""
    offsets = run_offsets(tiles)
    ends = offsets[1:][parent_indices(offsets)]
    right_counts = np.add.reduceat(sides == RIGHT, offsets[:-1], dtype=np.int64)[
        parent_indices(offsets)
    ]
    rows = np.arange(len(tiles))
    num_pairs = np.select(
        [sides == ALONE, sides == LEFT], [ends - rows - 1, right_counts]
    )
    for chunk in chunk_by_size(num_pairs, _MAX_PAIRS):
        yield np.repeat(rows[chunk], num_pairs[chunk]), concat_ranges(
            ends[chunk] - num_pairs[chunk], num_pairs[chunk]
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Each row points directly to the lowest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


register_pickle_by_value(__name__)
