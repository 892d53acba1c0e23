"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs a pair's rank (high bits) and position (low bits), and each node holds the minimum of its children,
so the root identifies the leftmost lowest-rank pair. A merge updates three leaves, each in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from txnrisk.llm.kernels.ragged import sizes_to_offsets, concat_ranges
from txnrisk.ml.batches import register_pickle_by_value

# Sentinel token id for padding and for positions that were merged into their left neighbour.
_DELETED = -1
_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
# Trees up to this width use the vectorised path, which applies one merge per piece at each step.
_MAX_SHARED_WIDTH = 128


class MergeTable:
    """Maps pairs of token ids, ordered by rank, to their merged token id."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._results = np.array(list(merges.values()), np.int64)

    def apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece until none remain, and return the resulting tokens and offsets."""
        tokens = tokens.astype(np.int64)
        sizes = np.diff(offsets)
        # Each tree is strictly wider than its piece, so padding always separates adjacent pieces.
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            pieces = np.flatnonzero(widths == width)
            token_indices = concat_ranges(offsets[pieces], sizes[pieces])
            leaf_indices = concat_ranges(width * np.arange(len(pieces)), sizes[pieces])
            padded = np.full(width * len(pieces), _DELETED)
            padded[leaf_indices] = tokens[token_indices]
            merge = (
                self._merge_side_by_side
                if width <= _MAX_SHARED_WIDTH
                else self._merge_one_by_one
            )
            tokens[token_indices] = merge(padded, self._plant(padded, width))[
                leaf_indices
            ]
        return (
            tokens[tokens != _DELETED].astype(np.int32),
            sizes_to_offsets(tokens != _DELETED)[offsets],
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            self._pairs.get_indexer(left << 32 | right) & _NO_RANK
        ) << 32 | positions

    def _plant(self, tokens: np.ndarray, width: int) -> list[np.ndarray]:
        """Build one segment tree per ``width`` tokens and return their combined levels, from leaves to roots."""
        levels = [self._leaves(tokens, np.roll(tokens, -1), np.arange(len(tokens)))]
        for _ in range(width.bit_length() - 1):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return levels

    def _merge_side_by_side(
        self, tokens: np.ndarray, levels: list[np.ndarray]
    ) -> np.ndarray:
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.roll(np.arange(len(tokens)), 1)
        roots = levels[-1]
        while len(roots := roots[roots >> 32 != _NO_RANK]):
            left_pos = roots & _POSITION_MASK
            before = prev_pos[left_pos]
            right_pos = next_pos[left_pos]
            after = next_pos[right_pos]
            merged = self._results[roots >> 32]
            tokens[left_pos], tokens[right_pos], next_pos[left_pos], prev_pos[after] = (
                merged,
                _DELETED,
                after,
                left_pos,
            )
            levels[0][before] = self._leaves(tokens[before], merged, before)
            levels[0][left_pos] = self._leaves(merged, tokens[after], left_pos)
            levels[0][right_pos] = _NO_RANK << 32
            changed = np.column_stack([before, left_pos, right_pos]).ravel()
            values = levels[0][changed]
            for children, parents in pairwise(levels):
                values = np.minimum(values, children[changed ^ 1])
                changed >>= 1
                parents[changed] = values
            roots = values[1::3]
        return tokens

    def _merge_one_by_one(
        self, padded: np.ndarray, tree_levels: list[np.ndarray]
    ) -> np.ndarray:
        """Apply merges with scalar operations, for pieces too long and too few to benefit from vectorisation."""
        tokens = memoryview(padded)
        levels = [memoryview(level) for level in tree_levels]
        next_pos = memoryview(np.arange(1, len(tokens) + 1))
        prev_pos = memoryview(np.arange(-1, len(tokens) - 1))
        ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        level_pairs = list(pairwise(levels))

        def update_leaf(position: int, left: int, right: int) -> None:
            levels[0][position] = value = (
                ranks.get(left << 32 | right, _NO_RANK) << 32 | position
            )
            for children, parents in level_pairs:
                value = min(value, children[position ^ 1])
                position >>= 1
                if parents[position] == value:
                    return
                parents[position] = value

        for tree in range(len(levels[-1])):
            while (root := levels[-1][tree]) >> 32 != _NO_RANK:
                left_pos = root & _POSITION_MASK
                before = prev_pos[left_pos]
                right_pos = next_pos[left_pos]
                after = next_pos[right_pos]
                merged = int(self._results[root >> 32])
                (
                    tokens[left_pos],
                    tokens[right_pos],
                    next_pos[left_pos],
                    prev_pos[after],
                ) = (merged, _DELETED, after, left_pos)
                update_leaf(right_pos, _DELETED, _DELETED)
                if tokens[before] != _DELETED:
                    update_leaf(before, tokens[before], merged)
                update_leaf(left_pos, merged, tokens[after])
        return padded


register_pickle_by_value(__name__)
