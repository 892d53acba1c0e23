"""Feature binning, with the bin indices of several features bit-packed into each integer code."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txnrisk.ml.batches import register_pickle_by_value

# Features that share a code are aggregated in one step, in a histogram small enough to fit in the CPU cache.
_CODE_BITS = 12
# Up to this many bounds, a linear scan is no slower than a binary search, which suffers from branch misprediction.
_MAX_COMPARED_BOUNDS = 64


class BinField(NamedTuple):
    """The bit field that stores a feature's bin index in a row's codes, and the feature's number of ``bins``."""

    code: int
    shift: int
    bits: int
    bins: int


@dataclass(frozen=True)
class Binning:
    """Each feature's ascending bin ``bounds`` and its bit field in the codes. Upper bounds are inclusive."""

    bounds: Sequence[np.ndarray]
    fields: Sequence[BinField]
    code_bits: Sequence[int]

    @classmethod
    def fit(cls, sample: np.ndarray, weights: np.ndarray, max_bins: int) -> Binning:
        """Fit up to ``max_bins`` bins per feature, each with roughly equal weight in the sample."""
        bounds = [_bounds(values, weights, max_bins) for values in sample.T]
        fields, code_bits = [], []
        for feature_bounds in bounds:
            bits = len(feature_bounds).bit_length()
            code = next(
                (
                    i
                    for i, used_bits in enumerate(code_bits)
                    if used_bits + bits <= _CODE_BITS
                ),
                len(code_bits),
            )
            if code == len(code_bits):
                code_bits.append(0)
            fields.append(
                BinField(code, code_bits[code], bits, len(feature_bounds) + 1)
            )
            code_bits[code] += bits
        return cls(bounds, fields, code_bits)

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type((1 << max(self.code_bits)) - 1)

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Bin and pack a feature matrix into an array with one row per code and one column per example."""
        codes = np.zeros((len(self.code_bits), len(features)), self.code_type)
        for values, bounds, field in zip(
            features.T, self.bounds, self.fields, strict=True
        ):
            if len(bounds) <= _MAX_COMPARED_BOUNDS:
                bins = len(bounds) - (values.copy() <= bounds[:, None]).view(
                    np.uint8
                ).sum(axis=0, dtype=np.uint8)
            else:
                bins = np.searchsorted(bounds, values)
            codes[field.code] |= bins.astype(codes.dtype) << field.shift
        return codes

    def test(self, feature: int, last_bin: int) -> tuple[int, int, int]:
        """Return a split test ``(code, mask, limit)``. A masked code above the limit means a bin above ``last_bin``."""
        code, shift, bits, _ = self.fields[feature]
        return code, (1 << bits) - 1 << shift, last_bin << shift


def _bounds(sample: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    values, inverse, counts = np.unique(sample, return_inverse=True, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse, weights)).tolist()
    target = stride = cumulative_weights[-1] / max_bins
    split_indices = []
    for i, (current_weight, next_weight) in enumerate(
        zip(cumulative_weights, cumulative_weights[1:])
    ):
        # Avoid wasting the bins skipped by a dominant value on adjacent values that occur only once.
        if counts[i] == 1 and current_weight - target > cumulative_weights[-1] / 4:
            target = current_weight + stride
        elif abs(current_weight - target) < abs(next_weight - target):
            split_indices.append(i)
            target += stride
    return midpoints[split_indices[: max_bins - 1]]


register_pickle_by_value(__name__)
