"""Executor-side conversion between Arrow batches of equal-length vectors and NumPy arrays."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they ship with the tasks that call them.

    Executors then need only NumPy and PyArrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector. Null entries become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_finite_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert like ``to_matrix``, but reject missing or infinite values, which training cannot handle."""
    matrix = to_matrix(vectors)
    if not np.isfinite(matrix).all():
        raise ValueError("Model inputs must not be null, NaN or infinite")
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def weighted_sum(
    vectors: Column | str, weights: Sequence[float], intercept: float
) -> Column:
    """Return ``intercept`` plus the dot product of each vector and ``weights``, or null if an entry is missing.

    Uses a vectorized UDF, since a single expression with one term per entry is several times slower.
    """

    @F.arrow_udf("double")
    def weighted_sum_udf(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        entries = batch.flatten()
        is_null = sizes < len(weights)
        indices = (np.cumsum(sizes) - sizes)[~is_null] + np.arange(len(weights))[
            :, None
        ]
        terms = (
            entries.to_numpy(zero_copy_only=False).take(indices)
            * np.array(weights)[:, None]
        )
        sums = np.zeros(len(batch))
        sums[~is_null] = _pairwise_sum([intercept, *terms])
        if entries.null_count:
            is_null[~is_null] = (
                entries.is_null()
                .to_numpy(zero_copy_only=False)
                .take(indices)
                .any(axis=0)
            )
        return pa.array(sums, mask=is_null)

    return weighted_sum_udf(vectors)


def _pairwise_sum(terms: Sequence) -> np.ndarray:
    """Sum terms in a fixed order, unlike a matrix product, so that a row's result does not depend on its batch."""
    half = len(terms) // 2
    return (
        _pairwise_sum(terms[:half]) + _pairwise_sum(terms[half:]) if half else terms[0]
    )


register_pickle_by_value(__name__)
