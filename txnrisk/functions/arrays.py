"""Helpers built on Spark array functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in ascending order."""
    # Unlike array_compact, array_except does not disable codegen for the whole projection.
    names = F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    return F.array_except(names, F.array(F.lit(None).cast("string")))


def bisect_prefix_length(
    max_size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the indexes that satisfy ``predicate`` using binary search. They must form a prefix starting at 0."""
    strides = F.lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(predicate(index + stride), index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(-1), advance) + 1


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, which would reparse a string for
    every predicate on its parsed fields. Wrapping the columns in a generator blocks the pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
