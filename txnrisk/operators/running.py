"""Exact, skew-resistant running sums and maxima per key.

Each slice of a key is windowed independently. Contributions from the key's other slices come from a
small table with one row per slice, which is aggregated map-side and broadcast.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from txnrisk.operators.slicing import SLICE, Slicing


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A per-key aggregate of ``value`` over all rows, or those before, through or after the current row."""

    value: Column
    over: Literal["before", "through", "after", "all"] = "through"

    @abstractmethod
    def aggregate(self, values: Column) -> Column:
        """Apply the aggregate function, which must accept both raw values and partial aggregates."""

    @abstractmethod
    def combine(self, inside: Column, outside: Column) -> Column:
        """Merge the partial aggregates from inside and outside the row's slice; either may be null."""

    def inside_slice(self, slicing: Slicing) -> Column:
        """Return the partial aggregate within the current row's slice."""
        frame = self._frame(
            [*slicing.keys, SLICE],
            slicing.order,
            last=0 if self.over == "through" else -1,
        )
        return self.aggregate(self.value).over(frame)

    def outside_slice(self, slicing: Slicing, slice_agg: Column) -> Column:
        """Return the partial aggregate of the key's other slices, over a table with one row per slice."""
        return self.aggregate(slice_agg).over(
            self._frame(slicing.keys, [SLICE], last=-1)
        )

    def _frame(
        self, partition_cols: Sequence[str], order_cols: Sequence[str], last: int
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols)
        if self.over == "all":
            return window
        # Spark recomputes an unboundedFollowing frame for every row, so reverse the sort order instead.
        window = (
            window.orderBy(*map(F.desc, order_cols))
            if self.over == "after"
            else window.orderBy(*order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, last)


class Total(RunningAggregate):
    """A running sum, which is 0 for an empty frame."""

    def aggregate(self, values: Column) -> Column:
        return F.sum(values)

    def combine(self, inside: Column, outside: Column) -> Column:
        return F.coalesce(outside + inside, inside, outside, F.lit(0))


class Highest(RunningAggregate):
    """A running maximum, which is null for an empty frame.

    For a struct whose leading fields are the order columns, this selects the latest row.
    """

    def aggregate(self, values: Column) -> Column:
        return F.max(values)

    def combine(self, inside: Column, outside: Column) -> Column:
        return F.greatest(inside, outside)


def with_running_aggregates(
    df: DataFrame,
    slicing: Slicing,
    skewed_df: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, plus the slice column that the result is partitioned by.

    The input is shuffled once. Rows of skewed keys are scanned again for the per-slice aggregates,
    unless the caller supplies them as ``skewed_df``.
    """
    sliced_df = slicing.assign(df)
    partition_cols = [*slicing.keys, SLICE]
    windowed_df = slicing.spread(sliced_df).withColumns(
        {name: agg.inside_slice(slicing) for name, agg in aggregates.items()}
    )
    if not slicing.cuts:
        return windowed_df.withColumns(
            {
                name: agg.combine(F.col(name), F.lit(None))
                for name, agg in aggregates.items()
            }
        )

    per_slice = (
        sliced_df.filter(slicing.is_heavy)
        if skewed_df is None
        else slicing.assign(skewed_df)
    ).groupBy(*partition_cols)
    per_slice = per_slice.agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    carry_cols = [
        agg.outside_slice(slicing, F.col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_df = per_slice.select(
        F.struct(*partition_cols, *carry_cols).alias("_carried")
    )

    def merge_partials(name: str, agg: RunningAggregate) -> Column:
        local = F.col(name)
        carry = F.col("_carried")[name]
        if agg.over == "all":
            # The aggregate over all slices already includes the current slice.
            local = F.when(carry.isNull(), local)
        return agg.combine(local, carry)

    join_conditions = [
        F.col(name).eqNullSafe(F.col("_carried")[name]) for name in partition_cols
    ]
    joined_df = windowed_df.join(F.broadcast(carry_df), join_conditions, "left")
    return joined_df.withColumns(
        {name: merge_partials(name, agg) for name, agg in aggregates.items()}
    ).drop("_carried")


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers ordered by ``order_cols``, which must uniquely identify each row."""
    numbered_df = with_running_aggregates(
        df, Slicing.fit(df, [], order_cols), **{output_col: Total(F.lit(1), "before")}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + start).drop(SLICE)
