"""Exact, linear-time, skew-resistant aggregates over trailing time windows.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume account, and a
frame cannot cross slice boundaries. All aggregates here are therefore rewritten to use expanding
frames. Skewed keys also get helper rows that mark when a value enters and leaves the window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.time import period_start
from txnrisk.operators.running import (
    Highest,
    RunningAggregate,
    Total,
    with_running_aggregates,
)
from txnrisk.operators.slicing import SLICE, Slicing
from txnrisk.workspace import materialize


@dataclass(frozen=True)
class TrailingTotal:
    """The per-key sum of an exact numeric ``value`` over ``[t - span, t]``, where ``t`` is the row's time.

    The current row and all rows with the same timestamp are included unless ``strictly_before`` is set.
    """

    value: Column
    span: int
    strictly_before: bool = False

    @property
    def enters(self) -> int:
        """The offset from a row's timestamp at which it enters the window."""
        return int(self.strictly_before)

    @property
    def leaves(self) -> int:
        """The offset from a row's timestamp at which it leaves the window."""
        return self.span + 1


@dataclass(frozen=True)
class TrailingMax:
    """The per-key maximum of ``value`` over ``[t - span, t)``, where ``t`` is the row's time."""

    value: Column
    span: int


class _TrailingRewrite(NamedTuple):
    """Trailing aggregates rewritten as helper rows, running aggregates and result expressions over them."""

    helpers: DataFrame | None
    running: dict[str, RunningAggregate]
    results: dict[str, Column]


def with_window_aggregates(
    df: DataFrame,
    slicing: Slicing,
    **aggregates: RunningAggregate | TrailingTotal | TrailingMax,
) -> DataFrame:
    """Add one column per running or trailing aggregate, plus the slice column, in one shuffle of ``df``.

    The slicing's first order column must be an integer timestamp. The others are non-null tiebreakers;
    helper rows leave them null and so sort before input rows with the same timestamp. Rows of skewed keys
    are materialized in one pass and reused for both the helper rows and the per-slice aggregates.
    """
    input_df = df.withColumns(
        {"_real": F.lit(True), **{name: agg.value for name, agg in aggregates.items()}}
    )
    running_aggs = {
        name: replace(agg, value=F.col(name))
        for name, agg in aggregates.items()
        if isinstance(agg, RunningAggregate)
    }
    totals = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, TrailingTotal)
    }
    skewed_df = None
    if slicing.cuts:
        skewed_df = materialize(
            input_df.filter(slicing.is_heavy).select(
                *slicing.keys, *slicing.order, *aggregates
            )
        )
    rewrites = [_rewrite_totals(skewed_df, slicing, totals)] if totals else []
    rewrites += [
        _rewrite_max(skewed_df, slicing, name, agg)
        for name, agg in aggregates.items()
        if isinstance(agg, TrailingMax)
    ]

    combined_df = input_df
    intermediate_aggs = {}
    result_cols = {}
    for rewrite in rewrites:
        if rewrite.helpers is not None:
            combined_df = combined_df.unionByName(
                rewrite.helpers, allowMissingColumns=True
            )
            skewed_df = skewed_df.unionByName(rewrite.helpers, allowMissingColumns=True)
        intermediate_aggs |= rewrite.running
        result_cols |= rewrite.results
    aggregated_df = with_running_aggregates(
        combined_df, slicing, skewed_df, **running_aggs, **intermediate_aggs
    ).withColumns(result_cols)
    return aggregated_df.filter("_real").drop("_real", *intermediate_aggs)


def _rewrite_totals(
    skewed_df: DataFrame | None, slicing: Slicing, totals: dict[str, TrailingTotal]
) -> _TrailingRewrite:
    """Rewrite trailing sums as cumulative sums.

    Non-skewed keys subtract two cumulative sums. Skewed keys use a running sum of deltas across slices.
    """
    keys, time_col = slicing.keys, slicing.order[0]
    window = Window.partitionBy(*keys, SLICE).orderBy(time_col)

    def lagged_cumsum(name: str, lag: int) -> Column:
        return F.coalesce(
            F.sum(name).over(window.rangeBetween(Window.unboundedPreceding, -lag)),
            F.lit(0),
        )

    differences = {
        name: lagged_cumsum(name, agg.enters) - lagged_cumsum(name, agg.leaves)
        for name, agg in totals.items()
    }
    if not slicing.cuts:
        return _TrailingRewrite(None, {}, differences)

    delta_cols = {name: f"_change_{name}" for name in totals}

    def build_delta_row(offset: int) -> Column:
        signs = {
            name: (offset == agg.enters) - (offset == agg.leaves)
            for name, agg in totals.items()
        }
        deltas = [
            (F.col(name) * sign).alias(delta_cols[name]) for name, sign in signs.items()
        ]
        return F.struct((F.col(time_col) + offset).alias(time_col), *deltas)

    offsets = sorted(
        {offset for agg in totals.values() for offset in (agg.enters, agg.leaves)}
    )
    per_timestamp_df = skewed_df.groupBy(*keys, time_col).agg(
        *[F.sum(name).alias(name) for name in totals]
    )
    return _TrailingRewrite(
        per_timestamp_df.select(
            *keys, F.inline(F.array(*map(build_delta_row, offsets)))
        ),
        {column: Total(F.col(column)) for column in delta_cols.values()},
        {
            name: F.when(F.col(SLICE) == 0, differences[name]).otherwise(
                F.col(delta_cols[name])
            )
            for name in totals
        },
    )


def _rewrite_max(
    skewed_df: DataFrame | None, slicing: Slicing, name: str, agg: TrailingMax
) -> _TrailingRewrite:
    """Rewrite a trailing maximum as prefix and suffix maxima (van Herk, 1992).

    A maximum is not invertible, so time is divided into blocks of one window length. A value applies
    from its entry to the end of that block, and from the start of the next block to its exit. The result
    is the greater of the prefix maximum over entries and the suffix maximum over exits.
    """
    keys, time_col = slicing.keys, slicing.order[0]
    entry_col = f"_entered_{name}"
    exit_col = f"_leaving_{name}"
    row_time, span = F.col(time_col), agg.span
    block_start = partial(period_start, length=span)

    # Structs compare by rank first, so max picks the latest block for entries and the earliest for exits.
    entry_struct = F.struct(
        block_start(row_time + 1).alias("rank"), F.col(name).alias("value")
    )
    exit_struct = F.struct(
        (-block_start(row_time + span)).alias("rank"), F.col(name).alias("value")
    )

    def combine_maxima(max_entry: Column, max_exit: Column) -> Column:
        return F.greatest(
            F.when(max_entry["rank"] == block_start(row_time), max_entry["value"]),
            F.when(max_exit["rank"] == -block_start(row_time), max_exit["value"]),
        )

    window = Window.partitionBy(*keys, SLICE)
    single_slice_max = combine_maxima(
        F.max(entry_struct).over(
            window.orderBy(row_time).rangeBetween(Window.unboundedPreceding, -1)
        ),
        F.max(exit_struct).over(
            window.orderBy(row_time.desc()).rangeBetween(
                Window.unboundedPreceding, span
            )
        ),
    )
    if not slicing.cuts:
        return _TrailingRewrite(None, {}, {name: single_slice_max})

    helper_rows = F.array(
        F.struct(
            (row_time + 1).alias(time_col),
            entry_struct.alias(entry_col),
            F.lit(None).alias(exit_col),
        ),
        F.struct(
            (row_time + span + 1).alias(time_col),
            F.lit(None).alias(entry_col),
            exit_struct.alias(exit_col),
        ),
    )
    per_timestamp_df = skewed_df.groupBy(*keys, time_col).agg(F.max(name).alias(name))
    return _TrailingRewrite(
        per_timestamp_df.select(*keys, F.inline(helper_rows)),
        {
            exit_col: Highest(F.col(exit_col), "after"),
            entry_col: Highest(F.col(entry_col), "before"),
        },
        {
            name: F.when(F.col(SLICE) == 0, single_slice_max).otherwise(
                combine_maxima(F.col(entry_col), F.col(exit_col))
            )
        },
    )
