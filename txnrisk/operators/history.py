"""Point-in-time history features per entity.

Each row gets five history columns: the entity's row counts over the trailing day and the trailing
hour, and the count, total amount and latest timestamp of all its preceding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.behaviour import minutes_since
from txnrisk.functions.numbers import cents, from_cents, is_finite
from txnrisk.functions.time import DAY, HOUR, epoch_micros, from_epoch_micros
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import Highest, Total
from txnrisk.operators.slicing import Slicing
from txnrisk.operators.trailing import TrailingTotal, with_window_aggregates
from txnrisk.workspace import materialize

MICROS = "_micros"


def with_micros(payments: DataFrame) -> DataFrame:
    return payments.withColumn(MICROS, epoch_micros("txn_ts"))


def fit_time_slicing(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> Slicing:
    """Fit slices ordered by ``MICROS`` and ``tiebreakers``, also splitting where rows exit the 1h and 24h windows."""
    return Slicing.fit(df, keys, [MICROS, *tiebreakers]).shifted([HOUR, DAY])


def with_history_features(
    df: DataFrame, slicing: Slicing, amount: Column, weight: Column | int = 1
) -> DataFrame:
    """Add the five history columns.

    ``weight`` is the number of payments a row represents: 0 for a query row that reads the history
    without contributing to it, and more than 1 for a summary of rows older than every trailing window.
    """
    weight = F.lit(weight).cast("long")
    return with_window_aggregates(
        df,
        slicing,
        txns_last_24h=TrailingTotal(weight, DAY),
        txns_last_1h=TrailingTotal(weight, HOUR),
        prior_count=Total(weight, "before"),
        prior_total=Total(amount, "before"),
        previous_micros=Highest(F.when(weight > 0, F.col(MICROS)), "before"),
    )


def mean_amount(total_cents_col: str, count_col: str) -> Column:
    """Return the double nearest to the exact mean, or null if there are no payments."""
    return F.try_divide(F.col(total_cents_col), F.col(count_col) * 100)


def to_history_rows(
    payments: DataFrame, cutoffs: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Keep payments of customers in ``cutoffs``, adding ``since_micros``, ``MICROS``, ``_count`` and ``_cents``."""
    rows = with_micros(lookup_join(payments, cutoffs, "customer_id", source=source))
    return rows.withColumns({"_count": F.lit(1), "_cents": cents("amount")})


def history_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up history rows into one summary row."""
    max_exprs = [F.max(name).alias(name) for name in (MICROS, "txn_id")]
    return [
        *max_exprs,
        F.sum("_count").alias("_count"),
        F.sum("_cents").alias("_cents"),
    ]


def history_since(
    transactions: DataFrame, cutoffs: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return the stored history needed to compute features from each customer's cutoff time onwards.

    ``cutoffs`` has a ``customer_id`` and its cutoff in ``since_micros``. Payments more than a day
    older only contribute their count, total and latest timestamp, so they are pre-aggregated into one
    summary row per customer before any sort. See ``lookup_join`` for ``source``.
    """
    rows = to_history_rows(transactions, cutoffs, source)
    is_before_lookback = F.col(MICROS) < F.col("since_micros") - DAY
    summaries = (
        rows.filter(is_before_lookback)
        .groupBy("customer_id", "since_micros")
        .agg(*history_aggregates())
    )
    # This bound is logically redundant, but it is pushed down to the scan and skips older row groups.
    lookback_start = cutoffs.agg(
        from_epoch_micros(F.min("since_micros") - DAY)
    ).scalar()
    recent = rows.filter(~is_before_lookback & (F.col("txn_ts") >= lookback_start))
    return recent.unionByName(summaries, allowMissingColumns=True)


def earliest_per_customer(payments: DataFrame) -> DataFrame:
    """Return each customer's earliest payment time, for use as ``cutoffs`` in ``history_since``."""
    return materialize(
        payments.groupBy("customer_id").agg(
            F.min(epoch_micros("txn_ts")).alias("since_micros")
        )
    )


def event_history(
    events: DataFrame, entity: str, time: str, amount: str, event_id: str
) -> DataFrame:
    """Compute history features for any event table, given the names of its four columns.

    Rows without an entity, a timestamp or a finite amount are dropped, and exact duplicates are removed.
    """
    is_valid = (
        F.col(entity).isNotNull() & F.col(time).isNotNull() & is_finite(F.col(amount))
    )
    valid_events = events.filter(is_valid).select(
        event_id, entity, time, amount, epoch_micros(time).alias(MICROS)
    )
    slicing = fit_time_slicing(valid_events, [entity], [event_id, amount])
    prior_mean = F.try_divide("prior_total", "prior_count")
    return with_history_features(
        valid_events.distinct(), slicing, F.col(amount).cast("double")
    ).select(
        event_id,
        entity,
        time,
        amount,
        F.col("txns_last_24h").alias("events_last_24h"),
        F.col("txns_last_1h").alias("events_last_1h"),
        prior_mean.alias("prior_mean"),
        F.try_divide(F.col(amount), prior_mean).alias("value_ratio"),
        minutes_since(F.col(MICROS), F.col("previous_micros")).alias(
            "minutes_since_last"
        ),
    )


def history_snapshot(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every customer's history as of the latest payment in the table."""
    as_of = transactions.agg(F.max("txn_ts")).scalar()
    age_micros = epoch_micros("as_of") - epoch_micros("txn_ts")
    totals = (
        transactions.withColumn("as_of", as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_txns"),
            F.sum(cents("amount")).alias("total_cents"),
            F.max("txn_ts").alias("previous_txn_ts"),
            F.count_if(age_micros <= DAY).alias("txns_last_24h"),
            F.count_if(age_micros <= HOUR).alias("txns_last_1h"),
        )
    )
    baseline = F.coalesce(
        mean_amount("total_cents", "n_txns"), F.col("avg_spend").cast("double")
    )
    return (
        customers.join(totals, "customer_id", "left")
        .fillna(0, ["n_txns", "total_cents", "txns_last_24h", "txns_last_1h"])
        .select(
            "customer_id",
            as_of.alias("as_of"),
            "n_txns",
            from_cents(F.col("total_cents")).alias("total_amount"),
            baseline.alias("customer_rolling_avg_amount"),
            "previous_txn_ts",
            "txns_last_24h",
            "txns_last_1h",
        )
    )
