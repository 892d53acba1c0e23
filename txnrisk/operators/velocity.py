"""History features not included in the feature table: merchant velocity and trailing spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import WIDE_INTEGER, cents, from_cents, integer_quotient
from txnrisk.functions.time import DAY, HOUR, epoch_micros
from txnrisk.operators.history import MICROS, fit_time_slicing, mean_amount
from txnrisk.operators.running import Highest, Total, with_running_aggregates
from txnrisk.operators.slicing import SLICE, Slicing
from txnrisk.operators.trailing import (
    TrailingMax,
    TrailingTotal,
    with_window_aggregates,
)
from txnrisk.workspace import materialize


def merchant_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the merchant's trailing transaction and distinct customer counts for each transaction.

    The distinct count avoids collecting sets: it is the number of transactions in the last hour, minus
    those where the same customer's previous transaction at the merchant is also in that window.
    """
    current_ts = F.col(MICROS)
    previous_ts = F.col("previous_visit")
    visits = transactions.select(
        "txn_id", "merchant_id", "customer_id", epoch_micros("txn_ts").alias(MICROS)
    )
    visit_slicing = Slicing.fit(
        visits, ["merchant_id", "customer_id"], [MICROS, "txn_id"]
    )
    visits = with_running_aggregates(
        visits, visit_slicing, previous_visit=Highest(current_ts, "before")
    )
    visits = materialize(visits.drop("customer_id", SLICE))

    def build_repeat_delta(ts: Column, delta: int) -> Column:
        return F.struct(
            ts.alias(MICROS), F.lit(0).alias("_count"), F.lit(delta).alias("_repeat")
        )

    deltas = F.array(
        build_repeat_delta(current_ts, +1),
        build_repeat_delta(previous_ts + HOUR + 1, -1),
    )
    repeat_events = visits.filter(current_ts - previous_ts <= HOUR).select(
        "merchant_id", "txn_id", F.inline(deltas)
    )
    events = visits.withColumn("_count", F.lit(1)).unionByName(
        repeat_events, allowMissingColumns=True
    )
    txn_count = F.col("_count")
    aggregated = with_window_aggregates(
        events,
        fit_time_slicing(events, ["merchant_id"], ["_count", "txn_id"]),
        merchant_txns_last_24h=TrailingTotal(txn_count, DAY),
        merchant_txns_last_1h=TrailingTotal(txn_count, HOUR),
        repeats=Total(F.col("_repeat")),
    )
    return aggregated.filter(txn_count == 1).select(
        "txn_id",
        "merchant_id",
        "merchant_txns_last_24h",
        "merchant_txns_last_1h",
        (F.col("merchant_txns_last_1h") - F.col("repeats")).alias(
            "merchant_customers_last_1h"
        ),
        previous_ts.isNull().cast("int").alias("is_new_merchant"),
    )


def trailing_spend(transactions: DataFrame) -> DataFrame:
    """Compute the customer's trailing 24-hour spend and prior 30-day statistics for each transaction."""
    window_30d = 30 * DAY
    txns = transactions.select(
        "txn_id", "customer_id", "amount", epoch_micros("txn_ts").alias(MICROS)
    )
    amount_cents = cents("amount")
    aggregated = with_window_aggregates(
        txns,
        Slicing.fit(txns, ["customer_id"], [MICROS, "txn_id"]).shifted(
            [DAY, window_30d]
        ),
        day_cents=TrailingTotal(amount_cents, DAY),
        n_prior_30d=TrailingTotal(F.lit(1), window_30d, strictly_before=True),
        month_cents=TrailingTotal(amount_cents, window_30d, strictly_before=True),
        month_squares=TrailingTotal(
            amount_cents.cast(WIDE_INTEGER) * amount_cents,
            window_30d,
            strictly_before=True,
        ),
        max_prior_30d=TrailingMax(F.col("amount"), window_30d),
    )
    stddev_cents = _stddev_from_sums(
        F.col("n_prior_30d"), F.col("month_cents"), F.col("month_squares")
    )
    return aggregated.select(
        "txn_id",
        "customer_id",
        from_cents(F.col("day_cents")).alias("spend_last_24h"),
        "n_prior_30d",
        mean_amount("month_cents", "n_prior_30d").alias("avg_prior_30d"),
        (stddev_cents / 100).alias("stddev_prior_30d"),
        "max_prior_30d",
    )


def _stddev_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the population standard deviation of integers from their count, sum and sum of squares.

    The sum of squares is first centred on the integer part of the mean using exact arithmetic. This
    avoids catastrophic cancellation in floating point and returns exactly 0 when all values are equal.
    """
    integer_mean = integer_quotient(total, count)
    remainder = total % count
    centred_squares = sum_squares - integer_mean.cast(WIDE_INTEGER) * (
        total + remainder
    )
    return F.when(
        count > 0,
        F.sqrt(centred_squares.cast("double") / count - F.pow(remainder / count, 2)),
    )
