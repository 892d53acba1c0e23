"""Rule-based detectors for known fraud patterns, used as a baseline for the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import fraud_patterns as patterns
from txnrisk.functions.arrays import true_condition_names
from txnrisk.functions.behaviour import request_mismatch_flag
from txnrisk.functions.labels import is_fraud
from txnrisk.functions.numbers import cents, money_sum
from txnrisk.functions.text import normalized
from txnrisk.functions.time import MINUTE, epoch_micros
from txnrisk.operators.features import with_customer_profile
from txnrisk.operators.history import MICROS
from txnrisk.operators.running import Highest, with_running_aggregates
from txnrisk.operators.slicing import Slicing


def small_payment_runs(
    transactions: DataFrame, max_gap_minutes: int, min_payments: int
) -> DataFrame:
    """Sessionize each customer's small payments into runs with gaps of at most ``max_gap_minutes``."""
    small_txns_df = transactions.filter(
        F.col("amount").between(*patterns.BURST_AMOUNTS)
    )
    small_txns_df = small_txns_df.withColumn(MICROS, epoch_micros("txn_ts"))
    slicing = Slicing.fit(small_txns_df, ["customer_id"], [MICROS, "txn_id"])
    current_micros = F.col(MICROS)
    previous_micros = F.col("previous_micros")
    is_run_start = previous_micros.isNull() | (
        current_micros - previous_micros > max_gap_minutes * MINUTE
    )
    lagged_df = with_running_aggregates(
        small_txns_df, slicing, previous_micros=Highest(current_micros, "before")
    )
    return (
        with_running_aggregates(
            lagged_df,
            slicing,
            started_at=Highest(F.when(is_run_start, F.col("txn_ts"))),
        )
        .groupBy("customer_id", "started_at")
        .agg(
            F.max("txn_ts").alias("ended_at"),
            F.count("*").alias("n_txns"),
            F.count_distinct("merchant_id").alias("n_merchants"),
            F.count_if(is_fraud()).alias("n_fraud"),
            money_sum("amount").alias("total_amount"),
        )
        .filter(F.col("n_txns") >= min_payments)
    )


def single_payment_alerts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one alert per transaction and matched rule: a night-time 'spike' or a large amount 'away' from home."""
    amount = F.col("amount")
    avg_spend = F.col("avg_spend")
    rules = {
        "spike": (amount >= avg_spend * patterns.SPIKE_MULTIPLES[0])
        & F.hour("txn_ts").isin(*patterns.SPIKE_HOURS),
        "away": (amount >= avg_spend * patterns.AWAY_MULTIPLES[0])
        & (request_mismatch_flag("city", "home_city") == 1),
    }
    return with_customer_profile(transactions, customers.filter(avg_spend > 0)).select(
        "txn_id",
        F.explode(true_condition_names(rules)).alias("rule_name"),
        "customer_id",
        "amount",
        (cents("amount") / cents("avg_spend")).alias("spend_multiple"),
        "is_fraud",
    )


def city_changes(transactions: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Find transactions within ``max_gap_minutes`` of the customer's previous one but in a different city."""
    locations_df = transactions.select(
        "txn_id", "customer_id", "city", epoch_micros("txn_ts").alias(MICROS)
    )
    slicing = Slicing.fit(locations_df, ["customer_id"], [MICROS, "txn_id"])
    previous_txn = Highest(F.struct(MICROS, "txn_id", "city"), "before")
    lagged_df = with_running_aggregates(
        locations_df.filter(normalized("city") != ""), slicing, previous=previous_txn
    )
    gap_micros = F.col(MICROS) - F.col("previous")[MICROS]
    return lagged_df.filter(
        (gap_micros <= max_gap_minutes * MINUTE)
        & (request_mismatch_flag("city", "previous.city") == 1)
    ).select(
        "txn_id",
        "customer_id",
        F.col("previous.txn_id").alias("previous_txn_id"),
        "city",
        F.col("previous.city").alias("previous_city"),
        (gap_micros / MINUTE).alias("minutes_apart"),
    )
