"""Rule-based jobs that detect known fraud patterns. Labels are never used for detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import rules
from txnrisk.sources.tables import Tables


def card_testing_bursts(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 15, min_payments: int = 4
) -> DataFrame:
    """Detect bursts of small transactions, a pattern typical of card testing fraud."""
    return rules.small_payment_runs(
        Tables(spark, data_dir).transactions, max_gap_minutes, min_payments
    )


def spike_and_away_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag very large night-time transactions, and large transactions outside the customer's home city."""
    tables = Tables(spark, data_dir)
    return rules.single_payment_alerts(tables.transactions, tables.customers)


def rapid_city_changes(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 60
) -> DataFrame:
    """Detect impossible travel: consecutive transactions in different cities within ``max_gap_minutes``."""
    return rules.city_changes(Tables(spark, data_dir).transactions, max_gap_minutes)
