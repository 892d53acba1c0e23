"""Jobs that derive features from transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import history, velocity
from txnrisk.operators.features import enrich
from txnrisk.operators.profiles import derive_profiles
from txnrisk.plans.run import Run
from txnrisk.schemas import CUSTOMERS, TRANSACTIONS
from txnrisk.sources.tables import Tables
from txnrisk.workspace import materialize


def transaction_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored feature table: one row per transaction, with customer profile, history and flags."""
    return Run(spark, data_dir, output_dir).rebuild_features()


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its customer profile and merchant category, for analyses that need no history."""
    tables = Tables(spark, data_dir)
    enriched = enrich(tables.transactions, tables.customers, tables.merchants)
    return enriched.select(
        *TRANSACTIONS.names, *CUSTOMERS.names[1:], "merchant_category"
    )


def customer_history_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of each customer's current history for callers to include in scoring requests."""
    run = Run(spark, data_dir, output_dir)
    snapshot = history.history_snapshot(run.inputs.transactions, run.inputs.customers)
    return run.outputs.store("customer_history", snapshot)


def derive_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each customer's profile from their transactions, for use when the source profiles are stale.

    The profiles are stored as ``derived_customers``, a drop-in replacement for ``card_customers``.
    """
    run = Run(spark, data_dir, output_dir)
    profiles = materialize(
        derive_profiles(
            run.inputs.transactions, run.inputs.customers, run.inputs.merchants
        )
    )
    run.outputs.store("derived_customers", profiles.select(*CUSTOMERS.names))
    return profiles


def merchant_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's recent transaction and customer counts for each transaction, to detect card testing."""
    return velocity.merchant_velocity(Tables(spark, data_dir).transactions)


def trailing_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer's spend in the 30 days before each transaction, as a baseline that adapts over time."""
    return velocity.trailing_spend(Tables(spark, data_dir).transactions)


def event_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user history features for the ``events`` table, analogous to those for transactions."""
    events = Tables(spark, data_dir).events.withColumnRenamed("value", "event_value")
    return history.event_history(
        events, entity="user_id", time="ts", amount="event_value", event_id="event_id"
    )
