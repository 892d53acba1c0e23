"""Build the feature table: one row per payment with customer profile, history and behaviour flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import behaviour
from txnrisk.functions.numbers import cents, rounded_quotient
from txnrisk.operators.history import (
    MICROS,
    fit_time_slicing,
    mean_amount,
    with_history_features,
    with_micros,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.schemas import FEATURES
from txnrisk.workspace import is_materialized, materialize


def with_merchant_category(
    payments: DataFrame, merchants: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the merchant category, dropping payments with unknown merchants. See ``lookup_join`` for ``source``."""
    return lookup_join(
        payments,
        merchants.select("merchant_id", "merchant_category"),
        "merchant_id",
        source=source,
    )


def with_customer_profile(
    payments: DataFrame, customers: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Add the customer profile, dropping payments with unknown customers. See ``lookup_join`` for ``source``."""
    return lookup_join(payments, customers, "customer_id", source=source)


def enrich(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the customer profile and the merchant category."""
    return with_merchant_category(
        with_customer_profile(payments, customers), merchants, source=payments
    )


def with_calendar(payments: DataFrame) -> DataFrame:
    """Add the payment's hour and day of week."""
    return payments.withColumns(
        {
            "txn_hour": F.hour("txn_ts"),
            "txn_day_of_week": behaviour.day_of_week("txn_ts"),
        }
    )


def build_features(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build the feature table for all transactions whose customer and merchant exist.

    The window functions and the customer join share one shuffle on customer and slice.
    """
    slicing = fit_time_slicing(with_micros(transactions), ["customer_id"], ["txn_id"])
    history = with_history_features(
        with_micros(with_merchant_category(transactions, merchants)),
        slicing,
        cents("amount"),
    )
    return select_payment_features(slicing.join(history, customers))


def features_since(
    history: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build features incrementally from ``history_since`` output, starting at each customer's ``since_micros``.

    The rows match those of ``build_features`` over the full table, provided every merchant is known.
    """
    history_rows = history if is_materialized(history) else materialize(history)
    slicing = fit_time_slicing(history_rows, ["customer_id"], ["txn_id"])
    history_features = with_history_features(
        history_rows, slicing, F.col("_cents"), F.col("_count")
    )
    incremental_rows = slicing.join(
        history_features.filter(F.col(MICROS) >= F.col("since_micros")), customers
    )
    return select_payment_features(
        with_merchant_category(incremental_rows, merchants, source=history_rows)
    )


def select_payment_features(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the feature columns for payments already enriched with profile, merchant category and history."""
    has_history = F.col("prior_count") > 0
    with_baseline = with_calendar(payments).withColumns(
        {
            "_own_cents": cents("amount"),
            "_baseline_count": F.when(has_history, F.col("prior_count")).otherwise(1),
            "_baseline_cents": F.when(has_history, F.col("prior_total")).otherwise(
                cents("avg_spend")
            ),
        }
    )
    ratio = rounded_quotient(
        F.col("_own_cents"),
        F.col("_baseline_cents"),
        places=2,
        factor=F.col("_baseline_count"),
    )
    return with_baseline.withColumns(
        {
            "is_away_from_home_city": behaviour.mismatch_flag("city", "home_city"),
            "is_unusual_category": behaviour.mismatch_flag(
                "merchant_category", "favorite_category"
            ),
            "customer_rolling_avg_amount": mean_amount(
                "_baseline_cents", "_baseline_count"
            ),
            "amount_vs_own_avg_ratio": ratio,
            "minutes_since_last_txn": behaviour.minutes_since(
                F.col(MICROS), F.col("previous_micros")
            ),
            "is_odd_hour": behaviour.is_odd_hour(F.col("txn_hour")),
        }
    ).select(*FEATURES.names, *extra_cols)
