"""Jobs that profile the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiling
from txnrisk.plans.run import Run
from txnrisk.sources.tables import Tables

SEGMENT_DIMENSIONS = (
    "merchant_category",
    "risk_profile",
    "city",
    "txn_hour",
    "txn_day_of_week",
)
LONG_TAILED_FEATURES = (
    "amount",
    "txns_last_24h",
    "txns_last_1h",
    "amount_vs_own_avg_ratio",
    "minutes_since_last_txn",
)
PERCENTS = (1, 25, 50, 75, 95, 99)


def feature_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 5
) -> DataFrame:
    """Return the earliest rows of the stored feature table with its total row count."""
    return profiling.preview(Run(spark, data_dir, output_dir).stored_features(), rows)


def class_separation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare feature means of fraudulent and legitimate transactions to check class separation before training."""
    return profiling.class_means(Run(spark, data_dir, output_dir).stored_features())


def single_feature_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature against the fraud label."""
    return profiling.feature_roc_aucs(Run(spark, data_dir, output_dir).features())


def training_serving_skew(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the transactions whose feature values would differ between training and serving."""
    run = Run(spark, data_dir, output_dir)
    return profiling.serving_skew_report(run.stored_features(), run.inputs.customers)


def fraud_rate_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the fraud rate by merchant category, risk profile, city, hour and day of week."""
    return profiling.fraud_by_segment(
        Run(spark, data_dir, output_dir).payments(), SEGMENT_DIMENSIONS
    )


def feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the feature table and live requests."""
    run = Run(spark, data_dir, output_dir)
    return profiling.population_stability(run.features(), run.request_features())


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate percentiles of the long-tailed features for each class."""
    return profiling.class_quantiles(
        Run(spark, data_dir, output_dir).features(), LONG_TAILED_FEATURES, PERCENTS
    )


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct card count per merchant, a measure of exposure if the merchant is compromised."""
    return profiling.merchant_reach(Tables(spark, data_dir).transactions)
