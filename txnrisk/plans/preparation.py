"""Jobs that prepare the feature table for training: encoding, splitting, scaling and balancing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.labels import is_fraud
from txnrisk.ml import layout, smote
from txnrisk.ml.classes import ClassCounts, class_balance_report
from txnrisk.ml.neighbours import DEFAULT_RECALL, nearest_neighbours
from txnrisk.ml.split import DEFAULT_HOLDOUT_FROM, held_out, split_stratified
from txnrisk.ml.training import Experiment
from txnrisk.plans.run import Run
from txnrisk.workspace import materialize


def model_column_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store the model's column order: numeric features, then one-hot encoded categories."""
    run = Run(spark, data_dir, output_dir)
    return run.outputs.store(
        "model_columns",
        layout.describe_columns(spark, layout.fit_columns(run.payments())),
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each transaction as a feature vector with its label."""
    features_df = Run(spark, data_dir, output_dir).stored_features()
    return features_df.select(
        "txn_id",
        "is_fraud",
        layout.encode(layout.fit_columns(features_df)).alias("features"),
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a random 20% of each class as the test set."""
    labels_df = Run(spark, data_dir, output_dir).payments().select("txn_id", "is_fraud")
    return split_stratified(materialize(labels_df), seed=seed)


def class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report class counts overall, in the training and test sets, and after balancing."""
    total_counts = ClassCounts.of(Run(spark, data_dir, output_dir).payments())
    return class_balance_report(
        spark, total_counts, test=ClassCounts(*map(held_out, total_counts))
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Standardize all rows using the training set's means and standard deviations, and store those statistics."""
    run = Run(spark, data_dir, output_dir)
    experiment = Experiment.by_time(run.stored_features(), holdout_from)
    run.outputs.store("model_scaler", experiment.scaler.to_table(spark))
    return experiment.scaler.transform(experiment.rows).select(
        "txn_id", "is_fraud", "split_name", "features"
    )


def fraud_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Find the three nearest fraud neighbours of each fraud sample in the training set, using exact search."""
    experiment = Experiment.by_time(
        Run(spark, data_dir, output_dir).stored_features(), holdout_from
    )
    return nearest_neighbours(experiment.scaled_training.filter(is_fraud()))


def approx_fraud_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    slack: float = 0.5,
    min_recall: float = DEFAULT_RECALL,
) -> DataFrame:
    """Find approximate nearest neighbours among the fraud samples in the training set.

    No distance exceeds ``1 + slack`` times the exact distance. ``slack`` is reduced as needed for recall on a
    sample to reach ``min_recall``.
    """
    experiment = Experiment.by_time(
        Run(spark, data_dir, output_dir).stored_features(), holdout_from
    )
    return nearest_neighbours(
        experiment.scaled_training.filter(is_fraud()),
        slack=slack,
        min_recall=min_recall,
    )


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the fraud class with SMOTE, store the balanced training set, and return the synthetic rows."""
    run = Run(spark, data_dir, output_dir)
    experiment = Experiment.by_time(run.stored_features(), holdout_from)
    balanced_df = smote.oversample(
        experiment.scaled_training, seed, counts=experiment.counts
    )
    return (
        run.outputs.store("balanced_training", balanced_df)
        .filter("synthetic_no IS NOT NULL")
        .drop("txn_id")
    )
