"""Jobs that evaluate models from their logged scores.

A model's *usable* score for a transaction is its latest score that is a valid probability.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.ml.split import DEFAULT_HOLDOUT_FROM
from txnrisk.operators import approximate, metrics, score_log
from txnrisk.operators.features import enrich
from txnrisk.operators.score_log import MODEL_KEYS
from txnrisk.sources.tables import Tables
from txnrisk.workspace import materialize

_CURVE_MEASURES = ["fraud_precision", "fraud_recall", "f1"]


def decide_logged_scores(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Classify logged scores at the threshold, flagging missing or out-of-range values."""
    return score_log.classify_scores(Tables(spark, data_dir).score_log, threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.compute_roc_auc(_build_curve(spark, data_dir), MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every possible threshold."""
    return _build_curve(spark, data_dir).select(
        *MODEL_KEYS, "threshold", "tp", "fp", *_CURVE_MEASURES
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold to maximise fraud F1. Models with no usable scores keep the default."""
    models = Tables(spark, data_dir).score_log.select(*MODEL_KEYS).distinct()
    best_thresholds = score_log.tuned_outcomes(_load_scores(spark, data_dir)).select(
        *MODEL_KEYS, "threshold", *_CURVE_MEASURES
    )
    return (
        models.join(best_thresholds, MODEL_KEYS, "left")
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .fillna(0.0, _CURVE_MEASURES)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its tuned threshold."""
    cells = metrics.confusion_cells(
        score_log.tuned_outcomes(_load_scores(spark, data_dir)),
        [*MODEL_KEYS, "threshold"],
    )
    return cells.select(
        *MODEL_KEYS, "actual_class", "predicted_class", "threshold", "n_txns"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class, at the default and tuned thresholds."""
    return metrics.class_report(
        score_log.outcomes_by_threshold(_load_scores(spark, data_dir)),
        [*MODEL_KEYS, "cut_name"],
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the transactions that both scored."""
    return score_log.compare_models(_load_scores(spark, data_dir))


def cost_optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    missed_fraud_cost: int = 100,
    false_decline_cost: int = 5,
) -> DataFrame:
    """Find the threshold that minimises each model's total cost of missed fraud and false declines."""
    return metrics.min_cost_threshold(
        _build_curve(spark, data_dir), MODEL_KEYS, missed_fraud_cost, false_decline_cost
    )


def threshold_holdout_check(
    spark: SparkSession, data_dir: str, holdout_from: date = DEFAULT_HOLDOUT_FROM
) -> DataFrame:
    """Tune thresholds on earlier transactions and evaluate on a later holdout to measure optimistic bias in F1."""
    return score_log.holdout_check(_load_scores(spark, data_dir), holdout_from)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the logged probabilities match the observed fraud rates."""
    return metrics.calibration(_load_scores(spark, data_dir), MODEL_KEYS)


def performance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's false declines and missed fraud by risk profile and merchant category."""
    tables = Tables(spark, data_dir)
    scores = score_log.latest_labelled_scores(
        tables.score_log,
        enrich(tables.transactions, tables.customers, tables.merchants),
    )
    return score_log.outcomes_by_segment(scores, ["risk_profile", "merchant_category"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from binned scores, with guaranteed lower and upper bounds."""
    return approximate.roc_auc_with_bounds(
        _build_binned_curve(spark, data_dir), MODEL_KEYS
    )


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use binned scores to find a threshold for each model whose F1 is within 0.01 of the optimum."""
    return approximate.approx_best_f1(_build_binned_curve(spark, data_dir), MODEL_KEYS)


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return score_log.latest_labelled_scores(tables.score_log, tables.transactions)


def _build_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_curve(_load_scores(spark, data_dir), MODEL_KEYS)


def _build_binned_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.binned_curve(
        materialize(
            _load_scores(spark, data_dir).select(*MODEL_KEYS, "score", "fraud")
        ),
        MODEL_KEYS,
    )
