"""Evaluate models from their logged scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.labels import (
    DEFAULT_THRESHOLD,
    decision,
    is_fraud,
    is_probability,
    predicts_fraud,
)
from txnrisk.functions.numbers import share
from txnrisk.functions.time import before_date
from txnrisk.operators import metrics
from txnrisk.operators.joins import lookup_join
from txnrisk.workspace import materialize

MODEL_KEYS = ["model_name"]


def classify_scores(score_log: DataFrame, threshold: float) -> DataFrame:
    """Return the decision for each logged score, or the reason the score is invalid."""
    score = F.col("score")
    problem = F.when(score.isNull(), "missing").when(
        ~is_probability(score), "out_of_range"
    )
    return score_log.select(
        "score_id",
        "txn_id",
        "model_name",
        decision(score, threshold).alias("decision"),
        problem.alias("problem"),
    ).distinct()


def valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the log rows with a transaction ID and a score that is a valid probability."""
    return score_log.filter(F.isnotnull("txn_id") & is_probability(F.col("score")))


def latest_labelled_scores(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each stored transaction to its latest valid score per model and add the ``fraud`` label."""
    latest_score = F.max_by("score", F.struct("scored_at", "score_id")).alias("score")
    scores = valid_scores(score_log).groupBy("model_name", "txn_id").agg(latest_score)
    return scores.join(transactions, "txn_id").withColumn("fraud", is_fraud())


def tuned_outcomes(scores: DataFrame) -> DataFrame:
    """Return each model's F1-maximizing threshold with its metrics and confusion matrix counts."""
    return metrics.best_f1(metrics.score_curve(scores, MODEL_KEYS), MODEL_KEYS)


def outcomes_by_threshold(scores: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix at the 'default' and 'tuned' thresholds from one score curve."""
    curve_df = metrics.score_curve(scores, MODEL_KEYS)
    flagged = predicts_fraud(F.col("threshold"))
    confusion_cells = {
        "tp": ("frauds", flagged),
        "fp": ("legits", flagged),
        "fn": ("frauds", ~flagged),
        "tn": ("legits", ~flagged),
    }
    default_df = curve_df.groupBy(*MODEL_KEYS).agg(
        *[
            F.sum(F.col(count_col) * condition.cast("int")).alias(cell)
            for cell, (count_col, condition) in confusion_cells.items()
        ]
    )
    tuned_df = metrics.best_f1(curve_df, MODEL_KEYS).select(*default_df.columns)
    return default_df.withColumn("cut_name", F.lit("default")).unionByName(
        tuned_df.withColumn("cut_name", F.lit("tuned"))
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Compare each pair of models on the transactions that both scored.

    A transaction has one score per model, so the self-join yields at most one row per transaction and model pair.
    """
    scores = materialize(scores.select("txn_id", "model_name", "score", "fraud"))
    pair_keys = ["model_a", "model_b"]

    def alias_scores(side: str) -> DataFrame:
        return scores.withColumnsRenamed({"model_name": f"model_{side}", "score": side})

    paired_df = materialize(
        alias_scores("a")
        .join(alias_scores("b"), ["txn_id", "fraud"])
        .filter("model_a < model_b")
        .drop("txn_id")
    )
    fraud = F.col("fraud")
    flagged_a = predicts_fraud(F.col("a"))
    flagged_b = predicts_fraud(F.col("b"))
    outcomes_df = paired_df.groupBy(*pair_keys).agg(
        F.count("*").alias("n_shared"),
        F.count_if(fraud).alias("n_fraud"),
        metrics.f1_score(
            F.count_if(fraud & flagged_a), F.count_if(fraud != flagged_a)
        ).alias("f1_a"),
        metrics.f1_score(
            F.count_if(fraud & flagged_b), F.count_if(fraud != flagged_b)
        ).alias("f1_b"),
        F.count_if(fraud & flagged_a & ~flagged_b).alias("caught_only_a"),
        F.count_if(fraud & flagged_b & ~flagged_a).alias("caught_only_b"),
    )
    curve_keys = [*pair_keys, "side"]
    curves_df = metrics.score_curve(
        paired_df.unpivot([*pair_keys, "fraud"], ["a", "b"], "side", "score"),
        curve_keys,
    )
    auc_df = metrics.compute_roc_auc(curves_df, curve_keys)
    auc_df = auc_df.groupBy(*pair_keys).agg(
        *[
            F.max(F.when(F.col("side") == side, F.col("roc_auc"))).alias(
                f"roc_auc_{side}"
            )
            for side in "ab"
        ]
    )
    return outcomes_df.join(auc_df, pair_keys).select(
        *pair_keys,
        "n_shared",
        "n_fraud",
        "roc_auc_a",
        "roc_auc_b",
        "f1_a",
        "f1_b",
        "caught_only_a",
        "caught_only_b",
    )


def holdout_check(scores: DataFrame, holdout_from: date) -> DataFrame:
    """Tune each model's threshold on transactions before ``holdout_from`` and evaluate it on the rest."""
    is_before_holdout = before_date("txn_ts", holdout_from)
    scores = materialize(
        scores.select(
            *MODEL_KEYS, "txn_id", "score", "fraud", is_before_holdout.alias("tuning")
        )
    )
    is_tuning, fraud = F.col("tuning"), F.col("fraud")
    eval_df = _with_tuned_threshold(scores, scores.filter(is_tuning))
    flagged = F.col("score") >= F.col("threshold")

    def compute_f1(condition: Column) -> Column:
        return metrics.f1_score(
            F.count_if(condition & fraud & flagged),
            F.count_if(condition & (fraud != flagged)),
        )

    return eval_df.groupBy(*MODEL_KEYS).agg(
        F.count_if(is_tuning).alias("n_tuning"),
        F.count_if(~is_tuning).alias("n_holdout"),
        F.max("threshold").alias("threshold"),
        F.count_if(~is_tuning & fraud & flagged).alias("tp"),
        F.count_if(~is_tuning & ~fraud & flagged).alias("fp"),
        F.count_if(~is_tuning & fraud & ~flagged).alias("fn"),
        compute_f1(is_tuning).alias("tuning_f1"),
        compute_f1(~is_tuning).alias("holdout_f1"),
    )


def outcomes_by_segment(scores: DataFrame, dimensions: list[str]) -> DataFrame:
    """Compute each model's confusion matrix and rates per dimension value, at its globally tuned threshold."""
    scores = materialize(
        scores.select(*MODEL_KEYS, "txn_id", "score", "fraud", *dimensions)
    )
    eval_df = _with_tuned_threshold(scores, scores).withColumn(
        "flagged", F.col("score") >= F.col("threshold")
    )
    segments = eval_df.unpivot(
        [*MODEL_KEYS, "fraud", "flagged"], dimensions, "dimension", "segment"
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        segments.groupBy(*MODEL_KEYS, "dimension", "segment")
        .agg(*metrics.outcome_counts(F.col("flagged")))
        .withColumns(
            {
                "fraud_precision": share(tp, tp + fp),
                "fraud_recall": share(tp, tp + fn),
                "false_decline_rate": share(fp, fp + tn),
            }
        )
    )


def _with_tuned_threshold(scores: DataFrame, tuning_scores: DataFrame) -> DataFrame:
    thresholds = materialize(
        tuned_outcomes(tuning_scores).select(*MODEL_KEYS, "threshold")
    )
    return lookup_join(scores, thresholds, MODEL_KEYS, "left").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
