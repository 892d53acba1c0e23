"""Exact classifier metrics for many models at once.

The input has a numeric ``score`` and a boolean ``fraud`` column, and ``group_cols`` names the columns
that identify each model. All ranking metrics are derived from the score curve, whose cumulative
counts are distributed across the cluster even when there are few models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.labels import FRAUD, LEGIT
from txnrisk.functions.numbers import WIDE_INTEGER, share
from txnrisk.operators.running import Total, with_running_aggregates
from txnrisk.operators.slicing import SLICE, Slicing
from txnrisk.workspace import materialize

# Avoids division by zero in F1 when precision and recall are both 0.
F1_SMOOTHING = 1e-9


def score_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, used as the ``threshold`` at or above which fraud is predicted.

    ``frauds`` and ``legits`` count the rows with exactly that score, ``tp`` and ``fp`` count those with at
    least that score, and ``n_fraud`` is the model's total number of fraud rows.
    """
    counts = materialize(
        scores.groupBy(*group_cols, (-F.col("score")).alias("_descending")).agg(
            F.count_if("fraud").alias("frauds"),
            F.count_if(~F.col("fraud")).alias("legits"),
        )
    )
    frauds, legits = F.col("frauds"), F.col("legits")
    slicing = Slicing.fit(counts, group_cols, ["_descending"])
    curve = with_running_aggregates(
        counts,
        slicing,
        tp=Total(frauds),
        fp=Total(legits),
        n_fraud=Total(frauds, "all"),
    )
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = share(F.col("tp"), F.col("n_fraud"))
    return curve.withColumns(
        {
            "threshold": 0.0 - F.col("_descending"),
            "fraud_precision": precision,
            "fraud_recall": recall,
            "f1": 2 * precision * recall / (precision + recall + F1_SMOOTHING),
        }
    ).drop("_descending", SLICE)


def area_under_curve() -> Column:
    """Aggregate a curve to ROC AUC: the fraction of fraud/legitimate pairs ranked correctly, ties counting half."""
    twice_concordant = F.col("legits").cast(WIDE_INTEGER) * (
        2 * F.col("tp") - F.col("frauds")
    )
    n_pairs = F.sum("frauds").cast("double") * F.sum("legits")
    return F.try_divide(F.sum(twice_concordant).cast("double"), 2 * n_pairs)


def best_f1_point() -> Column:
    """Aggregate a curve to its point with the highest F1, breaking ties by lowest threshold."""
    point = F.struct("threshold", "fraud_precision", "fraud_recall", "f1", "tp", "fp")
    return F.max_by(point, F.struct("f1", -F.col("threshold")))


def class_totals() -> list[Column]:
    """Return aggregate expressions for the total count of each class in a curve."""
    return [F.sum("frauds").alias("n_fraud"), F.sum("legits").alias("n_legit")]


def compute_roc_auc(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each model's class counts and exact ROC AUC, which is null if a class is missing."""
    return curve.groupBy(*group_cols).agg(
        *class_totals(), area_under_curve().alias("roc_auc")
    )


def best_f1(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each model's threshold with the highest F1, along with its metrics and confusion matrix counts."""
    best = curve.groupBy(*group_cols).agg(
        *class_totals(), best_f1_point().alias("best")
    )
    return best.select(
        *group_cols,
        "best.*",
        (F.col("n_fraud") - F.col("best.tp")).alias("fn"),
        (F.col("n_legit") - F.col("best.fp")).alias("tn"),
    )


def min_cost_threshold(
    curve: DataFrame, group_cols: Sequence[str], missed_cost: int, decline_cost: int
) -> DataFrame:
    """Return the threshold that minimizes the cost of missed frauds and false declines (lowest on ties).

    The threshold is null when approving every payment is cheaper than any threshold.
    """

    def build_candidate(
        threshold: Column, false_negatives: Column, false_positives: Column
    ) -> Column:
        return F.struct(
            (false_negatives * missed_cost + false_positives * decline_cost).alias(
                "total_cost"
            ),
            threshold.alias("threshold"),
            false_negatives.alias("missed_frauds"),
            false_positives.alias("false_declines"),
        )

    best = F.min(
        build_candidate(F.col("threshold"), F.col("n_fraud") - F.col("tp"), F.col("fp"))
    )
    approve_all = build_candidate(
        F.lit(None).cast("double"), F.sum("frauds"), F.lit(0).cast("long")
    )
    chosen = F.when(
        approve_all["total_cost"] < best["total_cost"], approve_all
    ).otherwise(best)
    return (
        curve.groupBy(*group_cols)
        .agg(chosen.alias("chosen"))
        .select(
            *group_cols,
            "chosen.threshold",
            "chosen.missed_frauds",
            "chosen.false_declines",
            "chosen.total_cost",
        )
    )


def outcome_counts(flagged: Column) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    fraud = F.col("fraud")
    return [
        F.count_if(fraud & flagged).alias("tp"),
        F.count_if(~fraud & flagged).alias("fp"),
        F.count_if(fraud & ~flagged).alias("fn"),
        F.count_if(~fraud & ~flagged).alias("tn"),
    ]


def f1_score(true_positives: Column, errors: Column) -> Column:
    """Compute F1 from a class's true positives and errors (``fp + fn``), returning 0 if both are 0."""
    return share(2 * true_positives, 2 * true_positives + errors)


def confusion_cells(confusion_counts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each row of confusion matrix counts into four rows, by actual and predicted class."""
    cells = {
        "tn": (LEGIT, LEGIT),
        "fp": (LEGIT, FRAUD),
        "fn": (FRAUD, LEGIT),
        "tp": (FRAUD, FRAUD),
    }
    rows = [
        F.struct(
            F.lit(actual).alias("actual_class"),
            F.lit(predicted).alias("predicted_class"),
            F.col(cell).alias("n_txns"),
        )
        for cell, (actual, predicted) in cells.items()
    ]
    return confusion_counts.select(*id_cols, F.inline(F.array(*rows)))


def class_report(confusion_counts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Expand each row of confusion matrix counts into per-class, macro average and weighted average rows."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    n_legit = tn + fp
    n_fraud = tp + fn
    total = tp + fp + fn + tn
    legit_metrics = (share(tn, tn + fn), share(tn, n_legit), f1_score(tn, fp + fn))
    fraud_metrics = (share(tp, tp + fp), share(tp, n_fraud), f1_score(tp, fp + fn))

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            m.alias(column)
            for m, column in zip(
                metrics, ("precision_score", "recall_score", "f1_score")
            )
        ]
        return F.struct(
            F.lit(name).alias("report_line"), *metric_cols, support.alias("n_actual")
        )

    report_rows = F.array(
        build_row(LEGIT, legit_metrics, n_legit),
        build_row(FRAUD, fraud_metrics, n_fraud),
        build_row(
            "macro avg",
            [(a + b) / 2 for a, b in zip(legit_metrics, fraud_metrics)],
            total,
        ),
        build_row(
            "weighted avg",
            [
                share(a * n_legit + b * n_fraud, total)
                for a, b in zip(legit_metrics, fraud_metrics)
            ],
            total,
        ),
    )
    return confusion_counts.select(
        *id_cols, F.inline(report_rows), share(tp + tn, total).alias("accuracy")
    )


def calibration(
    scores: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per equal-width score bin."""
    score = F.col("score")
    label = F.col("fraud").cast("int")
    # Compare against each bin edge, since multiplying first can round a score into the wrong bin.
    bin_no = sum(
        ((score >= edge / bins).cast("int") for edge in range(1, bins)), F.lit(0)
    )
    return scores.groupBy(*group_cols, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_txns"),
        F.count_if("fraud").alias("n_fraud"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("fraud_rate"),
        F.avg((score - label) * (score - label)).alias("brier"),
    )
