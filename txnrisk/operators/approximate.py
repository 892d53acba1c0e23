"""Approximate metrics with guaranteed error bounds, for score logs where the exact curve is too expensive.

Scores are counted in a fixed number of bins whose edges are approximate quantiles of the *fraud*
scores. Scores equal to an edge get their own bin, so ties add no error, and a bin between
two edges holds at most ``1 / QUANTILES + 2 / SKETCH_ACCURACY`` of the fraud rows, about 0.4%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.arrays import bisect_prefix_length
from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.functions.numbers import share
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.metrics import class_totals
from txnrisk.workspace import materialize

QUANTILES = 255
SKETCH_ACCURACY = 10_000


def binned_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts in each bin and at or above it. ``scores`` is scanned twice and never fully shuffled."""
    percentiles_sql = ", ".join(
        f"{step / QUANTILES}D" for step in range(1, QUANTILES + 1)
    )
    quantiles = F.percentile_approx(
        "score", F.expr(f"array({percentiles_sql})"), SKETCH_ACCURACY
    )
    edges = materialize(
        scores.filter("fraud")
        .groupBy(*group_cols)
        .agg(F.array_distinct(quantiles).alias("_edges"))
    )
    edges_below = bisect_prefix_length(
        QUANTILES, lambda index: F.get("_edges", index) < F.col("score")
    )
    binned = lookup_join(
        scores, edges, group_cols, "left", spread_by="score"
    ).withColumn("_below", edges_below)
    on_edge = F.get("_edges", "_below").eqNullSafe(F.col("score"))
    bins = binned.groupBy(*group_cols, "_below", on_edge.alias("on_edge")).agg(
        F.min("score").alias("threshold"),
        F.count_if("fraud").alias("frauds"),
        F.count_if(~F.col("fraud")).alias("legits"),
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(F.desc("threshold"))
    return bins.withColumns(
        {
            "tp": F.sum("frauds").over(cumulative_window),
            "fp": F.sum("legits").over(cumulative_window),
            "all_frauds": F.sum("frauds").over(group_window),
        }
    )


def roc_auc_with_bounds(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC with error bounds. Only pairs that share a bin between two edges have an unknown order."""
    n_fraud = F.col("frauds")
    n_legit = F.col("legits").cast("double")
    n_pairs = F.sum(n_fraud) * F.sum(n_legit)
    estimate = F.sum(n_legit * (F.col("tp") - n_fraud / 2))
    max_error = F.sum(F.when(~F.col("on_edge"), n_legit * n_fraud / 2).otherwise(0.0))
    return bins.groupBy(*group_cols).agg(
        *class_totals(),
        F.try_divide(estimate, n_pairs).alias("auc_estimate"),
        F.try_divide(estimate - max_error, n_pairs).alias("auc_low"),
        F.try_divide(estimate + max_error, n_pairs).alias("auc_high"),
    )


def approx_best_f1(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the bin boundary with the highest exact F1.

    Raising the optimal threshold to the next edge loses at most one bin of true positives and adds no false
    positives, which reduces F1 by less than 0.01. A group with no fraud rows uses the default threshold.
    """
    f1 = share(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("all_frauds"))
    best_threshold = F.max_by("threshold", F.struct(f1, -F.col("threshold")))
    return bins.groupBy(*group_cols).agg(
        F.sum(F.col("frauds") + F.col("legits")).alias("n_scores"),
        F.sum("frauds").alias("n_fraud"),
        F.when(F.sum("frauds") > 0, best_threshold)
        .otherwise(DEFAULT_THRESHOLD)
        .alias("threshold"),
        F.max(f1).alias("f1"),
    )
