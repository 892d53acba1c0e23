"""Tests for exact metrics against pairwise counts and approximate metrics against their error bounds."""

import numpy as np
import pytest

from tests.support import connect, collect_sorted_rows
from txnrisk.operators import approximate, metrics
from txnrisk.plans import evaluation, evaluation_sql, profiling
from txnrisk.plans.features_sql import TRANSACTION_FEATURES
from txnrisk.sources.tables import create_local_dataframe

GROUP_COLUMNS = ["model"]


def score_table(spark, models):
    rows = [
        (name, float(score), bool(label))
        for name, scores_and_labels in models.items()
        for score, label in zip(*scores_and_labels)
    ]
    return create_local_dataframe(
        spark,
        rows,
        spark.range(0).selectExpr("'' model", "0D score", "true fraud").schema,
    )


def pairwise_auc(scores, is_fraud):
    differences = scores[is_fraud][:, None] - scores[~is_fraud]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None


def f1_at(threshold, scores, is_fraud):
    flagged = scores >= threshold
    return 2 * (flagged & is_fraud).sum() / max(flagged.sum() + is_fraud.sum(), 1)


@pytest.fixture(scope="module")
def models():
    rng = np.random.default_rng(5)
    is_fraud = rng.random(4000) < 0.3
    scores = (rng.random(4000) + 0.3 * is_fraud) / 1.3
    return {
        "smooth": (scores, is_fraud),
        "crowded near zero": (scores**40 * 1e-6, is_fraud),
        "tied": (scores.round(1), is_fraud),
        "constant": (np.full(4000, 0.25), is_fraud),
        "no fraud": (scores[:50], np.zeros(50, dtype=bool)),
        "only fraud": (scores[:50], np.ones(50, dtype=bool)),
    }


def test_roc_auc_matches_pairwise_auc(spark, models, small_slices):
    auc_df = metrics.compute_roc_auc(
        metrics.score_curve(score_table(spark, models), GROUP_COLUMNS), GROUP_COLUMNS
    )
    assert {row.model: row.roc_auc for row in auc_df.collect()} == pytest.approx(
        {
            name: pairwise_auc(*scores_and_labels)
            for name, scores_and_labels in models.items()
        },
        abs=1e-13,
    )


def test_ties_resolve_to_lowest_threshold(spark):
    scores = {
        "tie": ([0.9, 0.8, 0.7, 0.6], [1, 0, 1, 0]),
        "useless": ([0.9, 0.8, 0.7], [0, 0, 1]),
        "clean": ([0.4, 0.2], [0, 0]),
    }
    curve_df = metrics.score_curve(score_table(spark, scores), GROUP_COLUMNS)
    thresholds_df = metrics.best_f1(curve_df, GROUP_COLUMNS).select(
        "model", "threshold"
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("clean", 0.2),
        ("tie", 0.7),
        ("useless", 0.7),
    ]
    assert collect_sorted_rows(
        metrics.min_cost_threshold(
            curve_df, GROUP_COLUMNS, missed_cost=1, decline_cost=1
        )
    ) == [
        ("clean", None, 0, 0, 0),
        ("tie", 0.7, 0, 1, 1),
        ("useless", None, 1, 0, 1),
    ]


def test_approximate_metrics_are_within_error_bounds(spark, models):
    bins_df = approximate.binned_curve(score_table(spark, models), GROUP_COLUMNS)
    auc_rows = approximate.roc_auc_with_bounds(bins_df, GROUP_COLUMNS).collect()
    threshold_rows = approximate.approx_best_f1(bins_df, GROUP_COLUMNS).collect()
    assert len(auc_rows) == len(threshold_rows) == len(models)
    for row in auc_rows:
        exact_auc = pairwise_auc(*models[row.model])
        if exact_auc is None:
            assert row.auc_low is row.auc_estimate is row.auc_high is None
        else:
            assert row.auc_low - 1e-12 <= exact_auc <= row.auc_high + 1e-12
            assert (
                row.auc_low <= row.auc_estimate <= row.auc_high <= row.auc_low + 0.005
            )
    for row in threshold_rows:
        scores, is_fraud = models[row.model]
        assert row.f1 == pytest.approx(f1_at(row.threshold, scores, is_fraud))
        assert (
            row.f1
            >= max(f1_at(threshold, scores, is_fraud) for threshold in set(scores))
            - 0.01
        )


def test_approximate_jobs_match_exact_results_within_tolerance(spark, awkward_dir):
    conn = connect(awkward_dir)
    auc_rows = sorted(evaluation.approx_roc_auc(spark, awkward_dir).collect())
    for row, expected_row in zip(
        auc_rows, sorted(conn.sql(evaluation_sql.ROC_AUCS).fetchall()), strict=True
    ):
        assert row[:4] == pytest.approx(expected_row, abs=0.005)
    best_f1_by_model = {
        row[0]: row[-1]
        for row in conn.sql(evaluation_sql.BEST_F1_THRESHOLDS).fetchall()
    }
    for row in evaluation.approx_best_threshold(spark, awkward_dir).collect():
        assert row.f1 == pytest.approx(best_f1_by_model[row.model_name], abs=0.01)


def test_quantile_estimates_are_within_rank_error_tolerance(spark, awkward_dir):
    features = connect(awkward_dir).sql(TRANSACTION_FEATURES).df()
    estimates = profiling.approx_feature_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 5 * 2 * 6
    for row in estimates:
        values = features[row.feature][
            (features.is_fraud == 1) == (row.class_name == "Fraud")
        ].dropna()
        target_rank = len(values) * row.percent_no / 100
        tolerance = len(values) / 1000 + 1
        assert row.n_values == len(values) and (values == row.estimate).any()
        assert (
            (values < row.estimate).sum() + 1 - tolerance
            <= target_rank
            <= (values <= row.estimate).sum() + tolerance
        )


def test_merchant_reach_approximates_exact_distinct_count(spark, training_dir):
    exact_counts = connect(training_dir).sql(
        """SELECT merchant_id, period, count(*), count(*) FILTER (is_fraud = 1), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(txn_ts, '%Y-%m'), 'all']) AS period FROM card_transactions) GROUP BY ALL"""
    )
    estimates = sorted(profiling.approx_merchant_reach(spark, training_dir).collect())
    for row, expected_row in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert row[:4] == expected_row[:4] and row.customers_estimate == pytest.approx(
            expected_row[4], rel=0.03
        )
