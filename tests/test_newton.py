"""Tests that logistic regression converges in few passes over the data."""

import numpy as np
import pytest

from tests.support import make_feature_vectors
from tests.test_models import fit_logistic_newton
from txnrisk.ml import fitting


def test_poorly_scaled_features_converge_in_few_passes(spark):
    points = np.random.default_rng(9).normal(size=(2000, 12))
    points[:300] += 0.6
    points = points.cumsum(axis=1) * np.geomspace(0.01, 100, 12)
    expected_coefs, _ = fit_logistic_newton(points, np.arange(2000) < 300, 4.0)
    sc = spark.sparkContext

    sc.setLocalProperty("spark.jobGroup.id", "logistic fit")
    model = fitting.fit_logistic(
        make_feature_vectors(spark, points.tolist(), frauds=300), "abcdefghijkl", 4.0
    )
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert [*model.coefficients, model.intercept] == pytest.approx(
        expected_coefs, abs=1e-7
    )
    assert len(sc.statusTracker().getJobIdsForGroup("logistic fit")) < 20


def test_high_dimensional_fallback_matches_newton_solver(spark, monkeypatch):
    train_df = make_feature_vectors(
        spark, np.random.default_rng(9).normal(size=(200, 3)).tolist(), frauds=50
    )
    newton_model = fitting.fit_logistic(train_df, "abc")
    monkeypatch.setattr(fitting, "_MAX_NEWTON_INPUTS", 2)
    assert fitting.fit_logistic(train_df, "abc").coefficients == pytest.approx(
        newton_model.coefficients, abs=1e-3
    )


def test_margin_plan_stays_compact_with_many_features(spark):
    rows = [
        (0, [1.0] * 100),
        (1, [None, *[1.0] * 99]),
        (2, None),
        (3, [1.0]),
        (4, [2.0] * 101),
    ]
    df = spark.createDataFrame(rows, "id int, features array<double>")
    scored_df = df.select(
        "id", fitting.LinearModel((0.5,) * 100, 3.0).margin("features").alias("margin")
    )
    assert dict(scored_df.collect()) == {0: 53.0, 1: None, 2: None, 3: None, 4: 103.0}
    assert (
        scored_df._jdf.queryExecution().optimizedPlan().toString().count("features")
        < 10
    )
