"""Tests for gradient boosting on binned blocks, which reproduces MLlib's trees with a much smaller data footprint."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from tests.support import make_feature_vectors
from txnrisk.ml import boosting, passes
from txnrisk.ml.classes import class_weight
from txnrisk.ml.fitting import BoostingParams, export_trees, fit_boosted

COLUMNS = tuple("abcde")


@pytest.fixture(scope="module")
def table(spark):
    """Build training data with two continuous features, a count, a constant and a binary indicator."""
    points = np.random.default_rng(8).normal(size=(3000, len(COLUMNS)))
    points[:500] += 0.7
    points[:, 2], points[:, 3], points[:, 4] = (
        points[:, 2].round(),
        1,
        points[:, 4] > 0.5,
    )
    return make_feature_vectors(spark, points.tolist(), frauds=500)


@pytest.mark.parametrize("depth", [2, 6])
def test_weighted_trees_match_mllib(spark, table, depth):
    train_df = table.withColumns(
        {"features": array_to_vector("features"), "weight": class_weight(5.0)}
    )
    classifier = GBTClassifier(
        labelCol="is_fraud",
        weightCol="weight",
        maxIter=7,
        maxDepth=depth,
        maxBins=64,
        minInstancesPerNode=20,
    )
    expected = export_trees(spark, classifier.setStepSize(0.2).fit(train_df))

    trees = boosting.fit_boosted_trees(
        table, 3000, BoostingParams(7, depth, 0.2, 1.0, 1.0, min_leaf_rows=20), 5.0
    )

    assert [node[:4] for tree in trees for node in tree.walk()] == [
        pytest.approx(node[:4], abs=1e-7) for tree in expected for node in tree.walk()
    ]


def test_partitioning_and_checkpointing_do_not_change_model_or_leak_cached_rdds(
    spark, table, monkeypatch
):
    expected = fit_boosted(table, COLUMNS, BoostingParams(trees=6))
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(passes, "_MIN_TASK_ROWS", 600)
    monkeypatch.setattr(passes, "_MAX_COLLECTED_SUMS", 2)
    for name, value in {
        "_TREES_PER_UPDATE": 2,
        "_TREES_PER_CHECKPOINT": 4,
        "_NODES_PER_PASS": 3,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    assert (
        fit_boosted(table.repartition(9), COLUMNS, BoostingParams(trees=6)) == expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_rejects_missing_feature_values(spark):
    with pytest.raises(ValueError, match="NaN"):
        fit_boosted(
            make_feature_vectors(spark, [[0.0], [None], [1.0]], frauds=1), ["a"]
        )


def test_row_sampling_does_not_evaluate_features(spark):
    df = spark.range(1000).selectExpr(
        "id AS synthetic_no", "array(double(raise_error('computed'))) AS features"
    )
    assert 400 < df.filter(boosting.row_sampling_hash(df, 42) > 0).count() < 600
