"""Tests for train/test splitting, scaling, nearest-neighbour search and oversampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import connect, collect_sorted_rows, make_feature_vectors
from txnrisk.ml import layout
from txnrisk.ml.classes import ClassCounts
from txnrisk.ml.scaling import Scaler
from txnrisk.ml.split import split_stratified
from txnrisk.plans import preparation, preparation_sql
from txnrisk.schemas import CATEGORICAL_FEATURES


def brute_force_neighbours(points, k=3):
    neighbours = []
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        candidates = sorted(
            (distance, neighbour_id)
            for neighbour_id, distance in enumerate(distances)
            if neighbour_id != point_id
        )
        neighbours += [
            (point_id, rank, neighbour_id, float(distance))
            for rank, (distance, neighbour_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize(("frauds", "rows"), [(0, 2), (3, 10), (1_503, 200_001)])
def test_split_holds_out_exactly_20_percent_of_each_class(spark, frauds, rows):
    df = spark.range(rows).selectExpr(
        "id AS txn_id", f"if(id < {frauds}, 1, id % 2 * 2) AS is_fraud"
    )
    test_df = split_stratified(df).where("split_name = 'test'")
    assert test_df.agg(F.count_if(F.expr("is_fraud = 1")), F.count("*")).first() == (
        round(frauds / 5),
        round(frauds / 5) + round((rows - frauds) / 5),
    )


def test_split_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(30_000).selectExpr("id AS txn_id", "int(id % 50 = 0) AS is_fraud")

    def get_holdout_ids(input_df, seed):
        return {
            row.txn_id
            for row in split_stratified(input_df, seed=seed)
            .where("split_name = 'test'")
            .collect()
        }

    holdout_ids = get_holdout_ids(df, 42)
    assert (
        holdout_ids == get_holdout_ids(df.repartition(5), 42) != get_holdout_ids(df, 43)
    )
    assert all(
        0.17 < count / 3000 < 0.23
        for count in Counter(txn_id // 3000 for txn_id in holdout_ids).values()
    )


def test_scaler_centres_constant_features_and_skips_indicator_columns(spark):
    points = np.random.default_rng(1).normal(5, 3, (30, 13))
    points[:, 2] = 0.1
    df = make_feature_vectors(spark, points).repartition(4)
    expected = points.copy()
    stddevs = np.where(np.arange(11) == 2, 1, points[:, :11].std(axis=0))
    expected[:, :11] = (points[:, :11] - points[:, :11].mean(axis=0)) / stddevs

    scaled_rows = Scaler.fit(df).transform(df).orderBy("txn_id").collect()

    np.testing.assert_allclose(
        [row.features for row in scaled_rows], expected, atol=1e-12
    )
    assert collect_sorted_rows(
        Scaler.fit(df.limit(0)).transform(df)
    ) == collect_sorted_rows(df)


def test_high_cardinality_categoricals_are_rejected_unless_limit_is_raised(
    spark, configure
):
    df = spark.range(layout.MAX_LEVELS).selectExpr(
        *[f"string(id) AS {name}" for name in CATEGORICAL_FEATURES]
    )
    with pytest.raises(ValueError, match="levels"):
        layout.fit_columns(df)
    configure(layout.MAX_LEVELS_SETTING, 3 * layout.MAX_LEVELS)
    assert len(layout.fit_columns(df)) > 3 * layout.MAX_LEVELS


def test_approximate_neighbours_have_high_recall_and_bounded_distance_error(
    spark, training_dir
):
    exact_distances = {
        row[:2]: row[3]
        for row in connect(training_dir).sql(preparation_sql.NEAREST_FRAUDS).fetchall()
    }
    approx_distances = {
        row[:2]: row.distance
        for row in preparation.approx_fraud_neighbours(spark, training_dir).collect()
    }
    assert approx_distances.keys() == exact_distances.keys()
    assert all(
        exact_distances[key] - 1e-9 <= distance <= 1.5 * exact_distances[key] + 1e-9
        for key, distance in approx_distances.items()
    )
    assert (
        np.mean(
            [
                distance <= exact_distances[txn_id, 3] + 1e-9
                for (txn_id, _), distance in approx_distances.items()
            ]
        )
        >= 0.95
    )


def test_split_and_oversampling_jobs_handle_edge_case_data(
    spark, awkward_dir, tmp_path
):
    conn = connect(awkward_dir)
    scaled_pdf = (
        conn.sql(preparation_sql.STANDARDIZED_FEATURES).df().set_index("txn_id")
    )
    neighbour_pairs = {
        (row[0], row[2]) for row in conn.sql(preparation_sql.NEAREST_FRAUDS).fetchall()
    }

    split_pdf = preparation.stratified_split(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    synthetic_pdf = preparation.smote_oversample(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()

    assert sorted(split_pdf.txn_id) == sorted(scaled_pdf.index)
    for _, split_names in split_pdf.split_name.groupby(split_pdf.is_fraud == 1):
        assert (split_names == "test").sum() == round(len(split_names) / 5)
    assert (
        set(zip(synthetic_pdf.base_txn_id, synthetic_pdf.neighbour_txn_id))
        <= neighbour_pairs
    )
    base_vectors, neighbour_vectors = (
        np.stack(scaled_pdf.features[ids])
        for ids in (synthetic_pdf.base_txn_id, synthetic_pdf.neighbour_txn_id)
    )
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features),
        base_vectors
        + synthetic_pdf.mix.to_numpy()[:, None] * (neighbour_vectors - base_vectors),
        atol=1e-9,
    )
    legit_count = (
        (scaled_pdf.split_name == "train") & (scaled_pdf.is_fraud != 1)
    ).sum()
    assert ClassCounts.of(
        spark.read.parquet(str(tmp_path / "balanced_training.parquet"))
    ) == (legit_count, legit_count)
