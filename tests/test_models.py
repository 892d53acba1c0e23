"""Tests for tree scoring, feature attribution and model convergence against reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tests.support import connect, make_feature_vectors
from txnrisk.ml.bundle import MAX_TREES_SETTING, ModelBundle, BundleStore, load_bundle
from txnrisk.ml.fitting import BoostingParams, export_trees, fit_boosted, fit_logistic
from txnrisk.ml.scaling import Scaler
from txnrisk.ml.scoring import with_probability
from txnrisk.ml.trees import Node, TreeModel
from txnrisk.plans.preparation_sql import STANDARDIZED_FEATURES
from txnrisk.plans.requests_sql import ALIGNED_REQUESTS
from txnrisk.plans.training import logistic_coefficients

COLUMNS = tuple("abcdef")


def random_tree(rng: random.Random, depth: int) -> Node:
    """Build a random tree that often repeats a feature along a path and never splits on the last feature."""
    if depth == 0 or rng.random() < 0.15:
        return Node(rng.randint(1, 50), rng.uniform(-1, 1))
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    return Node(
        left.cover + right.cover,
        None,
        rng.randrange(len(COLUMNS) - 1),
        rng.randint(1, 3),
        left,
        right,
    )


def expected_value(node: Node, point, known_features) -> float:
    if node.is_leaf:
        return node.value
    if node.feature in known_features:
        return expected_value(
            node.left if point[node.feature] < node.cut else node.right,
            point,
            known_features,
        )
    return sum(
        expected_value(child, point, known_features) * child.cover / node.cover
        for child in (node.left, node.right)
    )


def brute_force_shapley(model: TreeModel, point) -> np.ndarray:
    shap_values = np.zeros(len(model.columns))
    for tree in model.trees:
        split_features = {node.feature for node in tree.walk() if not node.is_leaf}
        subsets = [
            frozenset(subset)
            for size in range(len(split_features) + 1)
            for subset in combinations(split_features, size)
        ]
        subset_values = {
            subset: expected_value(tree, point, subset) for subset in subsets
        }
        for subset in subsets:
            for feature in split_features - subset:
                weight = 1 / (
                    len(split_features)
                    * math.comb(len(split_features) - 1, len(subset))
                )
                shap_values[feature] += weight * (
                    subset_values[subset | {feature}] - subset_values[subset]
                )
    return shap_values


def fit_logistic_newton(
    points: np.ndarray, is_fraud: np.ndarray, fraud_weight: float
) -> tuple[np.ndarray, float]:
    """Return the optimal coefficients (intercept last) and their objective value."""
    design_matrix = np.c_[points, np.ones(len(points))]
    weights = np.where(is_fraud, fraud_weight, 1.0)
    penalty = np.diag([1.0] * points.shape[1] + [0.0])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefs))
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
            + penalty
        )
        coefs -= np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probabilities - is_fraud)) + penalty @ coefs,
        )
    return (
        coefs,
        weights @ np.logaddexp(0, np.where(is_fraud, -1, 1) * (design_matrix @ coefs))
        + coefs @ penalty @ coefs / 2,
    )


@pytest.fixture(scope="module")
def model() -> TreeModel:
    rng = random.Random(4)
    return TreeModel(
        COLUMNS,
        (Node(5, 0.5), *(random_tree(rng, depth) for depth in (1, 2, 4, 4, 4, 4, 6))),
        -0.3,
    )


@pytest.fixture(scope="module")
def labelled_points() -> np.ndarray:
    """Return a feature matrix with one constant column and fraud in the first 60 rows."""
    points = np.random.default_rng(6).normal(size=(400, len(COLUMNS))).round(1)
    points[:60, :2] += 1
    points[:, 3] = 1
    return points


def test_exported_trees_match_mllib_scores_including_at_split_thresholds(
    spark, labelled_points
):
    def make_mllib_input(points):
        return make_feature_vectors(spark, points, frauds=60).withColumn(
            "vector", array_to_vector("features")
        )

    classifier = GBTClassifier(
        featuresCol="vector", labelCol="is_fraud", maxIter=4, maxDepth=4
    )
    mllib_model = classifier.fit(make_mllib_input(labelled_points))
    model = TreeModel(COLUMNS, export_trees(spark, mllib_model))
    splits = [node for tree in model.trees for node in tree.walk() if not node.is_leaf]
    boundary_points = [
        np.full(len(COLUMNS), value)
        for node in splits
        for value in (node.cut, math.nextafter(node.cut, -math.inf))
    ]

    scored_df = with_probability(
        mllib_model.transform(make_mllib_input([*labelled_points, *boundary_points])),
        model,
    )

    assert (
        scored_df.agg(
            F.max(F.abs(vector_to_array("probability")[1] - F.col("fraud_probability")))
        ).first()[0]
        < 1e-12
    )
    assert (
        all(node.cover == node.left.cover + node.right.cover for node in splits)
        and model.trees[0].cover == 400
    )


def test_boosting_is_independent_of_input_partitioning(spark, labelled_points):
    train_df = make_feature_vectors(spark, labelled_points, frauds=60)
    params = BoostingParams(trees=3)
    assert fit_boosted(train_df, COLUMNS, params) == fit_boosted(
        train_df.repartition(7), COLUMNS, params
    )


def test_boosting_is_independent_of_cluster_parallelism(spark, monkeypatch, configure):
    points = np.random.default_rng(7).normal(size=(40_000, len(COLUMNS)))
    points[:8000] += 0.5
    train_df = make_feature_vectors(spark, points.tolist(), frauds=8000)
    models = []
    for cores, partitions in ((2, 3), (64, 16)):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", partitions)
        models.append(
            fit_boosted(
                train_df.repartition(partitions), COLUMNS, BoostingParams(trees=4)
            )
        )
    assert models[0] == models[1]


def test_load_bundle_enforces_configured_max_trees(spark, sample_dir, configure):
    configure(MAX_TREES_SETTING, 199)
    with pytest.raises(ValueError, match=MAX_TREES_SETTING):
        load_bundle(spark, sample_dir)


def test_logistic_fit_matches_reference_newton_solver(spark, labelled_points):
    expected_coefs, expected_objective = fit_logistic_newton(
        labelled_points, np.arange(400) < 60, fraud_weight=5.0
    )
    train_df = make_feature_vectors(spark, labelled_points, frauds=60)

    model = fit_logistic(train_df, COLUMNS, fraud_weight=5.0)

    assert model.objective(train_df, 5.0) == pytest.approx(expected_objective, rel=1e-7)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        expected_coefs, abs=1e-3
    )


def test_coefficients_job_converges_on_edge_case_data(spark, awkward_dir):
    train_pdf = (
        connect(awkward_dir)
        .sql(f"FROM ({STANDARDIZED_FEATURES}) WHERE split_name = 'train'")
        .df()
    )
    is_fraud = (train_pdf.is_fraud == 1).to_numpy()
    expected_coefs, expected_objective = fit_logistic_newton(
        np.stack(train_pdf.features), is_fraud, (~is_fraud).sum() / is_fraud.sum()
    )

    coefficients = logistic_coefficients(spark, awkward_dir).collect()

    assert (
        len(coefficients) == len(expected_coefs)
        and coefficients[-1].column_name == "intercept"
    )
    assert coefficients[0].objective == pytest.approx(expected_objective, rel=1e-6)


@pytest.mark.parametrize("fit", [fit_boosted, fit_logistic])
def test_single_class_input_produces_constant_model(spark, labelled_points, fit):
    train_df = make_feature_vectors(spark, labelled_points, frauds=0)
    (probability,) = (
        with_probability(train_df, fit(train_df, COLUMNS))
        .select("fraud_probability")
        .distinct()
        .collect()
    )
    assert 0 < probability[0] < 0.01


def test_bundles_round_trip_and_latest_version_loads_by_default(spark, model, tmp_path):
    store = BundleStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    first_bundle = ModelBundle(
        "first", model, 0.1 + 0.2, Scaler(tuple(np.arange(11) / 3), (1 / 7,) * 11)
    )
    second_bundle = ModelBundle("second", TreeModel(("amount",), ()), 1.0)
    store.save(first_bundle)
    store.save(second_bundle)
    assert (store.load(0), load_bundle(spark, str(tmp_path))) == (
        first_bundle,
        second_bundle,
    )
