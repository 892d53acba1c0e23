"""Training of logistic regression and boosted tree classifiers, and conversion of fitted MLlib trees."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.labels import is_fraud
from txnrisk.ml.batches import weighted_sum
from txnrisk.ml.boosting import BoostingParams, fit_boosted_trees
from txnrisk.ml.classes import ClassCounts, class_weight
from txnrisk.ml.newton import minimise_log_loss
from txnrisk.ml.trees import Node, TreeModel
from txnrisk.workspace import checkpoint, scratch_folder

# The cost of a Newton iteration is quadratic in the number of features. Wider models fall back to MLlib's L-BFGS.
_MAX_NEWTON_INPUTS = 256
# MLlib makes hundreds of passes, so the overhead of small tasks outweighs the added parallelism. Both the
# number and the size of partitions grow with the row count, until the size reaches its limit.
_MIN_TASK_ROWS = 8_000
_MAX_TASK_ROWS = 1_000_000

# Defaults for class-weighted training: few trees and a high learning rate. Row subsampling is disabled so that
# node covers are exact row counts.
QUICK_BOOSTING = BoostingParams(
    trees=12, learning_rate=0.2, row_share=1.0, column_share=1.0, min_leaf_rows=20
)


@dataclass(frozen=True)
class LinearModel:
    coefficients: tuple[float, ...]
    intercept: float

    def margin(self, features: str) -> Column:
        """Return the log-odds of fraud for a feature vector column."""
        return weighted_sum(features, self.coefficients, self.intercept)

    def objective(self, rows: DataFrame, fraud_weight: float = 1.0) -> float:
        """Evaluate the ``fit_logistic`` objective (weighted log loss plus L2 penalty) for this model on ``rows``."""
        neg_margin = F.col("margin") * F.when(is_fraud(), -1).otherwise(1)
        loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
        scored = rows.withColumn("margin", self.margin("features"))
        total_loss = (
            scored.agg(F.sum(class_weight(fraud_weight) * loss)).first()[0] or 0.0
        )
        return total_loss + sum(weight**2 for weight in self.coefficients) / 2


def fit_logistic(
    rows: DataFrame,
    columns: Sequence[str],
    fraud_weight: float = 1.0,
    max_iterations: int = 1000,
    counts: ClassCounts | None = None,
) -> LinearModel:
    """Fit logistic regression by minimising the total weighted log loss plus half the sum of squared coefficients.

    The intercept is not penalised. Pass precomputed class ``counts`` to avoid an extra scan of the data.
    """
    counts = counts or ClassCounts.of(rows)
    if not counts.has_both:
        return LinearModel((0.0,) * len(columns), _prior_margin(counts))
    if len(columns) <= _MAX_NEWTON_INPUTS:
        weights = minimise_log_loss(
            rows, counts.total, len(columns), fraud_weight, max_iterations
        ).tolist()
        return LinearModel(tuple(weights[:-1]), weights[-1])
    # MLlib averages the losses, so the penalty is divided by the total weight as well.
    total_weight = counts.legit + counts.fraud * fraud_weight
    fitted = LogisticRegression(
        maxIter=max_iterations,
        regParam=1 / total_weight,
        standardization=False,
        tol=1e-7,
        weightCol="weight",
    ).fit(_prepare_training_data(rows, counts, len(columns), fraud_weight))
    return LinearModel(tuple(fitted.coefficients.toArray().tolist()), fitted.intercept)


def fit_boosted(
    rows: DataFrame,
    columns: Sequence[str],
    settings: BoostingParams = BoostingParams(),
    fraud_weight: float = 1.0,
    counts: ClassCounts | None = None,
) -> TreeModel:
    """Fit a boosted ``TreeModel`` for scoring and explanation. See ``fit_logistic`` for ``counts``."""
    counts = counts or ClassCounts.of(rows)
    if not counts.has_both:
        return TreeModel(tuple(columns), (), _prior_margin(counts))
    return TreeModel(
        tuple(columns), fit_boosted_trees(rows, counts.total, settings, fraud_weight)
    )


def export_trees(
    spark: SparkSession, fitted: GBTClassificationModel
) -> tuple[Node, ...]:
    """Convert MLlib trees to ``Node`` trees with leaf values in log-odds.

    The model is saved and read back because MLlib offers no other public access to its nodes.
    """
    with scratch_folder(spark) as model_dir:
        fitted.save(model_dir)
    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        nodes_by_tree[tree_id][node.id] = node

    def convert(nodes: dict[int, Row], node_id: int, scale: float) -> Node:
        node = nodes[node_id]
        if node.leftChild < 0:
            return Node(node.rawCount, node.prediction * scale)
        # MLlib routes values less than or equal to its threshold to the left child.
        threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        left = convert(nodes, node.leftChild, scale)
        right = convert(nodes, node.rightChild, scale)
        return Node(
            node.rawCount, None, node.split.featureIndex, threshold, left, right
        )

    # MLlib's margin is half the log-odds.
    return tuple(
        convert(nodes_by_tree[tree_id], 0, 2 * weight)
        for tree_id, weight in enumerate(fitted.treeWeights)
    )


def _prepare_training_data(
    rows: DataFrame, counts: ClassCounts, num_features: int, fraud_weight: float
) -> DataFrame:
    """Convert rows to MLlib's input format, with deterministic partitioning and ordering based on a content hash."""
    num_partitions = max(
        math.ceil(math.sqrt(counts.total / _MIN_TASK_ROWS)),
        counts.total // _MAX_TASK_ROWS,
    )
    shuffled = rows.withColumn("_place", F.xxhash64(*rows.columns)).repartition(
        num_partitions, "_place"
    )
    examples = shuffled.sortWithinPartitions("_place").select(
        array_to_vector(F.col("features")).alias(
            "features", metadata={"ml_attr": {"num_attrs": num_features}}
        ),
        is_fraud().cast("double").alias("label"),
        class_weight(fraud_weight).alias("weight"),
    )
    return checkpoint(examples)


def _prior_margin(counts: ClassCounts) -> float:
    """Return the log-odds of the smoothed fraud rate, used as a fallback when a class is missing."""
    return math.log((counts.fraud + 0.5) / (counts.legit + 0.5))
