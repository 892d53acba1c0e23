"""Gradient boosting for log loss (Friedman, 2001), with the step sizes and splits of MLlib's ``GBTClassifier``.

Each row is binned once into a few dozen bytes cached on the executors. Each tree level takes one pass to aggregate
histograms. Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, RowRandom
from txnrisk.functions.labels import is_fraud
from txnrisk.ml import histograms
from txnrisk.ml.batches import to_finite_matrix
from txnrisk.ml.binning import Binning
from txnrisk.ml.passes import sum_over_partitions, kept, tasks_per_pass
from txnrisk.ml.trees import Node
from txnrisk.workspace import checkpoint

# As in MLlib, bin bounds are fitted on a sample of about this many rows, or the bin count squared if that is larger.
_BINNING_SAMPLE_ROWS = 10_000
_NODES_PER_PASS = 16
# Persisting updated margins costs as much as applying several trees in every pass.
_TREES_PER_UPDATE = 5
# Each margin update extends the RDD lineage, so checkpoint periodically to truncate it.
_TREES_PER_CHECKPOINT = 100


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with log loss. The defaults are those of the main classifier."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    bins: int = 64
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        rates_valid = all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.column_share)
        )
        if (
            not rates_valid
            or self.trees < 1
            or self.depth < 0
            or self.bins < 2
            or self.min_leaf_rows < 1
        ):
            raise ValueError(f"A setting is out of range in {self}")


def fit_boosted_trees(
    df: DataFrame, num_rows: int, settings: BoostingParams, fraud_weight: float
) -> tuple[Node, ...]:
    """Fit boosted trees on ``num_rows`` labelled rows. The result is independent of row order and partitioning."""
    sampling_hash = row_sampling_hash(df, settings.seed)
    examples = df.select(
        "features", is_fraud().cast("byte").alias("label"), sampling_hash.alias("draw")
    )
    class_weights = np.array([1.0, fraud_weight])
    binning = _fit_binning(examples, num_rows, settings.bins, class_weights)
    grower = _TreeGrower(binning, settings, class_weights)
    fields = list(map(tuple, binning.fields))
    blocks = kept(
        _build_binned_rdd(examples, binning, tasks_per_pass(df.sparkSession, num_rows))
    )
    trees, pending_trees, stale_rdds = [], (), []

    def compute_histograms(*args) -> np.ndarray:
        sums = sum_over_partitions(
            blocks, partial(histograms.measure, fields, pending_trees, *args)
        )
        while stale_rdds:
            stale_rdds.pop().unpersist()
        return sums

    try:
        for iteration in range(settings.trees):
            if len(pending_trees) == _TREES_PER_UPDATE:
                stale_rdds.append(blocks)
                blocks, pending_trees = (
                    kept(blocks.map(partial(histograms.advanced, pending_trees))),
                    (),
                )
                if iteration % _TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
            # In half log-odds, the first tree fits labels -1 and 1 without shrinkage; later trees fit 4x the residual.
            tree, heap_tree = grower.grow(
                compute_histograms, 8 * settings.learning_rate if iteration else 4
            )
            trees.append(tree)
            pending_trees += (heap_tree,)
    finally:
        for rdd in (blocks, *stale_rdds):
            rdd.unpersist()
    return tuple(trees)


def row_sampling_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash per row. Uses ID columns if present, so sampling can precede computing feature vectors."""
    id_columns = [name for name in ("txn_id", "synthetic_no") if name in df.columns]
    return RowRandom(seed, *(id_columns or df.columns)).bits("boosting")


def _fit_binning(
    examples: DataFrame, num_rows: int, max_bins: int, class_weights: np.ndarray
) -> Binning:
    sample = examples.filter(
        F.pmod("draw", F.lit(num_rows)) < max(max_bins**2, _BINNING_SAMPLE_ROWS)
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return Binning.fit(
        to_finite_matrix(sample["features"]),
        class_weights[sample["label"].to_numpy()],
        max_bins,
    )


def _build_binned_rdd(
    examples: DataFrame, binning: Binning, num_partitions: int
) -> RDD:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = binning.encode(to_finite_matrix(batch["features"]))
            arrays = (
                codes,
                batch["label"].to_numpy(),
                batch["draw"].to_numpy().astype(np.uint32),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["codes", "labels", "draws"]
            )

    # A retried task could batch its rows differently, so checkpoint before repartitioning.
    encoded_batches = checkpoint(
        examples.mapInArrow(encode, "codes binary, labels binary, draws binary")
    )
    return encoded_batches.repartition(num_partitions).rdd.mapPartitions(
        partial(histograms.as_blocks, binning.code_type)
    )


class _TreeGrower:
    """Grows trees by choosing the splits that most reduce weighted residual variance, sampling features per node."""

    def __init__(
        self, binning: Binning, settings: BoostingParams, class_weights: np.ndarray
    ):
        self._binning = binning
        self._settings = settings
        self._class_weights = class_weights
        self._random = np.random.default_rng(settings.seed % 2**64)
        self._features = np.repeat(
            np.arange(len(binning.fields)), [field.bins for field in binning.fields]
        )
        self._bins = np.concatenate([np.arange(field.bins) for field in binning.fields])

    def grow(
        self, compute_histograms: Callable[..., np.ndarray], step_size: float
    ) -> tuple[Node, tuple]:
        """Grow a tree whose leaf values are ``step_size`` times their mean residual.

        Return both the root node and the heap-indexed form that executors evaluate.
        """
        sampling = int(self._random.integers(2**32)) | 1, self._settings.row_share
        level = {1: compute_histograms({}, [1], sampling)[0]}
        totals = {1: level[1][..., self._features == 0].sum(axis=-1)}
        splits = {}
        tests = {}
        for remaining_depth in reversed(range(self._settings.depth)):
            smaller_children = []
            for node, histogram in sorted(level.items()):
                if best := self._best_split(histogram, totals[node]):
                    splits[node], left = best
                    tests[node] = self._binning.test(*splits[node])
                    totals[2 * node], totals[2 * node + 1] = left, totals[node] - left
                    smaller_children.append(
                        min(
                            2 * node,
                            2 * node + 1,
                            key=lambda child: totals[child][0].sum(),
                        )
                    )
            parents, level = level, {}
            for nodes in batched(
                smaller_children if remaining_depth else (), _NODES_PER_PASS
            ):
                for node, histogram in zip(
                    nodes, compute_histograms(tests, nodes, sampling)
                ):
                    level[node], level[node ^ 1] = (
                        histogram,
                        parents[node // 2] - histogram,
                    )
        leaf_values = np.zeros(max(totals) + 1)

        def build_node(node: int) -> Node:
            cover = int(totals[node][0].sum())
            if node not in splits:
                leaf_values[node] = (
                    step_size * self._weight_and_mean(totals[node])[1] if cover else 0.0
                )
                return Node(cover, float(leaf_values[node]))
            feature, last_bin = splits[node]
            threshold = math.nextafter(
                self._binning.bounds[feature][last_bin], math.inf
            )
            return Node(
                cover,
                None,
                feature,
                threshold,
                build_node(2 * node),
                build_node(2 * node + 1),
            )

        return build_node(1), (tests, leaf_values)

    def _best_split(
        self, histogram: np.ndarray, total: np.ndarray
    ) -> tuple[tuple[int, int], np.ndarray] | None:
        """Return the best split as ``((feature, last_left_bin), left_sums)``, or None if no split has any gain."""
        num_features = len(self._binning.fields)
        total = total[..., None]
        is_sampled = self._random.permutation(num_features) < math.ceil(
            self._settings.column_share * num_features
        )
        # Each preceding feature's bins count every row once, so subtract their totals from the cumulative sum.
        left = histogram.cumsum(axis=-1) - self._features * total
        min_child_rows = np.minimum(left[0].sum(axis=0), (total - left)[0].sum(axis=0))
        candidates = np.flatnonzero(
            is_sampled[self._features]
            & (min_child_rows >= self._settings.min_leaf_rows)
        )
        left = left[..., candidates]
        (left_weight, left_mean), (right_weight, right_mean) = map(
            self._weight_and_mean, (left, total - left)
        )
        has_gain = np.abs(left_mean - right_mean) > 1 / histograms.ERROR_SCALE
        if not has_gain.any():
            return None
        best = np.argmax(
            has_gain * left_weight * right_weight * (left_mean - right_mean) ** 2
        )
        return (
            int(self._features[candidates[best]]),
            int(self._bins[candidates[best]]),
        ), left[..., best]

    def _weight_and_mean(
        self, sums: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and weighted mean residual. Residuals are positive for fraud rows."""
        ((num_legit, num_fraud), (legit_errors, fraud_errors)), (
            legit_weight,
            fraud_weight,
        ) = (sums, self._class_weights)
        weight = num_legit * legit_weight + num_fraud * fraud_weight
        return (
            weight,
            (fraud_errors * fraud_weight - legit_errors * legit_weight)
            / histograms.ERROR_SCALE
            / weight,
        )
