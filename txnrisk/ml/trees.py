"""Column functions that compute a boosted tree model's margin and exact SHAP values.

The contribution of a group of leaves to a row's margin or SHAP values depends only on the branches
the row takes at their few ancestor splits. Contributions are precomputed into lookup tables once per
model, so tasks only run vectorized comparisons and lookups on Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.ml.batches import register_pickle_by_value, to_matrix, to_list_array

# Leaves share a lookup table if they have at most this many ancestor splits in total (256 entries).
_SPLITS_PER_TABLE = 8


class Node(NamedTuple):
    """A leaf with its ``value`` in log-odds, or a split that routes feature values below ``cut`` to the left child.

    ``cover`` is the number of training rows that reached the node.
    """

    cover: int
    value: float | None = None
    feature: int | None = None
    cut: float | None = None
    left: Node | None = None
    right: Node | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        if not self.is_leaf:
            yield from self.left.walk()
            yield from self.right.walk()


class _PathStep(NamedTuple):
    """One branch on a root-to-leaf path, with the fraction of the split's cover that follows it."""

    feature: int
    cut: float
    to_left: bool
    share: float


class _Leaf(NamedTuple):
    value: float
    path: tuple[_PathStep, ...]


class _LookupTable(NamedTuple):
    """Per-output contributions, indexed by a bit pattern with one bit per split (set for the left branch)."""

    splits: list[tuple[int, float]]
    amounts: dict[int, np.ndarray]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble over the features in ``columns``. The tree outputs and ``base_margin`` sum to the log-odds."""

    columns: tuple[str, ...]
    trees: tuple[Node, ...]
    base_margin: float = 0.0

    @property
    def expected_margin(self) -> float:
        """The SHAP base value: ``base_margin`` plus each tree's cover-weighted mean leaf value."""
        weighted_values = (
            node.value * node.cover / tree.cover
            for tree in self.trees
            for node in tree.walk()
            if node.is_leaf
        )
        return self.base_margin + sum(weighted_values)

    def margin(self, features: Column | str) -> Column:
        """Return the log-odds of fraud for a feature vector."""
        return (
            _sum_table_lookups(self._margin_tables, 1, features)[0] + self.base_margin
        )

    def attributions(self, features: Column | str) -> Column:
        """Return each feature's SHAP value. These values and ``expected_margin`` sum to the margin.

        These are the path-dependent values of Lundberg et al. (2020).
        """
        return _sum_table_lookups(
            [_build_attribution_table(leaves) for leaves in self._leaf_groups],
            len(self.columns),
            features,
        )

    @cached_property
    def _leaf_groups(self) -> list[list[_Leaf]]:
        return [group for tree in self.trees for group in _group_leaves(tree, ())]

    @cached_property
    def _margin_tables(self) -> list[_LookupTable]:
        return [_build_margin_table(leaves) for leaves in self._leaf_groups]


def _sum_table_lookups(
    tables: Sequence[_LookupTable], n_outputs: int, features: Column | str
) -> Column:
    """Sum the matching entries from all lookup tables for each feature vector."""

    @F.arrow_udf("array<double>")
    def look_up(vectors: pa.Array) -> pa.Array:
        inputs = np.ascontiguousarray(to_matrix(vectors).T)
        totals = np.zeros((n_outputs, len(vectors)))
        for splits, contributions in tables:
            patterns = np.zeros(
                len(vectors), dtype=np.min_scalar_type(2 ** len(splits) - 1)
            )
            for feature, threshold in reversed(splits):
                patterns += patterns + (inputs[feature] < threshold).view(np.uint8)
            patterns = patterns.astype(np.intp)
            for output, entries in contributions.items():
                totals[output] += entries.take(patterns)
        return to_list_array(totals.T)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in a filter on its result.
    return look_up.asNondeterministic()(features)


def _group_leaves(node: Node, path: tuple[_PathStep, ...]) -> list[list[_Leaf]]:
    if node.is_leaf:
        return [[_Leaf(node.value, path)]]
    groups = []
    for child, to_left in ((node.left, True), (node.right, False)):
        groups += _group_leaves(
            child,
            (
                *path,
                _PathStep(node.feature, node.cut, to_left, child.cover / node.cover),
            ),
        )
    merged = [leaf for group in groups for leaf in group]
    return [merged] if len(_get_path_splits(merged)) <= _SPLITS_PER_TABLE else groups


def _get_path_splits(leaves: Sequence[_Leaf]) -> list[tuple[int, float]]:
    return sorted({(step.feature, step.cut) for leaf in leaves for step in leaf.path})


def _step_mask(step: _PathStep, splits: list[tuple[int, float]]) -> np.ndarray:
    """Return a boolean mask of the split patterns that follow this step's branch."""
    return (
        _pattern_bits(len(splits))[splits.index((step.feature, step.cut))]
        == step.to_left
    )


def _build_margin_table(leaves: Sequence[_Leaf]) -> _LookupTable:
    splits = _get_path_splits(leaves)
    values = np.zeros(2 ** len(splits))
    for leaf in leaves:
        values += leaf.value * np.all(
            [_step_mask(step, splits) for step in leaf.path], axis=0
        )
    return _LookupTable(splits, {0: values})


def _build_attribution_table(leaves: Sequence[_Leaf]) -> _LookupTable:
    """Build a lookup table of the leaves' contributions to the SHAP value of each feature on their paths.

    If every feature is present with probability t, a leaf's weight is a product of one factor per feature.
    Each factor interpolates between the cover fraction that satisfies the feature's splits (t = 0) and
    an indicator of whether the row satisfies them (t = 1). A feature's SHAP value is the change in its own
    factor times the integral over t of the others (Owen, 1972), which Gaussian quadrature computes exactly.
    """
    splits = _get_path_splits(leaves)
    contributions = {}
    for leaf in leaves:
        inputs = sorted({step.feature for step in leaf.path})
        cover_fractions = np.ones((len(inputs), 1))
        path_indicators = np.ones((len(inputs), 2 ** len(splits)))
        for step in leaf.path:
            cover_fractions[inputs.index(step.feature)] *= step.share
            path_indicators[inputs.index(step.feature)] *= _step_mask(step, splits)
        delta = path_indicators - cover_fractions
        integral = 0.0
        for t, weight in _quadrature(len(inputs)):
            factors = cover_fractions + t * delta
            integral += weight * factors.prod(axis=0) / factors
        for feature, entries in zip(inputs, leaf.value * delta * integral):
            contributions[feature] = contributions.get(feature, 0.0) + entries
    return _LookupTable(splits, contributions)


@cache
def _pattern_bits(splits: int) -> np.ndarray:
    return (np.arange(2**splits) >> np.arange(splits)[:, None] & 1).astype(bool)


@cache
def _quadrature(inputs: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for a product of ``inputs - 1`` linear factors."""
    points, weights = np.polynomial.legendre.leggauss(max((inputs + 1) // 2, 1))
    return list(zip((points + 1) / 2, weights / 2))


register_pickle_by_value(__name__)
