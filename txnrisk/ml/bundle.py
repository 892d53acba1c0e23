"""Model bundles: the artifacts needed for scoring, stored as small, portable Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from txnrisk.ml.scaling import SCALER_SCHEMA, Scaler
from txnrisk.ml.trees import Node, TreeModel
from txnrisk.schemas import MODEL_MANIFEST, MODEL_TREES
from txnrisk.sources import files
from txnrisk.sources.commits import CommitLog
from txnrisk.sources.tables import Tables, create_local_dataframe

# The model is shipped to every task, so loading fails if it has more trees than this setting allows.
MAX_TREES_SETTING = "spark.txnrisk.maxTrees"
MAX_TREES = 20_000


@dataclass(frozen=True)
class ModelBundle:
    """A tree model with its column order and decision threshold.

    The scaler is stored for linear models that use the same columns; trees take unscaled features.
    """

    name: str
    model: TreeModel
    threshold: float
    scaler: Scaler | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ModelBundle:
        """Load a bundle from the ``model_manifest``, ``model_trees`` and optional ``model_scaler`` tables."""
        tables = Tables(spark, path)
        max_trees = int(spark.conf.get(MAX_TREES_SETTING, str(MAX_TREES)))
        manifest = _read_manifest(tables)
        trees = tables.read("model_trees", MODEL_TREES).take(max_trees + 1)
        if len(trees) > max_trees:
            raise ValueError(
                f"The model in {path} has more than {max_trees} trees; see {MAX_TREES_SETTING}"
            )
        index_by_name = {
            name: index for index, name in enumerate(manifest.model_columns)
        }
        roots = tuple(
            _build_tree(tree.nodes, 0, index_by_name)
            for tree in sorted(trees, key=lambda row: row.tree_id)
        )
        has_scaler = files.exists(spark, f"{path}/model_scaler.parquet")
        scaler = (
            Scaler.from_table(tables.read("model_scaler", SCALER_SCHEMA))
            if has_scaler
            else None
        )
        model = TreeModel(tuple(manifest.model_columns), roots, manifest.base_margin)
        return cls(manifest.bundle_name, model, manifest.threshold, scaler)

    def write(self, spark: SparkSession, path: str) -> None:
        tables, model = Tables(spark, path), self.model
        trees = [
            (tree_id, _flatten_tree(tree, 0, model.columns))
            for tree_id, tree in enumerate(model.trees, start=1)
        ]
        manifest = [(self.name, list(model.columns), model.base_margin, self.threshold)]
        tables.store(
            "model_trees", create_local_dataframe(spark, trees, MODEL_TREES).coalesce(1)
        )
        tables.store(
            "model_manifest",
            create_local_dataframe(spark, manifest, MODEL_MANIFEST).coalesce(1),
        )
        if self.scaler:
            tables.store("model_scaler", self.scaler.to_table(spark))


class BundleStore:
    """Versioned bundle storage under a path. Saves are atomic, so readers never see a mix of versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def version(self) -> int:
        """Return the current zero-based version, or -1 if no bundle has been saved."""
        return self._log.version()

    def save(self, bundle: ModelBundle) -> None:
        with self._log.write(self.version() + 1, "bundle") as bundle_dir:
            bundle.write(self._log.spark, bundle_dir)

    def load(self, version: int | None = None) -> ModelBundle:
        """Load the given bundle version, defaulting to the latest."""
        for commit in self._log.newest_first():
            if version in (None, commit.version):
                return ModelBundle.read(self._log.spark, commit.folder)
        raise FileNotFoundError(f"No such bundle has been saved under {self._log.path}")


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the latest bundle from a ``BundleStore``, or a bundle whose tables are stored directly in ``path``."""
    return ModelBundle.read(spark, _resolve_bundle_path(spark, path))


def load_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Load only the ordered column names of the bundle that ``load_bundle`` would return."""
    return tuple(
        _read_manifest(Tables(spark, _resolve_bundle_path(spark, path))).model_columns
    )


def _resolve_bundle_path(spark: SparkSession, path: str) -> str:
    return next(
        (commit.folder for commit in CommitLog(spark, path).newest_first()), path
    )


def _read_manifest(tables: Tables) -> Row:
    rows = tables.read("model_manifest", MODEL_MANIFEST).take(2)
    if len(rows) != 1:
        raise ValueError(f"The manifest in {tables.folder} must have exactly one row")
    return rows[0]


def _build_tree(
    nodes: Sequence, node_id: int, index_by_name: Mapping[str, int]
) -> Node:
    node = nodes[node_id]
    if node.leaf_value is not None:
        return Node(node.cover, node.leaf_value)
    left = _build_tree(nodes, node.left_no, index_by_name)
    right = _build_tree(nodes, node.right_no, index_by_name)
    return Node(node.cover, None, index_by_name[node.feature], node.cut, left, right)


def _flatten_tree(node: Node, node_id: int, columns: Sequence[str]) -> list[dict]:
    row = {"node_no": node_id, "cover": node.cover, "leaf_value": node.value}
    if node.is_leaf:
        return [row]
    left = _flatten_tree(node.left, node_id + 1, columns)
    right = _flatten_tree(node.right, node_id + 1 + len(left), columns)
    split = {
        "feature": columns[node.feature],
        "cut": node.cut,
        "left_no": node_id + 1,
        "right_no": right[0]["node_no"],
    }
    return [row | split, *left, *right]
