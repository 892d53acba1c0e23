"""K-fold cross-validation grouped by customer, so no model is evaluated on a customer it was trained on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from txnrisk.functions.draws import RowRandom
from txnrisk.functions.labels import is_fraud
from txnrisk.ml import layout
from txnrisk.ml.classes import ClassCounts
from txnrisk.ml.fitting import BoostingParams, fit_boosted
from txnrisk.ml.scoring import with_probability
from txnrisk.ml.training import to_scores
from txnrisk.ml.trees import TreeModel
from txnrisk.operators import metrics
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import with_row_number
from txnrisk.parallel import run_concurrently
from txnrisk.schemas import DOUBLE, INT, LABEL, LONG, build_schema
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import materialize

_FIT_KEYS = ["max_depth", "fold_no"]
_SCORES_SCHEMA = build_schema(
    txn_id=LONG, max_depth=INT, fold_no=INT, is_fraud=LABEL, fraud_probability=DOUBLE
)
_REPORT_SCHEMA = build_schema(
    max_depth=INT, fold_no=INT, fold_auc=DOUBLE, mean_auc=DOUBLE, chosen=BooleanType()
)


def with_customer_folds(payments: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign customers a 1-based ``fold_no`` round-robin in random order, so folds differ by at most one customer."""
    customers = (
        payments.select("customer_id")
        .distinct()
        .withColumn("draw", RowRandom(seed, "customer_id").bits("fold"))
    )
    ranked = with_row_number(
        materialize(customers), ["draw", "customer_id"], "place", start=0
    )
    fold_no = (F.col("place") % n_folds + 1).cast(INT).alias("fold_no")
    return lookup_join(
        payments, materialize(ranked.select("customer_id", fold_no)), "customer_id"
    )


class CrossValidation:
    """Cross-validation of class-weighted trees on a feature table. All fits share ``params`` except for the depth."""

    def __init__(self, features: DataFrame, n_folds: int, params: BoostingParams):
        self._settings = params
        self._columns = layout.fit_columns(features)
        with_folds = with_customer_folds(features, n_folds, params.seed)
        materialized = materialize(
            with_folds.select("txn_id", "fold_no", "is_fraud", *layout.SOURCE_COLUMNS)
        )
        self._rows = materialized.select(
            "txn_id",
            "fold_no",
            "is_fraud",
            layout.encode(self._columns).alias("features"),
        )
        fold_counts = (
            self._rows.groupBy("fold_no")
            .agg(F.count_if(is_fraud()), F.count_if(~is_fraud()))
            .collect()
        )
        self._counts = dict.fromkeys(range(1, n_folds + 1), ClassCounts(0, 0))
        self._counts |= {
            fold: ClassCounts(n_fraud, n_legit)
            for fold, n_fraud, n_legit in fold_counts
        }
        self._overall = sum(self._counts.values(), ClassCounts(0, 0))

    def held_out_scores(self, depths: Sequence[int]) -> DataFrame:
        """Return each payment's out-of-fold probability at each depth, or no rows if any fold is missing a class."""
        spark = self._rows.sparkSession
        folds_valid = all(counts.has_both for counts in self._counts.values())
        jobs = [
            partial(self._score_fold, depth, fold)
            for depth in set(depths)
            for fold in self._counts
            if folds_valid
        ]
        return reduce(
            DataFrame.unionByName,
            run_concurrently(spark, jobs),
            create_local_dataframe(spark, [], _SCORES_SCHEMA),
        )

    def fit_on_all(self, depth: int) -> TreeModel:
        return self._fit(self._rows, self._overall, depth)

    def _score_fold(self, depth: int, fold: int) -> DataFrame:
        is_held_out = F.col("fold_no") == fold
        model = self._fit(
            self._rows.filter(~is_held_out), self._overall - self._counts[fold], depth
        )
        scored = with_probability(self._rows.filter(is_held_out), model)
        return scored.withColumn("max_depth", F.lit(depth)).select(
            *_SCORES_SCHEMA.names
        )

    def _fit(self, train_df: DataFrame, counts: ClassCounts, depth: int) -> TreeModel:
        return fit_boosted(
            train_df,
            self._columns,
            replace(self._settings, depth=depth),
            counts.fraud_weight,
            counts,
        )


def depth_report(scores: DataFrame) -> DataFrame:
    """Report per-fold and mean ROC AUC for each depth, marking the best depth (smallest on ties) as ``chosen``."""
    curves = metrics.score_curve(to_scores(scores, *_FIT_KEYS), _FIT_KEYS)
    fold_aucs = sorted(
        metrics.compute_roc_auc(curves, _FIT_KEYS)
        .select(*_FIT_KEYS, "roc_auc")
        .collect()
    )
    mean_aucs = {
        depth: fmean(row.roc_auc for row in fold_aucs if row.max_depth == depth)
        for depth, _, _ in fold_aucs
    }
    rows = [
        (
            *row,
            mean_aucs[row.max_depth],
            row.max_depth == max(mean_aucs, key=mean_aucs.get),
        )
        for row in fold_aucs
    ]
    return create_local_dataframe(scores.sparkSession, rows, _REPORT_SCHEMA)
