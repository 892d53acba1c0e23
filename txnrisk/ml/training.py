"""Model training and evaluation on a feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.labels import DEFAULT_THRESHOLD, is_fraud, predicts_fraud
from txnrisk.functions.numbers import sigmoid
from txnrisk.ml import layout
from txnrisk.ml.classes import ClassCounts
from txnrisk.ml.fitting import (
    QUICK_BOOSTING,
    BoostingParams,
    LinearModel,
    fit_boosted,
    fit_logistic,
)
from txnrisk.ml.scaling import Scaler
from txnrisk.ml.scoring import with_probability
from txnrisk.ml.smote import oversample
from txnrisk.ml.split import is_training, split_by_time, split_stratified
from txnrisk.ml.trees import TreeModel
from txnrisk.operators import metrics
from txnrisk.parallel import run_concurrently
from txnrisk.schemas import DOUBLE, LABEL, LONG, build_schema
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import materialize

_BACKTEST_SCHEMA = build_schema(
    txn_id=LONG,
    test_month=DateType(),
    is_fraud=LABEL,
    n_train=LONG,
    n_train_fraud=LONG,
    fraud_probability=DOUBLE,
)


class ModelEvaluation(NamedTuple):
    """A model's ROC AUC, which is undefined if a class is missing, and the threshold that maximizes F1."""

    roc_auc: float | None
    threshold: float

    @classmethod
    def of(cls, scores: DataFrame) -> ModelEvaluation:
        auc, best_point = (
            metrics.score_curve(scores, [])
            .agg(metrics.area_under_curve(), metrics.best_f1_point())
            .first()
        )
        return cls(auc, best_point.threshold if best_point else DEFAULT_THRESHOLD)


@dataclass(frozen=True)
class Experiment:
    """A feature table with a train/test split in ``split_name``, and the columns used as model inputs.

    Statistics, synthetic rows and models are derived from the training set only.
    """

    table: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def stratified(cls, features: DataFrame, seed: int = DEFAULT_SEED) -> Experiment:
        return cls(split_stratified(features, seed=seed), layout.fit_columns(features))

    @classmethod
    def by_time(cls, features: DataFrame, holdout_from: date) -> Experiment:
        return cls(split_by_time(features, holdout_from), layout.fit_columns(features))

    def with_columns(self, columns: Sequence[str]) -> Experiment:
        return replace(self, columns=tuple(columns))

    @cached_property
    def rows(self) -> DataFrame:
        """Every row with its unscaled ``features`` vector."""
        vector = layout.encode(self.columns).alias("features")
        return self.table.select("txn_id", "txn_ts", "is_fraud", "split_name", vector)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(is_training())

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~is_training())

    @cached_property
    def counts(self) -> ClassCounts:
        """The class counts of the training set."""
        return ClassCounts.of(self.training)

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.training)

    @property
    def scaled_training(self) -> DataFrame:
        return self.scaler.transform(self.training)

    def oversampled_logistic(
        self, seed: int = DEFAULT_SEED, whole_indicators: bool = False
    ) -> LinearModel:
        """Fit the logistic regression baseline on oversampled data. The model expects scaled features."""
        balanced = oversample(self.scaled_training, seed, whole_indicators, self.counts)
        return fit_logistic(balanced, self.columns, counts=self.counts.oversampled)

    def oversampled_trees(
        self, params: BoostingParams = BoostingParams(), whole_indicators: bool = False
    ) -> TreeModel:
        """Fit the main boosted tree classifier on oversampled data."""
        balanced = oversample(self.training, params.seed, whole_indicators, self.counts)
        return fit_boosted(
            balanced, self.columns, params, counts=self.counts.oversampled
        )

    def weighted_trees(
        self, params: BoostingParams = QUICK_BOOSTING, counts: ClassCounts | None = None
    ) -> TreeModel:
        """Fit boosted trees with balanced class weights, without a neighbour search or synthetic rows.

        Provide the training set's class ``counts``, if known, to avoid an extra pass over the data.
        """
        counts = counts or self.counts
        return fit_boosted(
            self.training, self.columns, params, counts.fraud_weight, counts
        )

    def scores(self, models: Mapping[str, TreeModel], name_column: str) -> DataFrame:
        """Score the test set with every model in a single scan, storing the model name in ``name_column``."""
        margins = {
            f"margin_{i}": model.margin(layout.encode(model.columns))
            for i, model in enumerate(models.values())
        }
        score_structs = [
            F.struct(
                F.lit(name).alias(name_column),
                sigmoid(F.col(margin)).alias("fraud_probability"),
            )
            for name, margin in zip(models, margins)
        ]
        scored = self.table.filter(~is_training()).withColumns(margins)
        return scored.select("txn_id", "is_fraud", F.inline(F.array(*score_structs)))

    def assess(self, model: TreeModel) -> ModelEvaluation:
        """Evaluate a tree model on the test set, using the model's own feature columns."""
        return ModelEvaluation.of(
            to_scores(with_probability(self.with_columns(model.columns).test, model))
        )


def to_scores(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert predictions to the schema that the metrics functions expect."""
    return predictions.select(
        *extra_columns,
        F.col("fraud_probability").alias("score"),
        is_fraud().alias("fraud"),
    )


def union_with_label(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union the tables, storing each row's source table name in ``name_column``."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn(name_column, F.lit(name)) for name, df in tables.items()],
    )


def compare_variants(linear: DataFrame, boosted: DataFrame) -> tuple[DataFrame, float]:
    """Return metrics for both models at the default threshold and the tuned boosted model, plus the tuned threshold."""
    linear_eval, boosted_eval = run_concurrently(
        linear.sparkSession, [partial(ModelEvaluation.of, s) for s in (linear, boosted)]
    )

    def compute_metrics(
        scores: DataFrame, evaluation: ModelEvaluation, tuned: bool = False
    ) -> DataFrame:
        is_flagged = (
            F.col("score") >= evaluation.threshold
            if tuned
            else predicts_fraud(F.col("score"))
        )
        return scores.agg(*metrics.outcome_counts(is_flagged)).withColumns(
            {
                "threshold": F.lit(
                    evaluation.threshold if tuned else DEFAULT_THRESHOLD
                ),
                "fraud_f1": metrics.f1_score(F.col("tp"), F.col("fp") + F.col("fn")),
                "roc_auc": F.lit(evaluation.roc_auc).cast(DOUBLE),
            }
        )

    variants = {
        "logistic": compute_metrics(linear, linear_eval),
        "boosted": compute_metrics(boosted, boosted_eval),
        "boosted_tuned": compute_metrics(boosted, boosted_eval, tuned=True),
    }
    return (
        materialize(union_with_label(variants, "model_variant")),
        boosted_eval.threshold,
    )


def monthly_backtest(
    features: DataFrame,
    params: BoostingParams = QUICK_BOOSTING,
    month_column: str | None = None,
) -> DataFrame:
    """Score each calendar month with class-weighted trees fitted on the months before it.

    If the table is partitioned by ``month_column`` (month start dates), each step reads only the partitions it needs.
    """
    columns = layout.fit_columns(features)
    month = F.col(month_column) if month_column else F.trunc("txn_ts", "month")
    monthly_counts = (
        features.groupBy(month)
        .agg(F.count_if(is_fraud()), F.count_if(~is_fraud()))
        .collect()
    )

    def score_month(month_start: date, train_counts: ClassCounts) -> DataFrame:
        train_experiment, test_experiment = (
            Experiment(split_by_time(features.filter(condition), month_start), columns)
            for condition in (month < month_start, month == month_start)
        )
        scored = with_probability(
            test_experiment.test, train_experiment.weighted_trees(params, train_counts)
        )
        metadata = {
            "test_month": month_start,
            "n_train": train_counts.total,
            "n_train_fraud": train_counts.fraud,
        }
        scored = scored.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        return scored.select(*_BACKTEST_SCHEMA.names)

    jobs, train_counts = [], ClassCounts(0, 0)
    for month_start, n_fraud, n_legit in sorted(monthly_counts):
        if train_counts.has_both:
            jobs.append(partial(score_month, month_start, train_counts))
        train_counts += ClassCounts(n_fraud, n_legit)
    spark = features.sparkSession
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, jobs),
        create_local_dataframe(spark, [], _BACKTEST_SCHEMA),
    )
