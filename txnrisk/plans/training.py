"""Jobs that train and compare fraud classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.labels import predicts_fraud
from txnrisk.ml import explain, scoring
from txnrisk.ml.bundle import ModelBundle
from txnrisk.ml.classes import ClassCounts, class_balance_report
from txnrisk.ml.fitting import QUICK_BOOSTING, BoostingParams, fit_logistic
from txnrisk.ml.scoring import with_probability
from txnrisk.ml.split import DEFAULT_HOLDOUT_FROM
from txnrisk.ml.training import (
    ModelEvaluation,
    Experiment,
    to_scores,
    compare_variants,
    monthly_backtest,
)
from txnrisk.ml.tuning import CrossValidation, depth_report
from txnrisk.operators import metrics
from txnrisk.parallel import run_concurrently
from txnrisk.plans.run import Run
from txnrisk.plans.scoring import answer_requests
from txnrisk.schemas import DOUBLE, NUMERIC_FEATURES, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

_BUNDLE_NAME = "boosted_trees"
_VARIANT_KEYS = ["model_variant"]
_COEFFICIENTS_SCHEMA = build_schema(
    column_name=TEXT, coefficient=DOUBLE, objective=DOUBLE
)


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BoostingParams.trees,
    whole_indicators: bool = True,
) -> DataFrame:
    """Train the logistic and boosted classifiers on the same split and return their test metrics.

    The boosted model is saved with its tuned threshold as a bundle in ``model``. The job also writes the
    class balance, classification report, confusion matrices, test scores, SHAP values and top features.
    One-hot indicators of synthetic fraud rows stay binary unless ``whole_indicators`` is False.
    """
    run = Run(spark, data_dir, output_dir)
    experiment = Experiment.stratified(run.stored_features())
    fit_tasks = [
        partial(experiment.oversampled_logistic, whole_indicators=whole_indicators),
        partial(
            experiment.oversampled_trees, BoostingParams(trees=trees), whole_indicators
        ),
    ]
    logistic_model, boosted_model = run_concurrently(spark, fit_tasks)

    attributions = explain.with_attributions(
        with_probability(experiment.test, boosted_model), boosted_model
    )
    baseline_scores = with_probability(
        experiment.scaler.transform(experiment.test), logistic_model
    )
    attributions, baseline_scores = run.outputs.store_all(
        test_attributions=attributions.select(
            "txn_id", "is_fraud", "fraud_probability", "margin", "base_value", "shap"
        ),
        test_baseline_scores=baseline_scores.select(
            "txn_id", "is_fraud", "fraud_probability"
        ),
    )
    results, threshold = compare_variants(
        to_scores(baseline_scores), to_scores(attributions)
    )
    run.bundle_store.save(
        ModelBundle(_BUNDLE_NAME, boosted_model, threshold, experiment.scaler)
    )

    test_counts = ClassCounts.of(attributions)
    run.outputs.store_all(
        class_balance=class_balance_report(
            spark, experiment.counts + test_counts, test_counts
        ),
        classification_report=metrics.class_report(results, _VARIANT_KEYS),
        confusion_matrix=metrics.confusion_cells(results, _VARIANT_KEYS),
        top_features=explain.most_influential(attributions, boosted_model.columns),
    )
    row_counts = {
        "n_train": experiment.counts.total,
        "n_balanced": experiment.counts.oversampled.total,
        "n_test": test_counts.total,
        "n_test_fraud": test_counts.fraud,
    }
    count_columns = [
        F.lit(count).cast("long").alias(name) for name, count in row_counts.items()
    ]
    return results.select(
        *_VARIANT_KEYS,
        *count_columns,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "fraud_f1",
        "roc_auc",
    )


def train_save_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BoostingParams.trees,
) -> DataFrame:
    """Train and save the boosted classifier, then score the requests using only the reloaded bundle.

    Each response also includes the probability from the in-memory model, to verify the save/load round trip.
    """
    run = Run(spark, data_dir, output_dir)
    experiment = Experiment.stratified(run.stored_features())
    model = experiment.oversampled_trees(BoostingParams(trees=trees))
    bundle = ModelBundle(
        _BUNDLE_NAME, model, experiment.assess(model).threshold, experiment.scaler
    )
    run.bundle_store.save(bundle)
    run.keep_parsed_requests()
    responses = answer_requests(run, run.bundle_store.load())
    pre_save_scores = scoring.score(run.request_features(), bundle)
    return pre_save_scores.select(
        "request_id", F.col("fraud_probability").alias("probability_before_save")
    ).join(responses, "request_id")


def logistic_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic baseline on the scaled, oversampled training set and score every transaction."""
    experiment = Experiment.stratified(
        Run(spark, data_dir, output_dir).stored_features()
    )
    scored = with_probability(
        experiment.scaler.transform(experiment.rows), experiment.oversampled_logistic()
    )
    return _select_predictions(scored, "split_name")


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = BoostingParams.trees,
) -> DataFrame:
    """Train the boosted classifier on the unscaled, oversampled training set and score every transaction."""
    experiment = Experiment.stratified(
        Run(spark, data_dir, output_dir).stored_features()
    )
    model = experiment.oversampled_trees(BoostingParams(trees=trees))
    return _select_predictions(with_probability(experiment.rows, model), "split_name")


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Return class-weighted logistic coefficients for the scaled features, or no rows if a class is missing."""
    experiment = Experiment.by_time(
        Run(spark, data_dir, output_dir).stored_features(), holdout_from
    )
    rows = []
    if experiment.counts.has_both:
        train_df = experiment.scaler.transform(experiment.training)
        fraud_weight = experiment.counts.fraud_weight
        model = fit_logistic(train_df, experiment.columns, fraud_weight)
        objective = model.objective(train_df, fraud_weight)
        coefficients = zip(
            (*experiment.columns, "intercept"), (*model.coefficients, model.intercept)
        )
        rows = [(name, coefficient, objective) for name, coefficient in coefficients]
    return create_local_dataframe(spark, rows, _COEFFICIENTS_SCHEMA)


def class_weighted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    trees: int = QUICK_BOOSTING.trees,
) -> DataFrame:
    """Train boosted trees with class weights instead of oversampling and score the holdout set."""
    experiment = Experiment.by_time(
        Run(spark, data_dir, output_dir).stored_features(), holdout_from
    )
    scored = with_probability(
        _get_holdout_rows(experiment),
        experiment.weighted_trees(replace(QUICK_BOOSTING, trees=trees)),
    )
    return _select_predictions(
        scored.withColumn("fraud_weight", F.lit(experiment.counts.fraud_weight)),
        "fraud_weight",
    )


def explain_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    trees: int = QUICK_BOOSTING.trees,
) -> DataFrame:
    """Train class-weighted trees and return SHAP values for every holdout transaction."""
    experiment = Experiment.by_time(
        Run(spark, data_dir, output_dir).stored_features(), holdout_from
    )
    model = experiment.weighted_trees(replace(QUICK_BOOSTING, trees=trees))
    attributions = explain.with_attributions(
        with_probability(_get_holdout_rows(experiment), model), model
    )
    return attributions.select(
        "txn_id", "is_fraud", "fraud_probability", "margin", "base_value", "shap"
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = DEFAULT_HOLDOUT_FROM,
    trees: int = QUICK_BOOSTING.trees,
) -> DataFrame:
    """Score the holdout set with and without the engineered features, and write the ROC AUC of each model."""
    run = Run(spark, data_dir, output_dir)
    engineered = Experiment.by_time(run.stored_features(), holdout_from)
    raw = engineered.with_columns(
        ["amount", *engineered.columns[len(NUMERIC_FEATURES) :]]
    )
    params = replace(QUICK_BOOSTING, trees=trees)
    counts = engineered.counts
    models = run_concurrently(
        spark,
        [
            partial(variant.weighted_trees, params, counts)
            for variant in (raw, engineered)
        ],
    )
    scored = engineered.scores(dict(zip(("raw", "engineered"), models)), "feature_set")
    predictions = scored.filter(F.lit(counts.has_both)).select(
        "txn_id", "feature_set", "is_fraud", "fraud_probability"
    )
    predictions = run.outputs.store("ablation_scores", predictions)
    curves = metrics.score_curve(to_scores(predictions, "feature_set"), ["feature_set"])
    run.outputs.store(
        "ablation_report", metrics.compute_roc_auc(curves, ["feature_set"])
    )
    return predictions


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = QUICK_BOOSTING.trees,
) -> DataFrame:
    """Backtest monthly retraining by scoring each month with a model trained only on earlier months."""
    run = Run(spark, data_dir, output_dir)
    run.stored_features()
    return monthly_backtest(
        run.feature_table.read_with_month(),
        replace(QUICK_BOOSTING, trees=trees),
        "txn_month",
    )


def cross_validated_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (2, 4, 6),
    folds: int = 3,
    trees: int = QUICK_BOOSTING.trees,
) -> DataFrame:
    """Tune tree depth with cross-validation grouped by customer, then refit and save the best model.

    Returns each transaction's out-of-fold probability at each depth, or no rows if a fold is missing a class.
    Per-fold ROC AUC is written to ``tuning_report``, and the bundle's threshold is tuned on out-of-fold scores.
    """
    run = Run(spark, data_dir, output_dir)
    cv = CrossValidation(
        run.stored_features(), folds, replace(QUICK_BOOSTING, trees=trees)
    )
    scores = run.outputs.store("tuning_scores", cv.held_out_scores(depths))
    report = run.outputs.store("tuning_report", depth_report(scores))
    if best := report.filter("chosen").first():
        threshold = ModelEvaluation.of(
            to_scores(scores.filter(F.col("max_depth") == best.max_depth))
        ).threshold
        run.bundle_store.save(
            ModelBundle(
                f"depth_{best.max_depth}", cv.fit_on_all(best.max_depth), threshold
            )
        )
    return scores.join(report, ["max_depth", "fold_no"]).select(
        *scores.columns, "fold_auc", "mean_auc", "chosen"
    )


def _select_predictions(scored: DataFrame, extra_column: str) -> DataFrame:
    prediction = (
        predicts_fraud(F.col("fraud_probability")).cast("int").alias("predicted_fraud")
    )
    return scored.select(
        "txn_id", "is_fraud", extra_column, "fraud_probability", prediction
    )


def _get_holdout_rows(experiment: Experiment) -> DataFrame:
    """Return the holdout set, or no rows if training is missing a class, since class weights are then undefined."""
    return experiment.test.filter(F.lit(experiment.counts.has_both))
