"""Holdout tests for the training jobs. The main classifier is fully trained once; other runs use fewer trees."""

import shutil
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import write_table
from txnrisk.ml.bundle import load_bundle
from txnrisk.plans import training
from txnrisk.schemas import TRANSACTIONS

NUM_TREES = 8


def roc_auc(predictions) -> float:
    is_fraud = predictions.is_fraud == 1
    u_statistic = (
        predictions.fraud_probability.rank()[is_fraud].sum()
        - is_fraud.sum() * (is_fraud.sum() + 1) / 2
    )
    return u_statistic / (is_fraud.sum() * (~is_fraud).sum())


def write_relabelled_tables(sample_dir, output_dir, label_fn) -> str:
    """Copy the base tables, replacing each transaction's label with ``label_fn(row)``."""
    for name in ("card_customers", "card_merchants"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    txns = pq.read_table(f"{sample_dir}/card_transactions.parquet").to_pylist()
    rows = [tuple((row | {"is_fraud": label_fn(row)}).values()) for row in txns]
    write_table(output_dir, "card_transactions", rows, TRANSACTIONS)
    return str(output_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("training"))


def test_classifiers_score_every_transaction_using_same_split(
    spark, training_dir, output
):
    linear = (
        training.logistic_baseline(spark, training_dir, output)
        .toPandas()
        .sort_values("txn_id")
    )
    boosted = (
        training.boosted_trees(spark, training_dir, output, NUM_TREES)
        .toPandas()
        .sort_values("txn_id")
    )
    assert list(linear.split_name) == list(boosted.split_name)
    for predictions, min_auc in ((linear, 0.85), (boosted, 0.88)):
        assert (
            len(predictions)
            == pq.read_metadata(f"{training_dir}/card_transactions.parquet").num_rows
        )
        assert (
            predictions.predicted_fraud == (predictions.fraud_probability > 0.5)
        ).all()
        assert roc_auc(predictions[predictions.split_name == "test"]) > min_auc


def test_weighted_trees_have_high_holdout_auc_and_additive_shap_values(
    spark, training_dir, output
):
    explained = training.explain_trained_model(spark, training_dir, output).toPandas()
    assert roc_auc(explained) > 0.9
    np.testing.assert_allclose(
        explained.base_value + np.stack(explained.shap).sum(axis=1),
        explained.margin,
        atol=1e-9,
    )


def test_engineered_features_outperform_raw_features(spark, training_dir, output):
    predictions = training.feature_ablation(spark, training_dir, output).toPandas()
    aucs = {name: roc_auc(group) for name, group in predictions.groupby("feature_set")}
    assert aucs["engineered"] > max(aucs["raw"], 0.9)
    report_rows = spark.read.parquet(f"{output}/ablation_report.parquet").collect()
    assert {row.feature_set: row.roc_auc for row in report_rows} == pytest.approx(aucs)


def test_backtest_scores_every_month_except_first(spark, training_dir, output):
    months = dict(
        list(
            training.out_of_time_backtest(spark, training_dir, output)
            .toPandas()
            .groupby("test_month")
        )
    )
    assert list(months) == [date(2025, 2, 1), date(2025, 3, 1)]
    february, march = months.values()
    assert roc_auc(february) > 0.85 and roc_auc(march) > 0.85
    assert set(march.n_train) == set(february.n_train + len(february))


def test_tuning_groups_folds_by_customer_and_saves_best_model(
    spark, training_dir, tmp_path
):
    scores = training.cross_validated_tuning(
        spark, training_dir, str(tmp_path), depths=(3, 1), trees=4
    ).toPandas()

    txns = pq.read_table(
        f"{training_dir}/card_transactions.parquet", columns=["txn_id", "customer_id"]
    ).to_pandas()
    folds = scores.merge(txns)[["customer_id", "fold_no"]].drop_duplicates()
    assert len(scores) == 2 * len(txns) and folds.customer_id.is_unique
    assert set(folds.fold_no) == {1, 2, 3} and np.ptp(folds.fold_no.value_counts()) <= 1
    for _, group in scores.groupby(["max_depth", "fold_no"]):
        assert group.fold_auc.to_numpy() == pytest.approx(roc_auc(group))
    mean_auc = (
        scores.drop_duplicates(["max_depth", "fold_no"])
        .groupby("max_depth")
        .fold_auc.mean()
    )
    assert (
        scores.mean_auc.to_numpy()
        == pytest.approx(mean_auc[scores.max_depth].to_numpy())
        and mean_auc.max() > 0.82
    )
    assert (scores.chosen == (scores.max_depth == mean_auc.idxmax())).all()
    bundle = load_bundle(spark, str(tmp_path / "model"))
    assert (bundle.name, len(bundle.model.trees)) == (f"depth_{mean_auc.idxmax()}", 4)
    assert bundle.threshold in set(scores[scores.chosen].fraud_probability)


def test_holdout_labels_do_not_leak_into_model(spark, sample_dir, tmp_path):
    flipped_dir = write_relabelled_tables(
        sample_dir,
        tmp_path,
        lambda row: row["is_fraud"] ^ (row["txn_ts"] >= datetime(2025, 3, 14)),
    )
    scores = [
        sorted(
            training.class_weighted_trees(spark, data_dir).drop("is_fraud").collect()
        )
        for data_dir in (sample_dir, flipped_dir)
    ]
    assert scores[0] and scores[0] == scores[1]


def test_weighted_jobs_return_empty_results_without_fraud_labels(
    spark, sample_dir, tmp_path
):
    no_fraud_dir = write_relabelled_tables(sample_dir, tmp_path, lambda row: 0)
    for job in (
        training.class_weighted_trees,
        training.logistic_coefficients,
        training.out_of_time_backtest,
    ):
        assert job(spark, no_fraud_dir, no_fraud_dir).isEmpty()
    assert training.cross_validated_tuning(spark, no_fraud_dir, no_fraud_dir).isEmpty()
