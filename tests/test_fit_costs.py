"""Tests for the executor memory footprint and scan counts of the training jobs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.ml import boosting, histograms
from txnrisk.ml.binning import Binning
from txnrisk.operators import requests
from txnrisk.plans import training
from txnrisk.sources.tables import Tables

TREE_JOBS = [
    training.train_save_and_serve,
    training.feature_ablation,
    training.class_weighted_trees,
    training.out_of_time_backtest,
]


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("fits"))


@pytest.mark.parametrize("job", TREE_JOBS)
def test_cached_training_data_uses_at_most_64_bytes_per_row(
    spark, sample_dir, output, monkeypatch, job
):
    bytes_per_row, cache_blocks = [], boosting.kept

    def measure_and_cache(blocks):
        bytes_per_row.extend(
            blocks.map(
                lambda block: sum(array.nbytes for array in block) / len(block[1])
            ).collect()
        )
        return cache_blocks(blocks)

    monkeypatch.setattr(boosting, "kept", measure_and_cache)
    job(spark, sample_dir, output, trees=1)
    assert 0 < max(bytes_per_row) <= 64


def test_blocks_stay_under_one_megabyte_and_preserve_row_count():
    batch = bytes(14 * 2 * 10_000), bytes(10_000), bytes(4 * 10_000)
    blocks = list(histograms.as_blocks(np.uint16, [batch] * 13))
    assert sum(len(block[1]) for block in blocks) == 130_000
    assert max(sum(array.nbytes for array in block) for block in blocks) < 2**20


def test_requests_are_parsed_once_for_fitted_and_loaded_models(
    spark, sample_dir, output, monkeypatch
):
    calls, original_parse = [], requests.parse
    monkeypatch.setattr(
        requests, "parse", lambda raw: calls.append(1) or original_parse(raw)
    )
    responses_df = training.train_save_and_serve(spark, sample_dir, output, trees=1)
    assert len(calls) == 1 and not responses_df.isEmpty()
    assert not any("scoring_requests" in path for path in responses_df.inputFiles())


def test_both_feature_sets_are_scored_in_one_scan(
    spark, sample_dir, output, monkeypatch
):
    plans, original_store = {}, Tables.store

    def capture_plan_and_store(tables, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_store(tables, name, df)

    monkeypatch.setattr(Tables, "store", capture_plan_and_store)
    row_counts = dict(
        training.feature_ablation(spark, sample_dir, output, trees=1)
        .groupBy("feature_set")
        .count()
        .collect()
    )
    assert row_counts["raw"] == row_counts["engineered"] > 0
    assert plans["ablation_scores"].count("FileScan") == 1


def test_weighted_trees_do_not_fit_scaler(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(
        F, "stddev_pop", lambda _: pytest.fail("Trees take unscaled inputs")
    )
    assert not training.class_weighted_trees(
        spark, sample_dir, output, trees=1
    ).isEmpty()


@pytest.mark.parametrize("bins", [2, 64, 300])
def test_bin_assignment_matches_searchsorted(bins):
    sample = np.random.default_rng(3).normal(size=(2000, 1))
    binning = Binning.fit(sample, np.ones(len(sample)), bins)
    values = np.concatenate([sample[:, 0], binning.bounds[0]])
    assert (
        binning.encode(values[:, None])[0] == np.searchsorted(binning.bounds[0], values)
    ).all()


def test_backtest_prunes_partitions_by_month(spark, sample_dir, output):
    scores_df = training.out_of_time_backtest(spark, sample_dir, output, trees=1)
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"PartitionFilters: \[[^]]*txn_month#\d+ = ([-\d]+)", plan) == [
        "2025-02-01",
        "2025-03-01",
    ]
