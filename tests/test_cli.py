"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from txnrisk import cli


def test_help_lists_every_job_with_description():
    usage = " ".join(cli.build_parser().format_help().split())
    assert "roc_auc Compute each model's exact area" in usage
    assert all(name in usage for name in cli.find_jobs())


def test_job_parameters_become_typed_options(capsys):
    options = cli.build_parser().parse_args(
        ["feature_backfill", "in", "--first", "2025-03-01", "--last", "2025-03-02"]
    )
    assert (options.data_dir, options.output_dir, options.first) == (
        "in",
        None,
        date(2025, 3, 1),
    )
    options = cli.build_parser().parse_args(["train_fraud_model", "in"])
    assert (options.trees, options.whole_indicators) == (200, True)
    assert (
        not cli.build_parser()
        .parse_args(["train_fraud_model", "in", "--no-whole-indicators"])
        .whole_indicators
    )
    assert cli.build_parser().parse_args(
        ["cross_validated_tuning", "in", "--depths", "3", "5"]
    ).depths == [3, 5]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["feature_backfill", "in"])
    assert "--first" in capsys.readouterr().err


def test_startup_does_not_import_sql_modules():
    script = (
        "import sys; from txnrisk import cli; cli.build_parser(); print(*sys.modules)"
    )
    loaded_modules = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(cli.__file__).parents[1], text=True
    )
    assert not [
        name
        for name in loaded_modules.split()
        if name.startswith("txnrisk") and name.endswith("_sql")
    ]


def test_runs_job_and_writes_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "decide_logged_scores",
            sample_dir,
            "--threshold",
            "0",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    decisions = {
        row.decision for row in spark.read.parquet(str(tmp_path / "result")).collect()
    }
    assert decisions == {"Fraud", None}
