"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from txnrisk import workspace
from txnrisk.schemas import LONG, TEXT, build_schema
from txnrisk.sources import files
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.sources.versioned import VersionedTable

SCHEMA = build_schema(id=LONG, text=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table [1]"), SCHEMA, key=["id"], compact_after=3
    )


def test_versions_remain_readable_after_upserts_deletes_and_compaction(table, rows):
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(rows((1, "a"), (2, "b")))
    table.upsert(rows((2, "B"), (3, "c")))
    table.upsert(rows((3, "C")), removed=rows((1, None)))
    assert collect_sorted_rows(table.read()) == [(2, "B"), (3, "C")]

    table.upsert(rows((1, "again")))

    assert all("snapshot" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [(1, "again"), (2, "B"), (3, "C")]
    assert collect_sorted_rows(table.read(before=2)) == [(1, "a"), (2, "B"), (3, "c")]


def test_small_upserts_to_large_table_keep_read_amplification_low(
    spark, table, rows, monkeypatch
):
    table.replace(spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS text"))
    for version in range(1, 13):
        table.upsert(
            rows((0, f"v{version}"), (-version, "new")), removed=rows((version, None))
        )

    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}

    assert (
        len(input_dirs) <= 3
        and len(exists_calls) <= 3
        and min(input_dirs).startswith("0000000000-snapshot")
    )
    expected = [*((-version, "new") for version in range(12, 0, -1)), (0, "v12")]
    assert sorted(table.read().filter("id <= 12").collect()) == expected
    assert table.read(before=7).filter("id <= 12").count() == 13


def test_late_arriving_row_does_not_overwrite_newer_row(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key=["id"], newest_by=["text"])
    table.upsert(rows((1, "m"), (2, "m"), (3, "m")))
    table.upsert(rows((1, "a"), (2, "z")))
    table.compact()
    table.upsert(rows((2, "n"), (4, "a")))
    assert collect_sorted_rows(table.read()) == [(1, "m"), (2, "z"), (3, "m"), (4, "a")]


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    log = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 0, 1, 1):
        log.upsert(rows((7, "same")), version)
    assert collect_sorted_rows(log.read()) == [(7, "same")] * 2


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "id", "if(id < 99, 'new', raise_error('stopped')) AS text"
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.replace(rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(2, "b")]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, rows):
    outer_df = workspace.materialize(rows((1, "a")))
    with workspace.scratch_scope(spark):
        inner_path = Path(
            urlparse(workspace.materialize(outer_df).inputFiles()[0]).path
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get(workspace.SHARED_FOLDER_SETTING)
        )
    assert not inner_path.parent.exists() and collect_sorted_rows(outer_df) == [
        (1, "a")
    ]


def test_cluster_requires_shared_folder_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
