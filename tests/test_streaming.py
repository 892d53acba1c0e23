"""Tests that streaming results are unaffected by redelivery, out-of-order data and mid-batch failures."""

import json
import random
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    at,
    connect,
    request_body,
    collect_sorted_rows,
    write_table,
)
from txnrisk import cli, schemas
from txnrisk.ml.bundle import ModelBundle
from txnrisk.sources import files
from txnrisk.sources.tables import Tables
from txnrisk.streaming import results_sql
from txnrisk.streaming.inbox import RequestInbox
from txnrisk.streaming.outcomes import OutcomeTracker


def append_to_stream(df, source_dir):
    """Append rows to a Parquet directory and return a streaming DataFrame that reads from it."""
    df.write.mode("append").parquet(str(source_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(source_dir))


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture
def interrupted(monkeypatch, tmp_path):
    """Return a helper that streams two batches, fails just before a table commits the second, then restarts."""

    def run(start_query, batches, table) -> None:
        stream = append_to_stream(batches[0], tmp_path / "inbox")
        start_query(stream).awaitTermination()
        append_to_stream(batches[1], tmp_path / "inbox")
        commit = files.touch

        def fail_table_commit(spark, path):
            if path.startswith(table.path):
                raise OSError("stopped on purpose")
            commit(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(files, "touch", fail_table_commit)
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run


def test_superseded_score_is_retracted_from_daily_outcomes_exactly_once(
    spark, tables, tmp_path, interrupted
):
    tracker = OutcomeTracker(spark, str(tmp_path))
    labels = append_to_stream(tables.transactions, tmp_path / "labels")
    batches = [tables.score_log.filter("score_id % 2 = 0"), tables.score_log]

    interrupted(lambda scores: tracker.start(scores, labels), batches, tracker.days)

    assert_matches_sql(tracker.days.read(), results_sql.DAILY_OUTCOMES, tables.folder)


def test_inbox_processes_requests_while_running_and_after_restart(
    spark, sample_dir, tmp_path
):
    # The requests and the malformed line are synthetic test data.
    def write_requests(name: str, bodies: dict, *raw_lines: str) -> None:
        rows = [
            dict(zip(schemas.REQUESTS.names, (id_, "2025-04-01T10:00:00", body)))
            for id_, body in bodies.items()
        ]
        (tmp_path / name).write_text("\n".join([*map(json.dumps, rows), *raw_lines]))
        (tmp_path / name).rename(tmp_path / "inbox" / name)

    job = RequestInbox(spark, str(tmp_path / "inbox"), str(tmp_path / "request_inbox"))
    query = job.start(ModelBundle.read(spark, sample_dir), every="100 milliseconds")
    write_requests("a.json", {1: request_body(), 2: "{"}, "no request", "")
    while not job.replies.exists():
        query.processAllAvailable()
    query.stop()
    write_requests("b.json", {1: request_body(), 3: request_body(amount=-1)})

    cli.main(
        [
            "watch_request_folder",
            sample_dir,
            f"--inbox={tmp_path}/inbox",
            f"--output-dir={tmp_path}",
            "--once",
        ]
    )

    replies = job.replies.read().select(
        "request_id", "run_no", "errors", F.isnotnull("decision")
    )
    assert sorted(replies.collect()) == [
        (1, 1, [], True),
        (2, 1, ["body"], False),
        (3, 2, ["amount"], False),
    ]
    assert collect_sorted_rows(job.unreadable.read()) == [("no request",)]
