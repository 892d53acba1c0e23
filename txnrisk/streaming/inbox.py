"""Streaming job that scores requests written to an inbox directory by external producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType

from txnrisk.functions.arrays import with_columns_evaluated_once
from txnrisk.ml import scoring
from txnrisk.ml.bundle import ModelBundle
from txnrisk.plans.run import Run
from txnrisk.schemas import DOUBLE, INT, LONG, REQUESTS, TEXT, TIME, build_schema
from txnrisk.sources import files
from txnrisk.sources.commits import CommitLog
from txnrisk.sources.versioned import VersionedTable
from txnrisk.streaming.runner import start_stream
from txnrisk.streaming.thinning import thin_out

_REPLIES_SCHEMA = build_schema(
    request_id=LONG,
    received_at=TIME,
    run_no=INT,
    accepted=BooleanType(),
    errors=ArrayType(TEXT),
    fraud_probability=DOUBLE,
    decision=TEXT,
    threshold_used=DOUBLE,
)
_REQUEST_KEY = ["request_id", "unreadable_line"]


class RequestInbox:
    """Appends one row to ``replies`` for every request in the JSON Lines files under ``inbox``.

    Each line has ``request_id``, ``received_at`` and ``request_body``; lines without a parseable ID go to the
    ``unreadable`` dead-letter table. Files must arrive atomically: write them elsewhere, or under a name that
    starts with a dot or an underscore, then rename them. ``run_no`` increments on each start in the same ``folder``.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self._spark = spark
        self._inbox = inbox
        self._checkpoint = f"{folder}/checkpoint"
        self._starts = CommitLog(spark, f"{folder}/starts")
        self.replies = VersionedTable(spark, f"{folder}/replies", _REPLIES_SCHEMA)
        self.unreadable = VersionedTable(
            spark, f"{folder}/unreadable", build_schema(unreadable_line=TEXT)
        )

    def start(self, bundle: ModelBundle, every: str | None = None) -> StreamingQuery:
        run_no = self._starts.append("start") + 1

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.unreadable.upsert(batch_df.filter(F.isnull("request_id")), batch_id)
            scored = scoring.score_raw_requests(
                batch_df.filter(F.isnotnull("request_id")), bundle
            )
            self.replies.upsert(
                scoring.replies(scored, bundle).withColumn("run_no", F.lit(run_no)),
                batch_id,
            )

        return start_stream(
            self._new_requests(), self._checkpoint, process_batch, every
        )

    def _new_requests(self) -> DataFrame:
        files.make_folder(self._spark, self._inbox)
        lines = self._spark.readStream.text(
            self._inbox, recursiveFileLookup=True
        ).filter(F.trim("value") != "")
        parsed = with_columns_evaluated_once(
            lines, {"request": F.from_json("value", REQUESTS)}
        )
        unreadable_line = F.when(F.isnull("request.request_id"), F.col("value")).alias(
            "unreadable_line"
        )
        return thin_out(
            parsed.select("request.*", unreadable_line), _REQUEST_KEY
        ).dropDuplicates(_REQUEST_KEY)


def watch_request_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str,
    output_dir: str,
    model_dir: str | None = None,
    every: str = "5 seconds",
    once: bool = False,
) -> DataFrame:
    """Watch a directory for request files until stopped, replying exactly once to each accepted or rejected request.

    Restarting with the same ``output_dir`` resumes from the checkpoint and picks up files that arrived in the
    meantime. If ``once`` is set, the job processes the available files and exits.
    """
    run = Run(spark, data_dir, output_dir)
    request_inbox = RequestInbox(spark, inbox, run.path("request_inbox"))
    query = request_inbox.start(run.deployed_model(model_dir), None if once else every)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return request_inbox.replies.read()
