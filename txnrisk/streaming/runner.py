"""Start streaming queries that write micro-batches to versioned tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.workspace import materialize, scratch_scope

# State never expires, so keep it on disk in RocksDB instead of on the heap. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its batch ID.

    ``trigger_interval`` is a duration such as '10 seconds'. Without one, the query processes all available
    data and stops. Each batch is materialized first, so stateful operators run exactly once however often
    it is read, and ``process_batch`` benefits from adaptive query execution, which streaming queries lack.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(materialize(batch_df, spark), batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(run_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_default_settings(spark, _STATE_STORE_SETTINGS):
        return writer.start()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a query inherits them from the session on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
