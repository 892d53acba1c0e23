"""Tests that a micro-batch reads only the data it affects, regardless of history size."""

import random
from itertools import takewhile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from txnrisk.schemas import SCORE_LOG, TRANSACTIONS
from txnrisk.streaming.outcomes import OutcomeTracker


def count_records_read(spark, action) -> int:
    """Run an action and return the total number of records its tasks read from files."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        empty_list = jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = (
            sc.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next(iter_stages()).stageId()
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages()
        )
    )


def payments(spark, start_id: int, end_id: int) -> DataFrame:
    """Generate about 1,000 payments per day across 500 customers, with ID 0 at the start of April."""
    expressions = [
        "id",
        "pmod(id, 500)",
        "1",
        "5",
        "timestampadd(SECOND, id * 86, TIMESTAMP_NTZ '2025-04-01')",
        "'x'",
        "0",
    ]
    typed_columns = [
        F.expr(expression).cast(field.dataType).alias(field.name)
        for expression, field in zip(expressions, TRANSACTIONS)
    ]
    return spark.range(start_id, end_id).select(*typed_columns)


def test_records_read_for_late_scores_do_not_scale_with_history_size(spark, tmp_path):
    def count_late_batch_reads(history_size: int) -> int:
        base_dir = tmp_path / str(history_size)
        tracker = OutcomeTracker(spark, str(base_dir))
        labels_df = payments(spark, -history_size, 0)
        scores_df = labels_df.selectExpr(
            "txn_id", "txn_id + 0", "'m'", "0.1D", "txn_ts"
        ).toDF(*SCORE_LOG.names)
        streams = []
        for name, df in (("scores", scores_df), ("labels", labels_df)):
            df.write.parquet(str(base_dir / name))
            streams.append(
                spark.readStream.schema(df.schema).parquet(str(base_dir / name))
            )
        tracker.start(*streams).awaitTermination()
        scores_df.filter(F.col("txn_id").isin(-history_size, -1)).write.mode(
            "append"
        ).parquet(str(base_dir / "scores"))
        return count_records_read(
            spark, lambda: tracker.start(*streams).awaitTermination()
        )

    assert count_late_batch_reads(200_000) < 1.3 * count_late_batch_reads(20_000)
