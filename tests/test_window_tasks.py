"""Tests that the number of rows per window task stays bounded as a table grows."""

from pyspark.sql import functions as F

from txnrisk.operators.slicing import TASK_ROWS_SETTING
from txnrisk.operators.velocity import trailing_spend
from txnrisk.sources.tables import Tables


def test_task_count_scales_with_rows_without_changing_results(
    spark, sample_dir, configure, small_slices
):
    transactions = Tables(spark, sample_dir).transactions
    expected = sorted(trailing_spend(transactions).collect())
    configure(TASK_ROWS_SETTING, len(expected) // 20)

    rows = (
        trailing_spend(transactions)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert len({row.task for row in rows}) >= 20
    assert sorted(row[:-1] for row in rows) == expected
