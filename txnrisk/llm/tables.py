"""Read corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its full stored schema, since the pipeline passes unknown columns through."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))
