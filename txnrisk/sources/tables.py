"""Readers and writers for Parquet input tables and unversioned Parquet outputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk import schemas
from txnrisk.parallel import run_concurrently
from txnrisk.sources import files


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Arrow makes it a local relation that needs no Python task."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum of the rows. Collisions are possible but very unlikely."""
    null_flags = [F.isnull(name) for name in df.columns]
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(38,0)")),
        ).first()
    )


@dataclass(frozen=True)
class Tables:
    """The Parquet tables in a directory, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.literal(f"{self.folder}/{name}.parquet")
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the named table in overwrite mode and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}.parquet")
        return self.read(name, df.schema)

    def store_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.store, name, df) for name, df in tables.items()]
        )

    @property
    def customers(self) -> DataFrame:
        return self.read("card_customers", schemas.CUSTOMERS)

    @property
    def merchants(self) -> DataFrame:
        return self.read("card_merchants", schemas.MERCHANTS)

    @property
    def transactions(self) -> DataFrame:
        return self.read("card_transactions", schemas.TRANSACTIONS)

    @property
    def feed(self) -> DataFrame:
        return self.read("txn_feed", schemas.FEED)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read("csv_lines", schemas.CSV_LINES)

    @property
    def requests(self) -> DataFrame:
        return self.read("scoring_requests", schemas.REQUESTS)

    @property
    def score_log(self) -> DataFrame:
        return self.read("score_log", schemas.SCORE_LOG)

    @property
    def logins(self) -> DataFrame:
        return self.read("device_logins", schemas.LOGINS)

    @property
    def events(self) -> DataFrame:
        return self.read("events", schemas.EVENTS)
