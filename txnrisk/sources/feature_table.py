"""Storage for the transaction feature table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from txnrisk.functions.time import within_dates
from txnrisk.schemas import FEATURES, build_schema
from txnrisk.sources.commits import CommitLog
from txnrisk.sources.versioned import VersionedTable

UNKNOWN_SOURCE = "unknown"

_STORED_SCHEMA = StructType(FEATURES.fields + build_schema(txn_month=DateType()).fields)


class FeatureTable:
    """Feature table with one row per transaction, partitioned by month and sorted by customer and timestamp.

    Date range reads benefit from partition pruning, and customer lookups skip most pages of each
    file using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.storage = VersionedTable(
            spark,
            f"{folder}/transaction_features",
            _STORED_SCHEMA,
            key=["txn_id"],
            partition_by=["txn_month"],
            sort_by=["customer_id", "txn_ts"],
            wide=True,
        )
        self._sources = CommitLog(spark, f"{folder}/transaction_features/sources")

    def source(self) -> str:
        """Return the fingerprint of the input that the table fully covers, or ``UNKNOWN_SOURCE``."""
        return next(
            (commit.kind for commit in self._sources.newest_first()), UNKNOWN_SOURCE
        )

    def set_source(self, source: str) -> None:
        if source != self.source():
            self._sources.append(source)

    def read(self) -> DataFrame:
        return self.storage.read().drop("txn_month")

    def read_with_month(self) -> DataFrame:
        """Read the table including ``txn_month`` (first day of the month). Filtering on it prunes partitions."""
        return self.storage.read()

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows from ``start_date`` to ``end_date``, inclusive."""
        pruned = self.storage.read().filter(
            F.col("txn_month").between(start_date.replace(day=1), end_date)
        )
        return pruned.filter(within_dates("txn_ts", start_date, end_date)).drop(
            "txn_month"
        )

    def replace(self, features: DataFrame, source: str = UNKNOWN_SOURCE) -> None:
        """Overwrite the table. An interruption leaves the source fingerprint unknown rather than incorrect."""
        self.set_source(UNKNOWN_SOURCE)
        self.storage.replace(_with_month(features))
        self.set_source(source)

    def upsert(
        self,
        features: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        self.storage.upsert(_with_month(features), version, removed)


def _with_month(features: DataFrame) -> DataFrame:
    return features.withColumn("txn_month", F.trunc("txn_ts", "month"))
