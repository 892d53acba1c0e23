"""A merge-on-read Parquet table with atomic replace and upsert, for fault-tolerant jobs.

An upsert writes only the changed rows, and readers merge them with the latest full snapshot.
``compact`` applies the changes to produce a new snapshot, after which the storage layer's retention
policy may delete the older directories.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from txnrisk.operators.joins import fits_broadcast
from txnrisk.schemas import LONG, build_schema
from txnrisk.sources import files
from txnrisk.sources.commits import CommitLog
from txnrisk.sources.tables import create_local_dataframe

# These sort alphabetically so that, within a version, the log yields the most complete commit first.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_CLUSTERED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 1000}
# For wide tables up to this size, superseded rows are broadcast as deletion vectors with one bit per row.
_MAX_MASKED_BYTES = 32 * 2**30
_CHANGE_METADATA_SCHEMA = build_schema(_version=LONG, _removed=BooleanType())


@dataclass(frozen=True)
class VersionedTable:
    """A table with at most one row per ``key``, or an append-only table if there is no key.

    For each key, the row with the highest ``newest_by`` values is kept, with ties going to the latest write.
    Snapshots are partitioned by ``partition_by``, and every file is sorted by ``sort_by``. A ``clustered`` table
    also range-partitions snapshots by ``sort_by`` and uses small Parquet pages, so filters on those columns skip
    most of the data. Reading a ``wide`` table shuffles only its keys, regardless of how many have changed.

    A read opens fewer than ``compact_after`` change directories. At that threshold they are merged into one, or
    compacted into a new snapshot if they total at least a quarter of the latest snapshot's size, which limits
    write amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    clustered: bool = False
    compact_after: int = 30
    wide: bool = False

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._log.version()

    def exists(self) -> bool:
        return self.version() >= 0

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current table, or its state just before version ``before``.

        ``key_filter`` may filter rows on their key columns and is applied before any shuffle.
        """
        snapshot_dir, change_dirs = self._folders(before)
        key, columns = list(self.key), self.schema.names
        snapshot = key_filter(
            self._scan(self.schema, snapshot_dir)
            if snapshot_dir
            else create_local_dataframe(self.spark, [], self.schema)
        )
        if not change_dirs:
            return snapshot.select(*columns)

        candidates = changes = key_filter(self._scan_changes(change_dirs))
        if self.wide and not self.newest_by and not fits_broadcast(changes):
            if (
                sum(
                    files.size(self.spark, folder)
                    for folder in (snapshot_dir, *change_dirs)
                )
                <= _MAX_MASKED_BYTES
            ):
                return self._without_outdated(snapshot, changes, len(change_dirs) > 1)
        if self.newest_by:
            matched = snapshot.join(changes, key, "left_semi").withColumn(
                "_removed", F.lit(False)
            )
            candidates = changes.unionByName(matched, allowMissingColumns=True)
        if self.newest_by or len(change_dirs) > 1:
            candidates = self._newest(candidates)
        unchanged = snapshot.join(changes, key, "left_anti") if key else snapshot
        return unchanged.select(*columns).union(
            candidates.filter(~F.col("_removed")).select(*columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(*self.schema.names), self.version() + 1, _SNAPSHOT)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``removed``.

        Passing an explicit ``version``, such as a streaming batch ID, makes the call idempotent:
        a version that is already committed is not written again.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        df = df.select(*self.schema.names)
        if latest_version < 0:
            self._write(df, version, _SNAPSHOT)
        elif version > latest_version:
            changes = df.withColumn("_removed", F.lit(False))
            if removed is not None:
                tombstones = removed.select(*self.key, F.lit(True).alias("_removed"))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            self._write(
                changes.withColumn("_version", F.lit(version).cast(LONG)),
                version,
                _CHANGES,
            )
            self._tidy()

    def compact(self) -> None:
        """Rewrite the table as a single snapshot at the same version, leaving no changes to merge on read."""
        if self._folders()[1]:
            self._write(self.read(), self.version(), _SNAPSHOT)

    def _tidy(self) -> None:
        snapshot_dir, change_dirs = self._folders()
        if len(change_dirs) >= self.compact_after:
            get_size = partial(files.size, self.spark)
            if 4 * sum(map(get_size, change_dirs)) >= get_size(snapshot_dir):
                self.compact()
            else:
                self._write(
                    self._newest(self._scan_changes(change_dirs)),
                    self.version(),
                    _MERGED,
                )

    def _folders(self, before: int | None = None) -> tuple[str | None, list[str]]:
        """Return the latest snapshot directory, if any, and the change directories to apply to it."""
        change_dirs = []
        for commit in self._log.newest_first(before):
            if commit.kind == _SNAPSHOT:
                return commit.folder, change_dirs
            change_dirs.append(commit.folder)
            if commit.kind == _MERGED:
                return (
                    next(self._log.newest_first(commit.version, _SNAPSHOT)).folder,
                    change_dirs,
                )
        return None, change_dirs

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest row for each key, even if it is a tombstone."""
        if not self.key:
            return changes
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(
                *map(F.desc, [*self.newest_by, "_version"])
            )
        )
        return changes.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _without_outdated(
        self, snapshot: DataFrame, changes: DataFrame, changes_may_overlap: bool
    ) -> DataFrame:
        """Build deletion vectors from the keys alone and use them to filter out superseded rows during the scan."""
        row_index = F.col("_metadata.row_index")
        position_columns = {
            "_file": F.xxhash64("_metadata.file_path"),
            "_run": F.shiftright(row_index, 12),
            "_word": (F.shiftright(row_index, 6) % 64).cast("int"),
            "_bit": (row_index % 64).cast("int"),
        }
        snapshot = snapshot.withColumns(position_columns).withColumn(
            "_removed", F.lit(False)
        )
        changes = changes.withColumns(position_columns)
        all_rows = snapshot.unionByName(changes, allowMissingColumns=True)
        newer_version = F.max("_version").over(
            Window.partitionBy(*self.key)
            .orderBy(F.desc("_version"), *position_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in self.key))
        can_be_superseded = F.when(F.isnull("_version"), has_key).otherwise(
            changes_may_overlap
        )
        superseded = all_rows.withColumn("_newer", newer_version).filter(
            F.isnotnull("_newer") & can_be_superseded
        )
        bitmap_words = superseded.groupBy("_file", "_run", "_word").agg(
            F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")
        )
        sparse_bitmaps = bitmap_words.groupBy("_file", "_run").agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
        )
        dense_bitmap = F.transform(
            F.sequence(F.lit(0), F.lit(63)),
            lambda word_index: F.try_element_at("_mask", word_index),
        )
        deletion_vectors = sparse_bitmaps.toDF("_file", "_run", "_mask").withColumn(
            "_mask", dense_bitmap
        )
        is_superseded = F.getbit(F.get("_mask", "_word"), "_bit").eqNullSafe(1)
        joined = all_rows.filter(~F.col("_removed")).join(
            F.broadcast(deletion_vectors), ["_file", "_run"], "left"
        )
        return joined.filter(~is_superseded).select(*self.schema.names)

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(files.literal, folders))

    def _scan_changes(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(
            StructType(self.schema.fields + _CHANGE_METADATA_SCHEMA.fields), *folders
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if self.clustered and kind != _CHANGES:
            df = df.repartitionByRange(*self.sort_by)
        if self.partition_by or self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = (
            df.write.options(**_CLUSTERED_WRITE_OPTIONS) if self.clustered else df.write
        )
        with self._log.write(version, kind) as folder:
            writer.parquet(
                folder,
                partitionBy=list(self.partition_by) if kind == _SNAPSHOT else None,
            )
