"""Manage intermediate results in a shared folder that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or current_dir.rsplit("/", 1)[0] != files.qualify_path(
            spark, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        scope = _scratch_scope.get()
        if scope is None:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.deleteOnExit(hadoop_path)
        else:
            scope.append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in streaming jobs."""
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in scratch_paths:
            _delete_scratch_path(spark, path)


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``session``, which defaults to ``df.sparkSession``.

    Unlike a cache, the table survives executor loss and truncates the lineage. Downstream steps also get
    accurate size statistics for join planning, as well as column pruning.
    """
    spark = session or df.sparkSession
    with scratch_folder(spark) as path:
        return _stored(df, path, spark)


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is a scratch table directly from ``materialize`` or ``materialize_with_cleanup``."""
    return df in _folders


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    with scratch_folder(spark) as path, scratch_scope(spark):
        return _stored(build(), path, spark)


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables from ``materialize`` or ``materialize_with_cleanup``. They must not be read again."""
    for df in dfs:
        _delete_scratch_path(df.sparkSession, _folders.pop(df))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage but preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows_per_partition: int
) -> int:
    """Return the shuffle partition count, reduced if needed to avoid undersized partitions."""
    return max(
        min(num_rows // min_rows_per_partition, get_shuffle_partitions(spark)), 1
    )


def _stored(df: DataFrame, path: str, read_session: SparkSession) -> DataFrame:
    df.write.parquet(path)
    materialized_df = read_session.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = path
    return materialized_df


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
