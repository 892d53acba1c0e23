"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString(
        "\0"
    )
    return sorted(path.rsplit("/", 1)[1] for path in joined_paths.split("\0") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = resolve_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    file_system, hadoop_path = resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash of the path, size and modification time of every file under ``paths``."""
    files_df = spark.read.format("binaryFile").load(
        [literal(path) for path in paths], recursiveFileLookup=True
    )
    (digest,) = files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return digest or "0"
