"""Shared helpers for the corpus operators: reading document text and joining results back to the input rows."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.kernels.words import CHUNK_BYTES, iter_text_chunks
from txnrisk.ml.batches import register_pickle_by_value

ROW_KEY = "row_key"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that reaches this limit, so leave headroom for it to fit in a single chunk.
_BATCH_BYTES = CHUNK_BYTES * 7 // 8


def row_key() -> Column:
    """Build a 128-bit key that identifies a document even if ``doc_id`` is null or not unique. Duplicate rows share it."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str = ROW_KEY) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def join_results(
    df: DataFrame, results: DataFrame, key: Column | None = None, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``ROW_KEY``) to ``df``. Non-key result columns replace those of the same name."""
    key_name = unique_column_name(df)
    keyed_df = df.withColumn(key_name, row_key() if key is None else key).drop(
        *results.drop(ROW_KEY).columns
    )
    return keyed_df.join(
        results.withColumnRenamed(ROW_KEY, key_name), key_name, how
    ).drop(key_name)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    Spark's default suits short rows. With documents, its buffers use hundreds of MB of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_bytes(docs: DataFrame) -> Column:
    """Return the ``text`` column cast to binary for UDF input, and enable small Arrow batches."""
    use_small_batches(docs.sparkSession)
    return F.col("text").cast("binary").alias("text")


def map_texts(
    docs: DataFrame, kernel: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF, in size-bounded chunks of whole texts."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch):
                yield kernel(texts)

    return apply_in_chunks(text_bytes(docs))


register_pickle_by_value(__name__)
