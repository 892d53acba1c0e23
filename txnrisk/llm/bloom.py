"""A Bloom filter built from DataFrame functions, used to drop non-matching rows before a join's shuffle.

Spark only injects runtime Bloom filters for selective predicates on small tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import ROW_KEY, row_key
from txnrisk.workspace import materialize

# 16 bits per key, up to 64 MB.
_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 23
_WORDS_PER_CHUNK = 128


def bloom_might_contain(keys_df: DataFrame, column: str | None = None) -> Column:
    """Build a predicate that tests whether ``column`` (``row_key`` by default) might be in ``keys_df``.

    There are no false negatives and about 1% false positives. The filter size is capped, so the false
    positive rate rises beyond 30 million keys.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    zero_masks = keys_df.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0).alias("mask")
    )
    masks = zero_masks.union(
        keys_df.select(*_place(F.col(column or ROW_KEY), num_words))
    )
    masks = masks.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    chunks = masks.groupBy(
        F.floor(F.col("word") / _WORDS_PER_CHUNK).alias("chunk")
    ).agg(_collect_sorted("mask", by="word"))
    bitmap = materialize(
        chunks.agg(F.flatten(_collect_sorted("mask", by="chunk")).alias("bitmap"))
    )
    word_index, mask = _place(F.col(column) if column else row_key(), num_words)
    return F.get(bitmap.scalar(), word_index).bitwiseAND(mask) == mask


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Hash a key to the index of a 64-bit word in the filter and a mask of three bits in that word."""
    key_hash = F.xxhash64(key)
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (58, 52, 46)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    ]
    return F.pmod(key_hash, F.lit(num_words)).cast("int"), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )


def _collect_sorted(column: str, by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(by, column)))[column].alias(column)
