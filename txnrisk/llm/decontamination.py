"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

Windows of roughly an item's length slide over each full text. A multi-index finds every window whose SimHash
is within a Hamming radius of an item's. These candidates, plus any positions containing one of an item's
highest-weighted shingles, are then verified by shingle similarity. The benchmark is sent to the executors in
partitions of bounded size, so the search does not shuffle document text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.bloom import bloom_might_contain
from txnrisk.llm.documents import ROW_KEY, join_results, map_texts, row_key
from txnrisk.llm.kernels.ragged import to_lists, to_structs
from txnrisk.llm.kernels.simhash import BenchmarkItem, BenchmarkMatcher
from txnrisk.llm.kernels.words import TokenizedTexts, rolling_hashes
from txnrisk.workspace import materialize

_LEAK_SCHEMA = "struct<item_id: long, start: long, end: long, similarity: double>"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A passage leaks an item if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A shingle shared by n items has weight 1 / (1 + ln n), which down-weights boilerplate instructions.
    Case and punctuation are ignored, and a passage may be shorter or longer than its item. A passage is a
    candidate for verification if its 64-bit fingerprint is within Hamming distance ``radius``, or if it
    contains one of the item's highest-weighted shingles, as every passage that meets the threshold does.
    The documents are scanned once per ``part_words`` words of the benchmark.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    part_words: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}"
            )


def with_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``leaks``: the best-matching passage for each ``benchmark`` item (``item_id``, ``text``) in the full text.

    Each leak has the ``item_id``, the word offsets ``start`` and ``end``, and the ``similarity``. Leaks are
    sorted by item, and ties between passages go to the earliest.

    An item shorter than a shingle matches only texts with exactly the same words, since longer texts could
    contain it by chance. Texts and items without words never match. Duplicate items count once.
    Every row gets the leaks for its own text, even if ``doc_id`` is null or duplicated. An existing
    ``leaks`` column is replaced.
    """
    leaks = (
        _find_leaks(docs, benchmark, config)
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    return join_results(docs, materialize(leaks)).withColumn(
        "leaks", F.coalesce("leaks", F.array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows in which ``with_benchmark_leaks`` finds a leak, leaving the columns unchanged."""
    contaminated_keys = materialize(
        _find_leaks(docs, benchmark, config).select(ROW_KEY).distinct()
    )
    maybe_contaminated = bloom_might_contain(contaminated_keys)
    return docs.filter(~maybe_contaminated).union(
        join_results(
            docs.filter(maybe_contaminated), contaminated_keys, how="left_anti"
        )
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    items = _build_weighted_items(benchmark, config.shingle_words)
    num_partitions = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 0) / config.part_words
    )
    leak_dfs = [
        docs.limit(0).select(
            row_key().alias(ROW_KEY), F.lit(None).cast(_LEAK_SCHEMA).alias("leak")
        )
    ]
    for partition in range(num_partitions):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(num_partitions)) == partition
        ).collect()
        partition_items = [
            BenchmarkItem(item_id, np.array(words).view(np.uint64), weights)
            for item_id, words, weights in rows
        ]
        if partition_items:
            leak_dfs.append(
                _search_documents(
                    docs,
                    BenchmarkMatcher(
                        partition_items,
                        config.shingle_words,
                        config.threshold,
                        config.radius,
                    ),
                )
            )
    return reduce(DataFrame.union, leak_dfs)


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``item_id``, hashed ``words`` and a shingle ``weights`` map for each distinct item that has words."""

    def extract_features(texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts.normalized(texts)
        hashes = words.hashes()
        shingles = [
            rolling_hashes(hashes[start:end], shingle_words)
            for start, end in pairwise(words.bounds)
        ]
        distinct_shingles = pa.array(
            [np.unique(item_shingles).view(np.int64) for item_shingles in shingles],
            pa.list_(pa.int64()),
        )
        return to_structs(
            words=to_lists(hashes.view(np.int64), words.bounds),
            shingles=distinct_shingles,
        )

    features = map_texts(
        benchmark, extract_features, "words array<long>, shingles array<long>"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), features.alias("item")
    ).select("item_id", "item.*")
    items = materialize(items.distinct().withColumn("wording", F.xxhash64("words")))
    shingles = items.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    weight_entry = F.struct("shingle", 1 / (1 + F.log("count")))
    weights = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("wording")
        .agg(F.collect_list(weight_entry).alias("weights"))
    )
    weight_map = F.map_from_entries(F.coalesce("weights", F.array()))
    weighted_items = items.filter(F.size("words") > 0).join(weights, "wording", "left")
    return materialize(
        weighted_items.select("item_id", "words", weight_map.alias("weights"))
    )


def _search_documents(docs: DataFrame, matcher: BenchmarkMatcher) -> DataFrame:
    """Search the documents for the matcher's items and return one row per ``leak``."""
    leak_type = pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "similarity": pa.float64(),
        }
    )
    leaks = map_texts(
        docs,
        lambda texts: pa.array(matcher.find(texts), pa.list_(leak_type)),
        f"array<{_LEAK_SCHEMA}>",
    )
    return materialize(
        docs.select(row_key().alias(ROW_KEY), "text").select(
            ROW_KEY, F.explode(leaks).alias("leak")
        )
    )
