"""Approximate nearest neighbour search by inner product, using collision counting.

Vectors are hash-partitioned by id into blocks, and queries into batches, so identical vectors never
cause skew. Each task indexes one block and searches it for one batch of queries, and the per-block
top-k results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.kernels.collisions import CollisionIndex
from txnrisk.ml.batches import to_matrix
from txnrisk.workspace import materialize


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    projections: int = 48,
    miss_rate: float = 0.05,
    block_rows: int = 8192,
    batch_rows: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Return the top ``k`` vectors found per query as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed, and a
    true neighbour is missed with probability at most ``miss_rate``. More ``projections`` mean fewer candidates
    to verify. A query never matches its own id, and returns all candidates if there are at most ``k``.
    Ties are broken by the smaller id.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the greatest vector. Only vectors of equal dimension are compared.
    """

    def search_block(block: pa.Table, batch: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(batch):
            block_matrix, query_matrix = (
                to_matrix(table["embedding"]).astype(np.float64)
                for table in (block, batch)
            )
            index = CollisionIndex(
                block["vec_id"].to_numpy(), block_matrix, projections, miss_rate, seed
            )
            for query_id, query in zip(batch["vec_id"].to_numpy(), query_matrix):
                ids, scores, _ = index.search(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    # Safe to broadcast: with one row per vector dimension, the row count is bounded by the largest dimension.
    partition_counts = _count_partitions(vectors, block_rows, "blocks").join(
        _count_partitions(queries, batch_rows, "batches"), "length"
    )
    partition_counts = F.broadcast(materialize(partition_counts))
    blocks = vectors.join(partition_counts, "length").withColumns(
        {
            "block": _hash_partition_id("blocks"),
            "batch": _explode_partition_ids("batches"),
        }
    )
    batches = queries.join(partition_counts, "length").withColumns(
        {
            "block": _explode_partition_ids("blocks"),
            "batch": _hash_partition_id("batches"),
        }
    )
    tile_keys = ["length", "block", "batch"]
    left, right = (
        df.select(*tile_keys, "vec_id", "embedding").groupBy(*tile_keys)
        for df in (blocks, batches)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return materialize(deduplicated.withColumn("length", F.size("embedding")))


def _count_partitions(
    df: DataFrame, rows_per_partition: int, count_col: str
) -> DataFrame:
    return df.groupBy("length").agg(
        F.ceil(F.count("*") / rows_per_partition).alias(count_col)
    )


def _hash_partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count_col))


def _explode_partition_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
