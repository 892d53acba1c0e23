"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

1. Texts with the same words are deduplicated into one node with a MinHash signature.
2. Nodes that share an LSH band are compared by signature only, and unlikely pairs are pruned.
3. Only the texts of remaining candidates are shuffled, and each pair is verified once by exact similarity.
4. The connected components of the resulting links are the near-duplicate clusters.

Pairs are never materialized as rows. A large group is split into blocks, and each task compares two blocks
(a tile) and emits one row per node: its link count and the root of a spanning tree. A group of n distinct
near duplicates still takes O(n^2) time, as there are that many links to count, but runs as many small tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.bloom import bloom_might_contain
from txnrisk.llm.documents import (
    ROW_KEY,
    join_results,
    map_texts,
    row_key,
    text_bytes,
    unique_column_name,
)
from txnrisk.llm.kernels import minhash
from txnrisk.llm.kernels.minhash import (
    MinHashConfig,
    exact_jaccard,
    tile_pairs,
    union_components,
    iter_complete_tiles,
)
from txnrisk.llm.kernels.ragged import chunk_by_size, run_offsets, to_structs
from txnrisk.llm.kernels.words import CHUNK_BYTES, mix
from txnrisk.ml.batches import register_pickle_by_value
from txnrisk.operators.graph import connected_components
from txnrisk.workspace import materialize_with_cleanup, materialize

# Each text counts as at least this many shingles, which bounds both the text count and shingle count of a block.
_SHINGLES_PER_TEXT = 500


def similarity_join(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block_texts: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    ``n_links`` is the number of other similar rows, including exact duplicates. ``class_id`` is the lowest
    ``doc_id`` in the row's cluster of transitively linked rows. Full texts are compared, ignoring case and
    punctuation. ``block_texts`` controls task size and does not affect the result.

    A text shorter than a shingle only matches texts with the same words, and a text without words only matches
    its exact duplicates; null is treated as empty. Rows with a null or duplicate ``doc_id`` are processed
    normally, and ``class_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    clustered = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_clusters(docs, similarity, block_texts)
    )
    return clustered.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block_texts: int = 512
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` from each ``similarity_join`` cluster, preserving all columns."""
    linked = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_clusters(docs, similarity, block_texts).filter("n_links > 0"),
    )
    maybe_duplicate = bloom_might_contain(linked)
    key_col = unique_column_name(docs)
    duplicate_keys = (
        linked.filter(F.col(ROW_KEY) != F.col("leader"))
        .select(F.col(ROW_KEY).alias(key_col))
        .distinct()
    )
    deduplicated = (
        docs.filter(maybe_duplicate)
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return docs.filter(~maybe_duplicate).union(
        deduplicated.join(duplicate_keys, key_col, "left_anti").drop(key_col)
    )


def _assign_clusters(
    docs: DataFrame, similarity: MinHashConfig, block_texts: int
) -> DataFrame:
    """Return each row's ``doc_id``, row key, ``class_id``, ``n_links`` and cluster representative key (``leader``)."""
    sketch = map_texts(
        docs,
        partial(_sketch, similarity),
        "wording binary, size long, signature binary",
    )
    sketched = docs.select("doc_id", row_key().alias(ROW_KEY), sketch.alias("sketch"))
    doc_sketches = materialize(sketched.select("doc_id", ROW_KEY, "sketch.*"))
    distinct_texts = doc_sketches.groupBy("wording").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)).alias(
            "first"
        ),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in ("size", "signature")],
    )
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    groups = _find_candidate_groups(nodes, similarity, block_texts)
    links = _find_verified_links(docs, nodes, groups, similarity, block_texts)
    components = connected_components(
        links.select("node", F.col("root").alias("group"))
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = degrees.join(nodes.select("node", "wording", "first"), "node").join(
        components, "node", "left"
    )
    linked = materialize(
        linked.withColumn("component", F.coalesce("component", "node"))
    )
    # Spark only splits a join skewed by a very large cluster if the other side is a table, not an aggregate.
    leaders = materialize(
        linked.groupBy("component").agg(F.min("first").alias("leader"))
    )
    clusters = linked.join(leaders, "component").select("wording", "links", "leader")
    assignments = nodes.select("wording", "first", "copies").join(
        clusters, "wording", "left"
    )
    leader = F.coalesce("leader", "first")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    cluster_cols = [
        leader["doc_id"].alias("class_id"),
        leader[ROW_KEY].alias("leader"),
        n_links.alias("n_links"),
    ]
    clustered = doc_sketches.join(
        materialize(assignments.select("wording", *cluster_cols)), "wording"
    )
    return clustered.select("doc_id", ROW_KEY, "class_id", "n_links", "leader")


def _find_candidate_groups(
    nodes: DataFrame, similarity: MinHashConfig, block_texts: int
) -> DataFrame:
    """Return ``node``, ``size``, ``group`` and the group's lowest node as ``root``.

    Every pair that survives pruning shares a group.
    """
    band_bytes = 2 * similarity.band_values
    band_starts = range(1, similarity.bands * band_bytes, band_bytes)
    band_hashes = F.array(
        *[
            F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
            for start in band_starts
        ]
    )
    entries = nodes.select("node", F.explode(band_hashes).alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_buckets = materialize(
        shared_buckets.select(
            "bucket", F.ceil(F.col("count") / block_texts).alias("blocks")
        )
    )
    collisions = entries.filter(bloom_might_contain(shared_buckets, "bucket")).join(
        shared_buckets, "bucket"
    )
    node_buckets = materialize(
        collisions.groupBy("node").agg(
            F.collect_list(F.struct(*shared_buckets.columns)).alias("buckets")
        )
    )
    members = nodes.filter(bloom_might_contain(node_buckets, "node")).join(
        node_buckets, "node"
    )
    members = members.select("node", "size", "signature", F.inline("buckets"))

    def block_id(index: Column) -> Column:
        return F.xxhash64("bucket", index)

    block_index = F.pmod(F.xxhash64("node"), "blocks")
    all_indices = F.sequence(F.lit(0), F.col("blocks") - 1)
    candidates = members.withColumns(
        {"block": block_id(block_index), "partners": F.transform(all_indices, block_id)}
    ).drop(*shared_buckets.columns)
    groups = _compare_in_tiles(
        candidates,
        partial(_prune_candidates, similarity),
        "node long, size long, group long, root long",
    )
    return materialize(groups.distinct())


def _find_verified_links(
    docs: DataFrame,
    nodes: DataFrame,
    groups: DataFrame,
    similarity: MinHashConfig,
    block_texts: int,
) -> DataFrame:
    """Return the number of similar rows (``links``) and a ``root`` for each ``node`` and tile in which it has links.

    Each node is assigned to one block of nodes with the same lowest root, and is compared against the blocks
    it shares a group with. Each pair is therefore compared in exactly one tile, however many bands it shares.
    """
    min_roots = groups.groupBy("node", "size").agg(F.min("root").alias("home"))
    weighted_count = (
        F.sum(F.greatest("size", F.lit(_SHINGLES_PER_TEXT))) / _SHINGLES_PER_TEXT
    )
    block_counts = materialize(
        min_roots.groupBy("home").agg(
            F.ceil(weighted_count / block_texts).alias("blocks")
        )
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    members = groups.join(
        min_roots.join(block_counts, "home").select("node", block_id.alias("block")),
        "node",
    )
    group_blocks = members.withColumn(
        "met", F.sort_array(F.collect_set("block").over(Window.partitionBy("group")))
    )
    partner_blocks = group_blocks.groupBy("node", "block").agg(
        F.array_distinct(F.flatten(F.collect_set("met"))).alias("partners")
    )
    candidate_nodes = materialize(
        partner_blocks.join(
            nodes.select("node", "size", "copies", f"first.{ROW_KEY}"), "node"
        )
    )

    texts = join_results(
        docs.select("doc_id", "text").filter(bloom_might_contain(candidate_nodes)),
        candidate_nodes,
        how="inner",
    )
    candidates = texts.select(
        "node", "size", "copies", "block", "partners", text_bytes(docs)
    ).dropDuplicates(["node"])
    return materialize(
        _compare_in_tiles(
            candidates,
            partial(_verify_candidates, similarity),
            "node long, links long, root long",
        )
    )


def _compare_in_tiles(
    candidates: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Replicate each row to one tile per pairing of its ``block`` with its ``partners``, and compare complete tiles."""
    block, partner = F.col("block"), F.col("partner")
    side = (
        F.when(block == partner, minhash.ALONE)
        .when(block < partner, minhash.LEFT)
        .otherwise(minhash.RIGHT)
    )
    tile = F.xxhash64(F.least(block, partner), F.greatest(block, partner))
    replicated = candidates.withColumn("partner", F.explode("partners")).withColumns(
        {"tile": tile, "side": side}
    )
    tiles = (
        replicated.drop("block", "partners", "partner")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "node")
    )
    return tiles.mapInArrow(
        lambda batches: (
            result for rows in iter_complete_tiles(batches) for result in compare(rows)
        ),
        schema,
    )


def _sketch(similarity: MinHashConfig, texts: list[bytes]) -> pa.Array:
    shingles, offsets = similarity.shingles(texts)
    return to_structs(
        wording=[
            blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ],
        size=np.diff(offsets),
        signature=[
            values.tobytes() for values in similarity.signatures(shingles, offsets)
        ],
    )


def _prune_candidates(
    similarity: MinHashConfig, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    nodes, sizes, tiles, sides = (
        rows[name].to_numpy() for name in ("node", "size", "tile", "side")
    )
    signatures = np.frombuffer(
        b"".join(rows["signature"].to_pylist()), np.uint16
    ).reshape(len(rows), -1)
    components = np.arange(len(rows))
    for left, right in tile_pairs(tiles, sides):
        # Only connectivity matters here, so skip pairs that are already in the same component.
        disconnected = components[left] != components[right]
        union_components(
            components,
            *similarity.plausible(signatures, left[disconnected], right[disconnected]),
        )
    # Derive each group id from its members, so that a group found by multiple bands is deduplicated.
    group_ids = np.zeros(len(rows), np.int64)
    roots = nodes.copy()
    np.add.at(group_ids, components, mix(~nodes.view(np.uint64)).view(np.int64))
    np.minimum.at(roots, components, nodes)
    members = pa.record_batch(
        [nodes, sizes, group_ids[components], roots[components]],
        ["node", "size", "group", "root"],
    )
    yield members.filter(np.bincount(components)[components] > 1)


def _verify_candidates(
    similarity: MinHashConfig, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    tile_offsets = run_offsets(rows["tile"].to_numpy())
    for chunk in chunk_by_size(
        np.add.reduceat(rows["size"].to_numpy(), tile_offsets[:-1]), CHUNK_BYTES // 8
    ):
        yield _verify_chunk(
            similarity, rows[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
        )


def _verify_chunk(similarity: MinHashConfig, rows: pa.Table) -> pa.RecordBatch:
    nodes, copies, tiles, sides = (
        rows[name].to_numpy() for name in ("node", "copies", "tile", "side")
    )
    shingles, offsets = similarity.shingles(rows["text"].fill_null(b"").to_pylist())
    signatures = similarity.signatures(shingles, offsets)
    components = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    for start, end in pairwise(run_offsets(tiles)):
        pair_batches = tile_pairs(tiles[start:end], sides[start:end])
        left, right = np.hstack(
            [
                similarity.plausible(signatures[start:end], *batch)
                for batch in pair_batches
            ]
        )
        text_offsets = offsets[start : end + 1]
        is_similar = (
            exact_jaccard(
                shingles[text_offsets[0] : text_offsets[-1]],
                text_offsets - text_offsets[0],
                left,
                right,
            )
            >= similarity.threshold
        )
        left = start + left[is_similar]
        right = start + right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_components(components, left, right)
    return pa.record_batch(
        [nodes, link_counts, nodes[components]], ["node", "links", "root"]
    ).filter(link_counts > 0)


register_pickle_by_value(__name__)
