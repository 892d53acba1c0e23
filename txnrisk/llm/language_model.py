"""Train a hashed maximum-entropy language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are identified
by 64-bit hashes. The full token counts stay in a table; only the weights and the most frequent tokens are
broadcast. Rare tokens are looked up with a join, then used for training and scoring in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.documents import ROW_KEY, join_results, map_texts, row_key, text_bytes
from txnrisk.llm.kernels.maxent import (
    SHARED_BUCKETS,
    SMOOTHING,
    TokenHistories,
    MaxEnt,
    FeatureCounts,
    history_features,
    token_keys,
    tree_contexts,
)
from txnrisk.llm.kernels.ragged import run_offsets, to_lists, to_structs
from txnrisk.llm.kernels.scatter import align_to_cache_lines
from txnrisk.llm.kernels.words import iter_text_chunks
from txnrisk.ml.batches import register_pickle_by_value
from txnrisk.workspace import (
    materialize_with_cleanup,
    materialize,
    drop_scratch_tables,
    get_shuffle_partitions,
)

_CHUNKS_PER_COUNT_BATCH = 8
# Each task emits two values per weight, so it should process enough tokens to amortize that cost.
_TOKENS_PER_TASK = 5_000_000
# Rare tokens arrive one per row and have deep tree paths, so each costs more to process.
_RARE_TOKENS_PER_TASK = 2_000_000
# Per-task statistics are aggregated in this many independent shards.
_WEIGHT_SHARDS = 256
# The eight features of a softmax all correct the same error, so a step size of 2 is split between them.
_STEP_SIZE = 2 / 8
# Added to each weight's curvature to keep updates from rare events small.
_DAMPING = 4.0
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A token's context, packed as two hashes per column because Spark moves scalars much faster than arrays.
_CONTEXT_COLUMNS = ("ngrams", "skips")
_RARE_TOKEN_SCHEMA = "struct<token: long, ngrams: long, skips: long>"


@dataclass(frozen=True)
class LanguageModel:
    """The fitted weights, the vocabulary table (``token``, ``count``, ``tie``), and total and distinct token counts."""

    maxent: MaxEnt
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    classes: int = 32,
    hash_rows: int | None = None,
    batches: int = 4,
    epochs: int = 1,
    broadcast_tokens: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train ``hash_rows * classes`` weights on them.

    Each epoch hash-partitions the documents into ``batches`` mini-batches. For each one, tasks aggregate the exact
    gradient and the weights take one step, scaled by their curvature. Spark partitioning therefore affects the model
    only through rounding. At most ``broadcast_tokens`` tokens are collected to the driver, but all are predicted from
    their history. By default, ``hash_rows`` grows with the cube root of the token count, with a minimum of 131,072.

    Null texts are treated as empty, and duplicate rows are counted each time. With no rows, every token is unseen.
    """
    if classes**2 <= SHARED_BUCKETS or classes % 2:
        raise ValueError(
            f"The number of classes must be even and above {math.isqrt(SHARED_BUCKETS)}, not {classes}"
        )
    partial_counts = docs.select(text_bytes(docs)).mapInArrow(
        _count_tokens, "token long, count long"
    )
    bucket = F.pmod("token", F.lit(SHARED_BUCKETS))
    # Among equally frequent tokens, the lowest hashes may get dedicated cells. Rank them last to avoid gaps.
    tie_rank = (
        F.row_number().over(
            Window.partitionBy(bucket, "count").orderBy(F.desc("token"))
        )
        - 1
    )
    counts = materialize(
        partial_counts.groupBy("token")
        .agg(F.sum("count").alias("count"))
        .withColumn("tie", tie_rank)
    )

    # Safe to collect: n tokens have fewer than sqrt(2 n) distinct counts.
    histogram = [
        column.to_numpy()
        for column in counts.groupBy(bucket, "count")
        .agg(F.count("*"))
        .toArrow()
        .columns
    ]
    _, frequencies, n_distinct = histogram
    total_tokens = int(frequencies @ n_distinct)
    vocab_size_by_cutoff = np.cumsum(
        np.bincount(np.log2(frequencies).astype(np.int64), n_distinct)[::-1]
    )[::-1]
    is_frequent = F.col("count") >= 1 << int(
        np.sum(vocab_size_by_cutoff > broadcast_tokens)
    )
    top_tokens = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    n_rows = hash_rows or max(1 << 17, round(512 * math.cbrt(total_tokens)))
    maxent = MaxEnt.untrained(
        [column.to_numpy() for column in top_tokens.columns], histogram, classes, n_rows
    )

    spark = docs.sparkSession
    batch_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches))
    texts_df = docs.select(batch_id.alias("batch"), text_bytes(docs))
    rare_df = None
    n_rare_tokens = total_tokens - int(maxent.counts.sum())
    if n_rare_tokens:
        # Neither a token's leaf nor its context depends on the weights, so one lookup is reused for all steps.
        with _broadcast_model(
            spark, replace(maxent, weights=maxent.weights[:0])
        ) as get_model:
            rare_df = materialize(
                _rare_occurrences(texts_df, get_model, counts.filter(~is_frequent))
            )

    def select_batch(
        df: DataFrame, step: int, n_tokens: int, tokens_per_task: int
    ) -> DataFrame:
        n_partitions = min(
            n_tokens // (batches * tokens_per_task) + 1, get_shuffle_partitions(spark)
        )
        return (
            df.filter(F.col("batch") == step % batches)
            .drop("batch")
            .coalesce(n_partitions)
        )

    for step in range(epochs * batches):
        rare_batch_df = (
            select_batch(rare_df, step, n_rare_tokens, _RARE_TOKENS_PER_TASK)
            if n_rare_tokens
            else None
        )
        with _broadcast_model(spark, maxent) as get_model:
            _apply_weight_updates(
                _compute_weight_updates(
                    select_batch(texts_df, step, total_tokens, _TOKENS_PER_TASK),
                    rare_batch_df,
                    get_model,
                ),
                maxent.weights,
            )
    if n_rare_tokens:
        drop_scratch_tables(rare_df)
    return LanguageModel(maxent, counts, total_tokens, int(n_distinct.sum()))


def with_language_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's log10 probability under the model (``score``) and a unigram baseline (``base_score``).

    Also adds ``n_tokens`` and ``n_known``, the number of tokens seen in training. The baseline gives a token with
    count c the probability (c + 0.1) / (N + 0.1 (V + 1)), for N training tokens and vocabulary size V.

    A null or empty text consists of only the end token. Every row is scored on its own text, even if
    ``doc_id`` is null or duplicated. Existing columns with the same names are replaced.
    """
    with _broadcast_model(docs.sparkSession, model.maxent) as get_model:
        scores_df = materialize_with_cleanup(
            docs.sparkSession, lambda: _score_documents(docs, model, get_model)
        )
    return join_results(docs, scores_df)


def _score_documents(
    docs: DataFrame, model: LanguageModel, get_model: Callable[[], MaxEnt]
) -> DataFrame:
    @F.arrow_udf("double")
    def compute_lift(
        tokens: pa.Array,
        counts: pa.Array,
        ties: pa.Array,
        ngrams: pa.Array,
        skips: pa.Array,
    ) -> pa.Array:
        maxent = get_model()
        return pa.array(
            maxent.log10_lifts(
                *_tree_inputs(maxent, tokens, counts, ties, ngrams, skips)
            )
        )

    result_schema = f"n_tokens long, n_known long, log_counts double, log_chances double, rare array<{_RARE_TOKEN_SCHEMA}>"
    scored = map_texts(
        docs, lambda texts: _score_texts(texts, get_model()), result_schema
    )
    partial_scores = docs.select(
        row_key().alias(ROW_KEY), scored.alias("scored")
    ).select(ROW_KEY, "scored.*")
    # Defer deduplication until only the sums remain, to avoid sorting rows that carry token arrays.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_df = _join_token_counts(
        partial_scores.select("row", F.inline("rare")), model.counts
    )
    rare_scores = rare_df.select(
        "row",
        (F.col("count") > 0).cast("long").alias("n_known"),
        F.log10(F.col("count") + SMOOTHING).alias("log_counts"),
        compute_lift("token", "count", "tie", *_CONTEXT_COLUMNS).alias("log_chances"),
    )
    sum_columns = ("n_known", "log_counts", "log_chances")
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in sum_columns)
    )
    n_known, log_counts, log_probs = (
        F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in sum_columns
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    scores_df = partial_scores.join(rare_sums, "row", "left").select(
        ROW_KEY,
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + log_probs).alias("score"),
    )
    return scores_df.dropDuplicates([ROW_KEY])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_chunks = (
        token_keys(texts)[0]
        for batch in batches
        for _, texts in iter_text_chunks(batch["text"])
    )
    for chunk_group in batched(key_chunks, _CHUNKS_PER_COUNT_BATCH):
        keys = np.sort(np.concatenate(chunk_group))
        bounds = run_offsets(keys)
        yield pa.record_batch([keys[bounds[:-1]], np.diff(bounds)], ["token", "count"])


def _pack_rare_tokens(
    keys: np.ndarray,
    features: TokenHistories,
    vocab_idx: np.ndarray,
    bounds: np.ndarray,
) -> pa.Array:
    """Return, for each text, the tokens missing from the broadcast vocabulary along with their contexts."""
    rare_idx = np.flatnonzero(vocab_idx < 0)
    ngrams, skips = tree_contexts(features, rare_idx).T.copy().view(np.int64).T
    return to_lists(
        to_structs(token=keys[rare_idx], ngrams=ngrams, skips=skips),
        np.searchsorted(rare_idx, bounds),
    )


def _rare_occurrences(
    texts_df: DataFrame, get_model: Callable[[], MaxEnt], rare_counts: DataFrame
) -> DataFrame:
    """Return one row per rare token occurrence, with its text's ``batch``, its leaf lookup columns and its context."""

    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        maxent = get_model()
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                keys, bounds, vocab_idx, _, features = _featurize_texts(chunk, maxent)
                rare_tokens = _pack_rare_tokens(keys, features, vocab_idx, bounds)
                batch_ids = batch["batch"][rows].take(
                    rare_tokens.value_parent_indices()
                )
                yield pa.record_batch(
                    [batch_ids, rare_tokens.flatten()], ["batch", "rare"]
                )

    rare_df = _join_token_counts(
        texts_df.mapInArrow(
            extract_rare_tokens, f"batch long, rare {_RARE_TOKEN_SCHEMA}"
        ).select("batch", "rare.*"),
        rare_counts,
    )
    return rare_df.select(
        "batch",
        F.pmod("token", F.lit(SHARED_BUCKETS)).alias("ending"),
        "count",
        "tie",
        *_CONTEXT_COLUMNS,
    )


def _join_token_counts(rare_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join token counts, defaulting to 0. The row count is preserved because ``token`` is unique in ``counts``."""
    return rare_df.join(counts, "token", "left").fillna(0, ["count", "tie"])


def _tree_inputs(
    maxent: MaxEnt,
    tokens: pa.Array,
    counts: pa.Array,
    ties: pa.Array,
    *context: pa.Array,
) -> tuple:
    """Return the tree leaves and contexts of rare tokens. Only the hash bucket of each value in ``tokens`` is used."""
    leaves = maxent.trees.leaves(tokens.to_numpy(), counts.to_numpy(), ties.to_numpy())
    return (
        leaves,
        np.column_stack([column.to_numpy() for column in context])
        .view(np.uint32)
        .T.copy(),
    )


@contextmanager
def _broadcast_model(
    spark: SparkSession, maxent: MaxEnt
) -> Iterator[Callable[[], MaxEnt]]:
    """Broadcast the model and yield a getter for tasks. The broadcast and the block's shuffle files are cleaned up."""
    large_fields = {
        name: getattr(maxent, name)
        for name in ("tokens", "counts", "leaves", "weights")
    }
    stripped_model = replace(maxent, **dict.fromkeys(large_fields))
    broadcast = spark.sparkContext.broadcast(large_fields)

    def get_model() -> MaxEnt:
        # Cache the model in the broadcast value, so each worker stores the weights and derives its tables only once.
        cache = broadcast.value
        if "maxent" not in cache:
            cache["weights"] = align_to_cache_lines(cache["weights"])
            cache["maxent"] = replace(stripped_model, **cache)
        return cache["maxent"]

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield get_model
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        broadcast.destroy()


def _compute_weight_updates(
    texts_df: DataFrame, rare_df: DataFrame | None, get_model: Callable[[], MaxEnt]
) -> DataFrame:
    """Compute the update for each weight shard (``part``) from observed and expected feature counts over all texts.

    ``rare_df`` holds the texts' occurrences of tokens outside the broadcast vocabulary, if there are any.
    """

    def split_into_shards(statistics: FeatureCounts) -> Iterator[pa.RecordBatch]:
        for shard_id, sums in enumerate(
            zip(
                *(
                    np.array_split(counts, _WEIGHT_SHARDS)
                    for counts in statistics.finish()
                )
            )
        ):
            yield _to_record_batch(shard_id, np.concatenate(sums))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent = get_model()
        statistics = FeatureCounts(maxent)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                _, _, vocab_idx, cells, features = _featurize_texts(chunk, maxent)
                in_trees = maxent.in_trees(vocab_idx)
                statistics.add_cells(cells, features)
                statistics.add_paths(
                    maxent.paths.take(vocab_idx[in_trees]),
                    tree_contexts(features, in_trees),
                )
        return split_into_shards(statistics)

    def count_rare_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        maxent = get_model()
        statistics = FeatureCounts(maxent)
        for batch in batches:
            leaves, contexts = _tree_inputs(maxent, *batch.columns)
            statistics.add_paths(maxent.trees.paths(leaves), contexts)
        return split_into_shards(statistics)

    schema = "part long, sums binary"
    statistics_df = texts_df.mapInArrow(count_features, schema)
    if rare_df is not None:
        statistics_df = statistics_df.union(
            rare_df.mapInArrow(count_rare_features, schema)
        )
    return statistics_df.repartition("part").mapInArrow(_compute_shard_updates, schema)


def _apply_weight_updates(updates_df: DataFrame, weights: np.ndarray) -> None:
    """Add the updates to ``weights`` in place, reading directly from the Arrow buffers."""
    shards = np.array_split(weights.ravel(), _WEIGHT_SHARDS)
    for shard_id, update in zip(*updates_df.toArrow().columns):
        shards[shard_id.as_py()] += np.frombuffer(update.as_buffer(), np.float32)


def _compute_shard_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for shard_id, sums in zip(batch["part"].to_pylist(), batch["sums"]):
            totals[shard_id] = totals.get(shard_id, 0) + np.frombuffer(
                sums.as_buffer(), np.float32
            ).astype(np.float64)
    for shard_id, sums in totals.items():
        observed, expected = sums.astype(np.float32).reshape(2, -1)
        yield _to_record_batch(
            shard_id,
            _STEP_SIZE * (observed - expected) / ((observed + expected) / 2 + _DAMPING),
        )


def _to_record_batch(shard_id: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [[shard_id], [sums.astype(np.float32).tobytes()]], ["part", "sums"]
    )


def _featurize_texts(texts: list[bytes], maxent: MaxEnt) -> tuple:
    """Return the token keys, the text bounds, and each token's vocabulary index, cell and history features."""
    keys, bounds = token_keys(texts)
    vocab_idx, cells = maxent.locate(keys)
    return keys, bounds, vocab_idx, cells, history_features(keys, cells, bounds)


def _score_texts(texts: list[bytes], maxent: MaxEnt) -> pa.Array:
    """Return each text's partial scores from the broadcast model, plus the rare tokens that need a count lookup."""
    keys, bounds, vocab_idx, cells, features = _featurize_texts(texts, maxent)
    log_probs = maxent.log10_chances(cells, features)
    in_trees = maxent.in_trees(vocab_idx)
    log_probs[in_trees] += maxent.log10_path_lifts(
        maxent.paths.take(vocab_idx[in_trees]), tree_contexts(features, in_trees)
    )
    is_frequent, starts = vocab_idx >= 0, bounds[:-1]
    log_counts = np.zeros(len(keys))
    log_counts[is_frequent] = np.log10(
        maxent.counts[vocab_idx[is_frequent]] + SMOOTHING
    )
    n_tokens = np.diff(bounds)
    n_known = np.add.reduceat(is_frequent, starts, dtype=np.int64)
    return to_structs(
        n_tokens=n_tokens,
        n_known=n_known,
        log_counts=np.add.reduceat(log_counts, starts),
        log_chances=np.add.reduceat(log_probs, starts),
        rare=_pack_rare_tokens(keys, features, vocab_idx, bounds),
    )


register_pickle_by_value(__name__)
