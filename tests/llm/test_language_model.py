import math
import random
import tracemalloc
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import documents, make_numbered_docs, edge_case_rows, prose
from tests.support import assert_same_rows, connect, collect_sorted_rows
from txnrisk.llm.jobs import score_language
from txnrisk.llm.jobs_sql import UNIGRAM_SCORES
from txnrisk.llm.kernels.maxent import history_features
from txnrisk.llm.language_model import fit_language_model, with_language_scores


def make_skipgram_words(seed: int) -> list[str]:
    """Generate word triples with a skip-gram dependency: the first and third words share a numeric suffix."""
    rng = random.Random(seed)
    suffixes = rng.choices(range(12), k=40)
    return [
        word
        for n in suffixes
        for word in (f"open{n}", f"any{rng.randrange(30)}", f"shut{n}")
    ]


@pytest.fixture(scope="module")
def training(spark):
    return make_numbered_docs(
        spark, [" ".join(make_skipgram_words(seed)) for seed in range(200)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_unseen_text_scores_above_baseline_and_shuffled_text_below(spark, model):
    words = make_skipgram_words(1000)
    texts = [" ".join(words), " ".join(random.Random(1).sample(words, len(words)))]
    fluent, shuffled = (
        with_language_scores(make_numbered_docs(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score - 0.5 * fluent.n_tokens


def test_next_token_probabilities_sum_to_one(model):
    masses = model.maxent.masses.ravel()
    texts = np.array([[3, 17, 40, cell] for cell in range(len(masses))])
    features = history_features(
        texts.ravel(), texts.ravel(), 4 * np.arange(len(masses) + 1)
    )
    log_probs = model.maxent.log10_chances(texts.ravel(), features)[3::4]
    assert (10**log_probs * masses).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("broadcast_tokens", [1 << 19, 801])
def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(
    spark, broadcast_tokens
):
    frequent_text = " ".join(f"common{n}" for n in range(800))
    pairs, mismatched_pairs = (
        [f"ask{n}ing tell{(n + shift) % 8}ed" for n in range(8)] for shift in (0, 1)
    )
    fitted_model = fit_language_model(
        make_numbered_docs(spark, [frequent_text] * 64 + pairs * 30),
        broadcast_tokens=broadcast_tokens,
    )
    rows = (
        with_language_scores(
            make_numbered_docs(spark, pairs + mismatched_pairs), fitted_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert min(row.score for row in rows[:8]) > max(row.score for row in rows[8:]) + 0.1

    trees = fitted_model.maxent.trees
    leaves = np.arange(trees.bounds[-1])
    log_lifts = fitted_model.maxent.log10_lifts(
        leaves, np.full((4, len(leaves)), 12345, np.uint32)
    )
    masses = np.repeat(
        np.diff(trees.masses) / np.diff(trees.bounds), np.diff(trees.bounds)
    )
    adjusted_masses = np.add.reduceat(
        masses * 10**log_lifts, trees.bounds[trees.roots()[:-1]]
    )
    assert len(leaves) == fitted_model.distinct_tokens - 768 + 256 and log_lifts.any()
    assert np.allclose(adjusted_masses, fitted_model.maxent.masses.ravel()[-256:])


def test_weights_are_independent_of_partitioning(training, model, configure):
    configure("spark.sql.shuffle.partitions", 3)
    assert np.allclose(
        fit_language_model(training.repartition(5)).maxent.weights,
        model.maxent.weights,
        atol=1e-4,
    )


def test_counts_are_exact_for_edge_case_rows_and_non_broadcast_tokens(
    spark, no_broadcast
):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    long_text = " ".join(prose(1, 250_000))
    train_rows = [*edge_case_rows("Wb wB\vÉ é\xa0x \0"), (1, long_text)]
    eval_rows = [*train_rows, (2, "never seen wb")]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[t] + 0.1) / total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in eval_rows)
    ]
    fitted_model = fit_language_model(
        documents(spark, train_rows), batches=1, broadcast_tokens=500
    )
    result_df = with_language_scores(documents(spark, eval_rows), fitted_model)
    assert (
        0 < len(fitted_model.maxent.tokens) <= 500
        and fitted_model.train_tokens == counts.total()
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df.select("doc_id", "n_tokens", "n_known", "base_score")
        ),
        expected,
    )
    assert all(
        -math.inf < score < 0 for (score,) in result_df.select("score").collect()
    )


def test_handles_empty_input(spark):
    docs = make_numbered_docs(spark, ["a b"])
    untrained_model = fit_language_model(docs.limit(0), batches=1)
    (row,) = with_language_scores(docs, untrained_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0.0,
    ) and -math.inf < row.score < 0
    assert with_language_scores(docs.limit(0), untrained_model).count() == 0


def test_job_matches_sql_and_beats_baseline_on_held_out_documents(spark, training_dir):
    result_df = score_language(spark, training_dir)
    conn = connect(training_dir)
    doc_ids = [
        doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids]
    conn.register("folds", pa.table({"doc_id": doc_ids, "held_out": held_out}))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("score")),
        conn.sql(UNIGRAM_SCORES).fetchall(),
    )
    assert (
        result_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


def test_training_peak_driver_memory_is_bounded(spark):
    docs = spark.range(20).selectExpr(
        "id AS doc_id", "concat('one two three ', id) AS text"
    )
    tracemalloc.start()
    try:
        model = fit_language_model(docs, batches=2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.maxent.weights.any() and peak_bytes < 4 * model.maxent.weights.nbytes


def test_rare_tokens_are_extracted_once_across_training_steps(spark):
    texts = [" ".join(f"common{n}" for n in range(800))] * 8 + [
        f"common1 rare{n} other{n % 9}" for n in range(24)
    ]
    docs = make_numbered_docs(spark, texts).select("doc_id", "text").coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fitted_model = fit_language_model(
        docs.mapInArrow(count_rows, docs.schema), hash_rows=4096, broadcast_tokens=801
    )
    # Six scans: one to count tokens, one to extract rare tokens, and one for each of the four training steps.
    assert len(fitted_model.maxent.tokens) == 801 and rows_read.value == 6 * len(texts)
    assert np.allclose(
        fitted_model.maxent.weights,
        fit_language_model(docs, hash_rows=4096).maxent.weights,
        atol=1e-5,
    )


def test_scoring_does_not_serialize_weights_into_task_closures(training, model):
    tracemalloc.start()
    try:
        scored_df = with_language_scores(training, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        scored_df.filter("score < 0").count() == 200
        and peak_bytes < model.maxent.weights.nbytes / 2
    )


def test_training_steps_write_no_tables(spark):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_write:
        fitted_model = fit_language_model(
            make_numbered_docs(spark, ["a b c", "b c a", "c a b"]),
            hash_rows=4096,
            batches=2,
        )
    # Only the token counts table is written.
    assert fitted_model.maxent.weights.any() and mock_write.call_count == 1


def test_duplicate_rows_with_repeated_unseen_tokens_match_single_row_score(
    spark, model, no_broadcast
):
    text = "open1 " + "unseen " * 50
    rows = with_language_scores(
        documents(spark, [(1, text)] * 20 + [(2, text)]), model
    ).collect()
    assert [(row.n_tokens, row.n_known) for row in rows] == [(52, 2)] * 21
    assert [row.score for row in rows] == pytest.approx([rows[0].score] * 21)
