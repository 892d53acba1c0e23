import random

import numpy as np
import pytest

from tests.llm.corpora import documents, make_numbered_docs, edge_case_rows, prose
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows
from txnrisk.llm.jobs import group_near_duplicates
from txnrisk.llm.jobs_sql import NEAR_DUPLICATE_CLASSES
from txnrisk.llm.kernels.minhash import MinHashConfig
from txnrisk.llm.near_duplicates import drop_near_duplicates, similarity_join


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.randrange(3)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def brute_force_clusters(texts: list[list[str]]) -> list[tuple]:
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) for words in texts
    ]
    adjacency = [
        [j for j, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[j] for j in neighbors) for neighbors in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors) - 1)
        for doc_id, neighbors in enumerate(adjacency)
    ]


@pytest.mark.parametrize("block_texts", [512, 16])
def test_matches_brute_force_for_large_cluster_chain_and_shared_passage(
    spark, no_broadcast, block_texts
):
    rng = random.Random(5)
    cluster = [
        apply_random_edits(prose(1, 120), rng.randrange(4), rng) for _ in range(150)
    ]
    chain = [prose(2, 600)[start : start + 100] for start in range(0, 500, 8)]
    shared_passage_texts = [
        prose(3, 70) + prose(seed, rng.randrange(5, 40)) for seed in range(100, 180)
    ]
    pairs = [
        apply_random_edits(prose(seed // 2, 94), seed % 2 * (seed % 3 + 1), rng)
        for seed in range(400, 520)
    ]
    texts = rng.sample(cluster + chain + shared_passage_texts + pairs, 413)
    result_df = similarity_join(
        make_numbered_docs(spark, map(" ".join, texts)), block_texts=block_texts
    )
    assert sorted(result_df.collect()) == brute_force_clusters(texts)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = MinHashConfig()
    texts = [
        " ".join(prose(seed, 104)[:length]).encode()
        for seed in range(1000)
        for length in (104, 84, 44)
    ]
    signatures = config.signatures(*config.shingles(texts))
    full_text_indices = np.arange(0, 3000, 3)
    jaccard_estimates = (
        signatures[full_text_indices] == signatures[full_text_indices + 1]
    ).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(
        0.8, abs=0.005
    ) and jaccard_estimates.std() == pytest.approx(0.0316, abs=0.003)
    assert (
        len(config.plausible(signatures, full_text_indices, full_text_indices + 1)[0])
        == 1000
    )
    assert (
        len(config.plausible(signatures, full_text_indices, full_text_indices + 2)[0])
        == 0
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = prose(1, 200_000)
    rows = [
        *edge_case_rows("Two words"),
        (3, "two, WORDS!"),
        (4, "words two"),
        (5, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[9:])),
    ]
    docs = documents(spark, rows)
    empty_text_cluster = [(doc_id, -2, 2) for doc_id in (-1, -2, None)]
    two_word_cluster = [(doc_id, -5, 3) for doc_id in (None, -5, -5, 3)]
    singletons = [(doc_id, doc_id, 0) for doc_id in (-3, -4, -5, 4)]
    assert_same_rows(
        collect_sorted_rows(similarity_join(docs)),
        [*empty_text_cluster, *two_word_cluster, *singletons, (5, 5, 1), (6, 5, 1)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [-5, -5, -4, -3, -2, 4, 5]
    assert similarity_join(docs.limit(0)).count() == 0


def test_job_matches_sql(spark, training_dir):
    assert_matches_sql(
        group_near_duplicates(spark, training_dir), NEAR_DUPLICATE_CLASSES, training_dir
    )
