import math
import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.corpora import documents, make_numbered_docs, edge_case_rows, prose
from tests.support import connect
from txnrisk.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    with_benchmark_leaks,
)
from txnrisk.llm.jobs import find_benchmark_leaks
from txnrisk.llm.kernels.simhash import (
    PrefixBitCounts,
    HammingIndex,
    BenchmarkItem,
    BenchmarkMatcher,
)
from txnrisk.llm.kernels.words import TokenizedTexts


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def collect_leaks(spark, texts, items, config=OverlapConfig()):
    docs = make_numbered_docs(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    return [
        row.leaks
        for row in with_benchmark_leaks(docs, benchmark_df, config)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("size", [1, 14, 255])
def test_sliding_window_fingerprints_match_bitwise_majority(size):
    word_hashes = np.random.default_rng(1).integers(0, 2**64, 1500, np.uint64)
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        np.packbits(2 * bits[i : i + size].sum(axis=0) > size)
        for i in range(len(word_hashes) - size + 1)
    ]
    assert (
        PrefixBitCounts(word_hashes).fingerprints(size).tobytes()
        == np.concatenate(expected).tobytes()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    probes = np.tile(fingerprints, 20) ^ np.packbits(
        rng.random((6000, 64)) < (radius + 0.5) / 64
    ).view(np.uint64)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).within_radius(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


def test_detects_copies_of_varying_length_across_benchmark_shards(spark):
    items = [prose(length, length) for length in [*range(5, 70), 300, 700]]
    texts = [
        prose(-1, 11) + [word.upper() + "," for word in item] + prose(-2, 3)
        for item in items
    ]
    actual = collect_leaks(spark, texts, items, OverlapConfig(part_words=1200))
    assert actual == [
        [(item_id, 11, 11 + len(item), 1.0)] for item_id, item in enumerate(items)
    ]


def test_reports_exact_similarity_for_edited_and_truncated_copies(spark):
    items = [prose(seed, 64) for seed in range(50)]
    edited_leaks = collect_leaks(
        spark, [[*item[:30], "other", *item[31:]] for item in items], items
    )
    assert (
        sum(
            leaks == [(item_id, 0, 64, 55 / 65)]
            for item_id, leaks in enumerate(edited_leaks)
        )
        >= 48
    )
    assert collect_leaks(
        spark, [items[0][:52], items[0][:51], items[0][::-1]], items
    ) == [[(0, 0, 52, 0.8)], [], []]


def test_detects_truncated_or_extended_copies_within_surrounding_text(spark):
    item = prose(1, 104)
    prefix = prose(2, 40)
    suffix = prose(3, 40)
    copies = [item[:84], item[20:], item[:83], [*item[:90], *prose(4, 14), *item[90:]]]
    actual = collect_leaks(spark, [prefix + copy + suffix for copy in copies], [item])
    assert actual == [
        [(0, 40, 124, 0.8)],
        [(0, 40, 124, 0.8)],
        [],
        [(0, 40, 130, 0.86)],
    ]


@pytest.mark.parametrize("length, inserted", [(50, 2), (59, 4), (104, 14), (104, 16)])
def test_detects_all_copies_with_midpoint_insertion(length, inserted):
    items = [prose(seed, length) for seed in range(200)]
    mid = length // 2
    copies = [
        [*item[:mid], *(f"x{n}y{i}" for i in range(inserted)), *item[mid:]]
        for n, item in enumerate(items)
    ]
    texts = [" ".join(prose(-1, 30) + copy + prose(-2, 30)).encode() for copy in copies]
    benchmark_items = [
        BenchmarkItem(
            n, TokenizedTexts.normalized([" ".join(item).encode()]).hashes(), {}
        )
        for n, item in enumerate(items)
    ]
    expected = [
        [(n, 30, 30 + length + inserted, (length - 8) / (length + inserted))]
        for n in range(200)
    ]
    assert (
        BenchmarkMatcher(benchmark_items, 5, 0.8, OverlapConfig().radius).find(texts)
        == expected
    )


def test_recall_on_edited_copies_against_brute_force():
    def shingles(words):
        return list(zip(*(words[offset:] for offset in range(5))))

    def jaccard(passage_shingles, item_shingles):
        return len(item_shingles.intersection(passage_shingles)) / len(
            item_shingles.union(passage_shingles)
        )

    def make_edited_copy(item, rng):
        pos = rng.randrange(len(item))
        copy = (
            item[:pos]
            + prose(rng.random(), rng.randrange(6))
            + item[pos + rng.randrange(4) :]
        )
        return (
            prose(rng.random(), 30) + copy[rng.randrange(8) :] + prose(rng.random(), 30)
        )

    items = [prose(seed, 40 + seed // 2) for seed in range(160)]
    texts = [
        make_edited_copy(item, random.Random(seed)) for seed, item in enumerate(items)
    ]
    benchmark_items = [
        BenchmarkItem(
            seed, TokenizedTexts.normalized([" ".join(item).encode()]).hashes(), {}
        )
        for seed, item in enumerate(items)
    ]
    actual = BenchmarkMatcher(benchmark_items, 5, 0.8, OverlapConfig().radius).find(
        [" ".join(text).encode() for text in texts]
    )
    detected = []
    for item, text, leaks in zip(items, texts, actual):
        item_shingles, text_shingles = set(shingles(item)), shingles(text)
        candidate_spans = combinations_with_replacement(
            [
                pos
                for pos, shingle in enumerate(text_shingles)
                if shingle in item_shingles
            ],
            2,
        )
        max_similarity = max(
            jaccard(text_shingles[first : last + 1], item_shingles)
            for first, last in candidate_spans
        )
        for _, start, end, similarity in leaks:
            assert similarity == jaccard(shingles(text[start:end]), item_shingles)
        if max_similarity >= 0.8:
            detected.append([leak[-1] for leak in leaks] == [max_similarity])
    assert len(detected) > 80 and np.mean(detected) >= 0.95


def test_downweights_instructions_shared_by_many_items(spark):
    instructions = prose(100, 44)
    items = [instructions + prose(seed, 6) for seed in range(20)]
    instruction_leaks, truncated_item_leaks = collect_leaks(
        spark, [instructions, items[3][:-1]], items
    )
    shared_weight = 40 / (1 + math.log(20))
    assert instruction_leaks == [] and truncated_item_leaks == [
        (3, 0, 49, pytest.approx((shared_weight + 5) / (shared_weight + 6)))
    ]


def test_items_shorter_than_a_shingle_require_full_text_match(spark):
    items = [prose(1, length) for length in range(5)]
    texts = [*items, [word.upper() + "!" for word in items[2]], prose(1, 30)]
    assert collect_leaks(spark, texts, items) == [
        [],
        *([(length, 0, length, 1.0)] for length in (1, 2, 3, 4, 2)),
        [],
    ]


def test_handles_edge_case_rows(spark, no_broadcast):
    item = " ".join(prose(1, 20))
    benchmark_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "x"),
            (None, "pad pad pad pad pad"),
        ],
    )
    docs = documents(
        spark, [*edge_case_rows(f"{item} {item}"), (1, "pad " * 300_000 + item)]
    )
    actual = sorted(
        map(
            str,
            with_benchmark_leaks(docs, benchmark_df)
            .select("leaks.item_id", "leaks.start")
            .collect(),
        )
    )
    single_leak_rows = ["Row(item_id=[1], start=[0])"] * 3 + [
        "Row(item_id=[4], start=[0])"
    ]
    assert (
        actual
        == single_leak_rows
        + ["Row(item_id=[None, 1], start=[0, 300000])"]
        + ["Row(item_id=[], start=[])"] * 5
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.schema == docs.schema and clean_df.count() == 5
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 10
    assert drop_contaminated(docs.limit(0), benchmark_df).count() == 0


def test_job_flags_documents_containing_benchmark_items(spark, training_dir):
    def load_normalized_texts(table):
        rows = connect(training_dir).sql(f"FROM {table}").fetchall()
        return {
            row[0]: " ".join(["", *re.findall(r"\w+", row[1].lower()), ""])
            for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected = {
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    assert expected == {
        row.doc_id
        for row in find_benchmark_leaks(spark, training_dir)
        .filter("contaminated")
        .collect()
    }
    assert expected
