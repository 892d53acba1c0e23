import random

import pytest

from tests.llm.corpora import documents, make_numbered_docs, edge_case_rows, prose
from tests.support import assert_matches_sql
from txnrisk.llm.jobs import scan_licenses
from txnrisk.llm.jobs_sql import LICENSE_PHRASE_POSITIONS
from txnrisk.llm.license_templates import NOTICES, LicenseTemplate
from txnrisk.llm.licenses import with_license_spans


def collect_license_spans(spark, texts, *templates):
    spans_df = with_license_spans(make_numbered_docs(spark, texts), *templates)
    return [row.spans for row in spans_df.orderBy("doc_id").select("spans").collect()]


def test_exact_template_spans_match_brute_force(spark):
    rng = random.Random(3)
    phrases = [["a", "a", "a"], ["a", "b", "a", "b"], ["c", "b", "a", "a", "c"]]
    texts = [rng.choices("abc", k=rng.randrange(80)) for _ in range(60)]
    actual = collect_license_spans(
        spark,
        map(", ".join, texts),
        [LicenseTemplate("any", " ".join(phrase)) for phrase in phrases],
    )
    for words, spans in zip(texts, actual):
        candidates = [
            (start, start + len(phrase), i)
            for start in range(len(words))
            for i, phrase in enumerate(phrases)
        ]
        assert [span[:3] for span in spans] == [
            (start, end, i)
            for start, end, i in candidates
            if words[start:end] == phrases[i]
        ]


def test_edited_notice_yields_single_span_across_alignment_diagonals(spark):
    words = prose(1, 40)
    edited = [
        *words[:10],
        "two",
        "more",
        *words[10:20],
        "changed",
        *words[21:30],
        *words[31:],
    ]
    shuffled = words[30:] + words[20:30] + words[10:20] + words[:10]
    texts = [prose(2, 7) + edited + prose(3, 9), words[:20], shuffled, words + words]
    actual = collect_license_spans(
        spark, map(" ".join, texts), [LicenseTemplate("own", " ".join(words), 0.8)]
    )
    assert [[span[:2] for span in spans] for spans in actual] == [
        [(7, 48)],
        [],
        [],
        [(0, 40), (40, 80)],
    ]
    assert 0.8 < actual[0][0].score < 1.0 == actual[3][0].score


def test_labels_each_standard_notice_correctly(spark):
    texts = [
        " * " + notice.text.upper().replace(" THE ", "\n * THE ") for notice in NOTICES
    ]
    assert [
        [span.label for span in spans]
        for spans in collect_license_spans(spark, texts, NOTICES)
    ] == [[n.label] for n in NOTICES]


def test_handles_edge_case_rows(spark, no_broadcast):
    docs = documents(
        spark,
        [
            *edge_case_rows("All rights reserved."),
            (1, "word " * 300_000 + "all RIGHTS\nreserved"),
        ],
    )
    rows = with_license_spans(docs).select("n_words", "spans.start").collect()
    assert sorted(rows) == [
        *[(0, [])] * 5,
        (1, []),
        *[(3, [0])] * 3,
        (300_003, [300_000]),
    ]
    assert with_license_spans(docs.limit(0)).count() == 0


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        with_license_spans(
            make_numbered_docs(spark, ["x"]), [LicenseTemplate("mit", "MIT License")]
        )


def test_job_matches_sql(spark, training_dir):
    result_df = scan_licenses(spark, training_dir)
    assert_matches_sql(
        result_df.drop("labels", "score"), LICENSE_PHRASE_POSITIONS, training_dir
    )
    label_pairs = result_df.select("base_labels", "labels").distinct().collect()
    assert ("", "gpl-3") in label_pairs and all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for base_labels, labels in label_pairs
    )
