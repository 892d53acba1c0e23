import os
import random
import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_rows
from tests.support import connect
from txnrisk.llm import bpe
from txnrisk.llm.jobs import load_default_vocabulary, tokenize_documents

FRAGMENTS = [*" \n\t\xa0\x1c'''stmd1!é語🙂<|", "re", "ll", "ve", "  ", "the", "aaaa"]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def assert_encodes_like(reference, vocabulary, texts):
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(library, vocabulary, texts):
    assert_encodes_like(library, vocabulary, texts)


def test_encode_matches_reference_for_long_pretokens_and_tied_merge_ranks(
    library, vocabulary
):
    rng = random.Random(1)
    runs = [
        char * length
        for char in "a. 0\n語"
        for length in (2, 3, 31, 32, 127, 128, 129, 1001)
    ]
    words = ["".join(rng.choices("etaon", k=length)) for length in (200, 201, 50_000)]
    assert_encodes_like(library, vocabulary, runs + words)


def test_encode_matches_reference_across_unicode_range(library, vocabulary):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_encodes_like(
        library,
        vocabulary,
        ["".join(f"{chr(code_point)}'s" for code_point in code_points)],
    )


def test_decode_matches_reference_for_arbitrary_ids(library, vocabulary):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(256), *range(50_200, 50_300)], k=i % 9) for i in range(900)
    ]
    assert vocabulary.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids, False) for ids in id_lists
    ]
    assert vocabulary.decode(pa.array([None, [64, None, -1, 65]])).to_pylist() == [
        "",
        "ab",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = documents(
        spark, [*edge_case_rows("It's 5 o'clock."), (1, "long text " * 400_000)]
    )
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert (
        decoded_df.filter(
            "decoded = coalesce(text, '') AND (size(ids) = 0) = (decoded = '')"
        ).count()
        == 10
    )
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_roundtrip_check_fails_only_for_invalid_utf8(spark, vocabulary):
    docs = spark.sql(
        "VALUES (1, 'fine'), (2, NULL), (3, string(x'61FF')) AS docs(doc_id, text)"
    )
    assert [
        row.lossless
        for row in sorted(bpe.encode_with_roundtrip_check(docs, vocabulary).collect())
    ] == [True, True, False]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc_id, text in (
        connect(sample_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(np.array(ids, "<u4")).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(tokenize_documents(spark, sample_dir).collect()) == expected
