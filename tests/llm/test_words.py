import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from txnrisk.llm.kernels.words import TokenizedTexts, iter_text_chunks


@given(st.lists(st.text("abAB \0,é", max_size=60), max_size=6))
def test_words_and_hashes_map_one_to_one(texts):
    encoded = [text.encode() for text in texts]
    tokenized = TokenizedTexts(encoded, b" ,")
    expected = [re.findall(rb"[^ ,]+", text.lower()) for text in encoded]
    assert np.diff(tokenized.bounds).tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), tokenized.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    parts = [b"a" * 8, b"b" * 8, b"c" * 8]
    variants = [b"".join(parts), parts[0] + parts[2] + parts[1]]
    variants += [
        b"x" * position + b"y" + b"x" * (99 - position) for position in range(100)
    ]
    assert len(set(TokenizedTexts(variants, b" ").hashes())) == len(variants)


def test_normalization_ignores_case_and_punctuation_and_tolerates_invalid_utf8():
    plain = TokenizedTexts.normalized([b"\xc3\xa9t\xc3\xa9 l eau"])
    punctuated = TokenizedTexts.normalized(["«ÉTÉ»\xa0—L’eau。".encode()])
    assert plain.hashes().tolist() == punctuated.hashes().tolist()
    assert len(TokenizedTexts.normalized([b"a \xff b"]).hashes()) == 3


def test_chunking_does_not_split_texts():
    texts = [b"a" * 5000, None, b"", b"b" * 10, b"c" * 3000]
    chunks = [chunk for _, chunk in iter_text_chunks(pa.array(texts), 1000)]
    assert len(chunks) > 1 and sum(chunks, []) == [text or b"" for text in texts]
