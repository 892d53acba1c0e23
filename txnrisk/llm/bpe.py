"""Shuffle-free byte-level BPE encoding and decoding.

Token ids match those of the ``tokenizers`` library, which is used only to classify characters as letters,
numbers or whitespace. Merges use segment trees, so a pre-token of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from txnrisk.llm.documents import map_texts, use_small_batches
from txnrisk.llm.kernels.byte_pairs import LETTER, NUMBER, OTHER, SPACE, Vocabulary
from txnrisk.llm.kernels.merge_tree import MergeTable
from txnrisk.llm.kernels.ragged import chunk_by_size, to_structs
from txnrisk.llm.kernels.words import CHUNK_BYTES


def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a local tokenizer JSON file. Executors do not need access to the file.

    Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without further options"
        )
    token_to_id = config["model"]["vocab"]
    raw_merges = config["model"]["merges"]
    merge_pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    symbols = _byte_symbols()
    symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
    token_bytes = [b""] * (max((token_to_id | special_tokens).values()) + 1)
    for token, token_id in (token_to_id | special_tokens).items():
        token_bytes[token_id] = (
            bytes(map(symbol_to_byte.get, token))
            if symbol_to_byte.keys() >= set(token)
            else token.encode()
        )
    return Vocabulary(
        byte_ids=np.array([token_to_id[symbol] for symbol in symbols], np.int32),
        merges=MergeTable(
            {
                (token_to_id[left], token_to_id[right]): token_to_id[left + right]
                for left, right in merge_pairs
            }
        ),
        specials=special_tokens,
        spellings=pa.array(token_bytes, pa.binary()),
        kinds=_character_kinds(),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``ids``, the token ids of each row's full ``text``.

    Null and empty texts produce no tokens. Special tokens are never inserted, but any that appear literally
    in a text get their ids. Rows are encoded independently, so duplicates and other columns have no effect.
    """
    return docs.withColumn("ids", map_texts(docs, vocabulary.encode, "array<int>"))


def encode_with_roundtrip_check(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode``, but also add ``lossless``: whether the ids decode to the original bytes (true for valid UTF-8)."""

    def encode_and_verify(texts: list[bytes]) -> pa.Array:
        ids = vocabulary.encode(texts)
        return to_structs(
            ids=ids,
            lossless=pc.equal(
                vocabulary.decode(ids).cast(pa.binary()), pa.array(texts)
            ),
        )

    result = map_texts(docs, encode_and_verify, "ids array<int>, lossless boolean")
    return docs.withColumns({name: result[name] for name in ("ids", "lossless")})


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's ``ids``.

    Special tokens are kept in the output, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. A null list decodes to an empty string.
    """
    use_small_batches(df.sparkSession)
    return df.withColumn("decoded", map_token_ids(vocabulary.decode, "string"))


def map_token_ids(kernel: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``kernel`` to ``ids`` as an Arrow UDF. Directly after ``encode``, Spark runs both in one Python worker."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                yield kernel(batch[row_slice])

    return apply_in_chunks("ids")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(256)
    ]


@cache
def _character_kinds() -> np.ndarray:
    """Classify each code point using the Unicode tables of ``tokenizers``, whose version may differ from Python's."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane in np.arange(len(kinds), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for kind, negated_pattern in {
            LETTER: r"\P{L}+",
            NUMBER: r"\P{N}+",
            SPACE: r"\S+",
        }.items():
            members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                characters
            )
            kinds[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return kinds
