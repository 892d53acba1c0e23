"""Vectorized tokenization and word hashing for UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.kernels.ragged import sizes_to_offsets, chunk_by_size, concat_ranges
from txnrisk.ml.batches import register_pickle_by_value

CHUNK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which also bounds the number of texts per chunk.
_BYTES_PER_TEXT = 64
# 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_ASCII_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
# UTF-8 byte sequences for Latin-1 symbols, general punctuation and CJK punctuation.
_OTHER_PUNCTUATION = re.compile(rb"\xc2.|\xe2[\x80\x81].|\xe3\x80.")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes`` bytes. Texts are never split; nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in chunk_by_size(sizes + _BYTES_PER_TEXT, chunk_bytes):
        yield rows, [text or b"" for text in texts[rows].to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """Texts split into words on ``separators``, with A-Z lowercased. ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: Sequence[bytes], separators: bytes) -> None:
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self._sizes = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def normalized(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize texts for prose comparison, stripping punctuation and applying Unicode lowercasing."""
        lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
        return cls(
            [_OTHER_PUNCTUATION.sub(b" ", text) for text in lowercased],
            _ASCII_PUNCTUATION,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = self._short_hashes(self._starts, self._sizes)
        long_word_idx = np.flatnonzero(self._sizes > 8)
        extra_blocks = (self._sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        block_hashes = mix(
            self._short_hashes(
                self._starts[word_idx] + offsets, self._sizes[word_idx] - offsets
            )
        )
        hashes[long_word_idx] += np.add.reduceat(
            block_hashes, sizes_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of up to ``size`` bytes (at most 8)."""
        return ~self._short_hashes(self._starts, np.minimum(self._sizes, size))

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of up to ``size`` bytes (at most 8)."""
        sizes = np.minimum(self._sizes, size)
        return self._short_hashes(self._starts + self._sizes - sizes, sizes)

    def _short_hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash the length and first 8 bytes of each byte range."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return mix(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``window_size`` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


register_pickle_by_value(__name__)
