"""Byte-level BPE for a chunk of texts: pre-tokenize, then apply merges once per distinct pre-token."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.kernels.merge_tree import MergeTable
from txnrisk.llm.kernels.ragged import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    to_lists,
)
from txnrisk.ml.batches import register_pickle_by_value

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: byte ids, merge rules, special token ids, token bytes and code point classes."""

    byte_ids: np.ndarray
    merges: MergeTable
    specials: Mapping[str, int]
    spellings: pa.Array
    kinds: np.ndarray

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Encode each text as a list of token ids."""
        pretokens, text_offsets = self._pieces(
            [text.decode(errors="replace") for text in texts]
        )
        # Prepend the special tokens so that they take the first dictionary entries.
        num_special = len(self.specials)
        dict_encoded = pa.concat_arrays(
            [pa.array(list(self.specials), pretokens.type), pretokens]
        ).dictionary_encode()
        regular_pretokens = dict_encoded.dictionary[num_special:]
        _, offsets_buffer, data = regular_pretokens.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            num_special : num_special + len(regular_pretokens) + 1
        ]
        tokens = self.byte_ids[
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        ]
        merged_ids = to_lists(*self.merges.apply(tokens, offsets - offsets[0]))
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], merged_ids.type
        )
        ids, pretoken_offsets = from_lists(
            pa.concat_arrays([special_ids, merged_ids]).take(
                dict_encoded.indices[num_special:]
            )
        )
        return to_lists(ids, pretoken_offsets[text_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = from_lists(id_lists)
        is_known = (ids >= 0) & (ids < len(self.spellings))
        if not is_known.all():
            ids = ids[is_known].astype(np.int64)
            offsets = sizes_to_offsets(is_known)[offsets]
        joined = pc.binary_join(to_lists(self.spellings.take(ids), offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning the bytes of each pre-token and the offsets that group them by text."""
        joined = "".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        matches_by_text = (
            special_pattern.finditer(joined, *span)
            for span in zip(text_offsets[:-1], text_offsets[1:])
        )
        starts, ends = (
            np.array(
                [match.span() for matches in matches_by_text for match in matches],
                np.int64,
            )
            .reshape(-1, 2)
            .T
        )
        is_split = self._cuts(joined, np.concatenate([text_offsets, starts, ends]))
        is_split[concat_ranges(starts + 1, ends - starts - 1)] = False

        splits = np.flatnonzero(is_split)
        data = joined.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            splits
        ]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, *map(pa.py_buffer, (byte_offsets, data))],
        )
        return pretokens, np.searchsorted(splits, text_offsets)

    def _cuts(self, text: str, boundaries: np.ndarray) -> np.ndarray:
        r"""Return whether to split before each character. Between ``boundaries``, pre-tokens are the matches of

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.kinds.take(code_points)
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[boundaries] = True
        # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
        is_last_space = (
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_boundary[1:-1]
        )
        is_split = is_boundary.copy()
        is_split[1:-1] |= (kinds[:-1] != kinds[1:]) & ~(
            is_last_space & (code_points[:-1] == ord(" "))
        )
        is_split[:-2] |= is_last_space
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if is_split[start] and not is_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True
        return is_split


register_pickle_by_value(__name__)
