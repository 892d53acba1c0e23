"""Find regex match spans in a text and replace them, using only column expressions."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Span offsets in code points and in UTF-8 bytes. Offsets are zero-based and end-exclusive.
SPAN_FIELDS = ("start", "end", "byte_start", "byte_end")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would re-evaluate it for every reference in a lambda."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def find_matches(text: Column, pattern: str | Column, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array of structs.

    Each has the matched ``value``, its span offsets, and up to ``context`` characters ``before`` and ``after``
    it. Context is truncated at the adjacent match. The pattern must not match the empty string.
    """

    def end_offsets(
        values: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        return running(
            F.transform(
                values, lambda value, index: length_fn(gaps[index]) + length_fn(value)
            ),
            add,
        )

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(match_end: Column, index: Column) -> Column:
            value = values[index]
            end = match_end["end"]
            byte_end = match_end["byte_end"]
            offsets = (
                end - F.length(value),
                end,
                byte_end - F.octet_length(value),
                byte_end,
            )
            return F.struct(
                value.alias("value"),
                *[offset.alias(name) for name, offset in zip(SPAN_FIELDS, offsets)],
                F.right(gaps[index], F.lit(context)).alias("before"),
                F.left(gaps[index + 1], F.lit(context)).alias("after"),
            )

        match_ends = F.zip_with(
            end_offsets(values, gaps, F.length),
            end_offsets(values, gaps, F.octet_length),
            lambda end, byte_end: F.struct(
                end.alias("end"), byte_end.alias("byte_end")
            ),
        )
        return F.transform(match_ends, build_match)

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def rewrite(encoded: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return F.substring(encoded, start + 1, end - start).cast("string")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["byte_start"] >= prev_end,
                F.concat(decode_slice(prev_end, span["byte_start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            decode_slice(F.array_max(max_ends), F.length(encoded)),
        )

    # Slice by byte offset: character offsets would require a scan from the start of the text for every span.
    max_ends = running(spans["byte_end"], F.greatest)
    rewritten = let(
        text.cast("binary"),
        lambda encoded: let(max_ends, lambda ends: rewrite(encoded, ends)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of ``values``. Doubling the stride avoids copying the array per element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, index: F.coalesce(combine(F.get(acc, index - stride), x), x)
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return let(values, scan)
