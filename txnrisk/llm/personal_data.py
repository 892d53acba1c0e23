"""Detect personal data by bootstrapping (Brin, 1998; Agichtein and Gravano, 2000), using only DataFrame functions.

Identifiers with a known format are the seeds. Every candidate identifier string is an instance, and the
words around its mentions are context patterns. A pattern's confidence grows with the fraction of its
distinct instances that are labelled, and a high-confidence pattern labels its remaining instances. These in
turn add evidence for the patterns of their other mentions, and so on. Duplicate documents add no evidence.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.arrays import with_columns_evaluated_once
from txnrisk.llm.bloom import bloom_might_contain
from txnrisk.llm.documents import ROW_KEY, join_results, row_key, unique_column_name
from txnrisk.llm.identifiers import FORMATS, SECRET, find_format_spans, identifier_kind
from txnrisk.llm.matching import SPAN_FIELDS, let, find_matches, replace_spans
from txnrisk.workspace import materialize_with_cleanup, materialize

# Keywords that precede a credential. They act as patterns that are trusted from the start.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "apikey",
    "api_key",
    "access_token",
)

# An identifier contains one of these characters, unless it follows a secret keyword or is a user-supplied seed.
_IDENTIFIER_HINT_PATTERN = "[0-9@]"
# Matches a phone number, card number or IP address even if more digits follow; any grouped digits; or a
# single token with a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9._%+@-])(?:"
    r"(?:\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?|[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
    r"(?= [0-9])"
    r"|(?=[+(0-9][ ().0-9-]{5})\+?\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++)*+(?![A-Za-z_%+@]|[.-][A-Za-z])"
    r"|(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9][A-Za-z0-9._%+@-]{4,}[A-Za-z0-9])"
)
# Matches the value after a secret keyword: up to the closing quote on the same line, or else up to whitespace.
_SECRET_VALUE_PATTERN = (
    r"""(?:"(?:[^"\\\n]|\\.)++(?=")|'(?:[^'\\\n]|\\.)++(?=')|["']?+[^\s"']\S*+)"""
)
_WORD_CHARACTER = r"[\p{L}\p{N}]"
_MIN_CHARACTERS = 6
_CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control label propagation during bootstrapping.

    A pattern's confidence in a kind is the sum of its instances' scores for that kind, divided by its total
    instance count plus the smoothing term ``doubt``. At or above ``min_confidence``, its unlabelled instances
    get that kind, with the confidence as their score. Seeds score 1, so scores decay over the ``iterations``.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    secret_cues: Sequence[str] = SECRET_KEYWORDS


def with_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace ``output_col`` with the personal data spans found in each row's full ``text``.

    A span has offsets (``matching.SPAN_FIELDS``), a ``kind``, and ``learned``, which is false for direct matches
    of ``identifiers.FORMATS``. Spans are sorted by start, then by kind in ``FORMATS`` order, and may overlap.
    ``seeds`` may supply known identifiers as ``value`` and ``kind``, which match wherever they are not part of
    a longer word. After a secret keyword and ``:`` or ``=``, the whole quoted or space-delimited value is a secret.

    Null and empty texts have no spans. Every row gets the spans of its own text, even if ``doc_id`` is null
    or duplicated. An instance with equal evidence for two kinds gets the one that sorts last alphabetically.
    """
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_spans(docs, config, seeds)
    ).withColumnRenamed("spans", output_col)
    might_have_spans = bloom_might_contain(spans)
    annotated = join_results(docs.filter(might_have_spans), spans).unionByName(
        docs.filter(~might_have_spans).drop(output_col), allowMissingColumns=True
    )
    return annotated.withColumn(output_col, F.coalesce(output_col, F.array()))


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each span found by ``with_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Everything else, including nulls, is preserved.
    """
    spans_col = unique_column_name(docs, "spans")

    def placeholder(span: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    annotated = with_personal_data(docs, config, seeds, spans_col)
    return annotated.withColumn(
        "text", replace_spans(F.make_valid_utf8("text"), F.col(spans_col), placeholder)
    ).drop(spans_col)


def _find_spans(
    docs: DataFrame, config: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """Return the row key and sorted ``spans`` of each document with at least one span."""
    extracted = materialize(_extract_mentions(docs, config.secret_cues, seeds))
    mentions = extracted.filter(F.isnotnull("value"))
    corpus_seeds = mentions.select("value", "kind")
    labelled = _bootstrap(
        mentions,
        (
            corpus_seeds
            if seeds is None
            else corpus_seeds.union(seeds.select("value", "kind"))
        ),
        config,
    )

    format_spans = extracted.filter(F.isnull("value")).withColumn(
        "learned", F.lit(False)
    )
    learned_spans = (
        mentions.filter(~F.col("covered"))
        .drop("kind")
        .join(labelled, "value")
        .withColumn("learned", F.lit(True))
    )
    rank = F.array_position(
        F.array_append(F.lit(list(FORMATS)), F.col("kind")), F.col("kind")
    )
    entry = F.struct(
        "start",
        rank.alias("rank"),
        F.struct(*SPAN_FIELDS, "kind", "learned").alias("span"),
    ).alias("entry")
    entries = format_spans.select(ROW_KEY, entry).union(
        learned_spans.select(ROW_KEY, entry)
    )
    return entries.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set("entry"))["span"].alias("spans")
    )


def _extract_mentions(
    docs: DataFrame, secret_keywords: Sequence[str], seeds: DataFrame | None
) -> DataFrame:
    """Return one row per known-format span, and one with ``value`` and ``patterns`` per candidate identifier mention.

    A mention is ``covered`` if it lies within a known-format span. It is a seed, and has a ``kind``, if it is
    covered, matches a known format once separated from adjacent digits, or follows a secret keyword.
    """
    key_and_text = row_key().alias(ROW_KEY), F.make_valid_utf8("text").alias("text")
    text = F.col("text")
    null_string = F.lit(None).cast("string")
    keyword_alternation = "|".join(map(re.escape, secret_keywords)) or "(?!)"
    keyword_pattern = (
        rf"""(?<![\p{{L}}_])(?iu:{keyword_alternation})["']?[ \t]*+[:=]++[ \t]*+"""
    )
    has_keyword = (text.contains(":") | text.contains("=")) & text.rlike(
        keyword_pattern
    )

    def build_entry(match: Column, **fields: Column) -> Column:
        field_cols = [
            fields.get(name, null_string).alias(name)
            for name in ("kind", "value", "before", "after")
        ]
        return F.struct(*[match[name].alias(name) for name in SPAN_FIELDS], *field_cols)

    def build_mention(match: Column, kind: Column) -> Column:
        return build_entry(
            match,
            kind=kind,
            value=match["value"],
            before=match["before"],
            after=match["after"],
        )

    keyword_values = F.when(
        has_keyword, _find_keyword_values(text, keyword_pattern)
    ).otherwise(F.array())
    entries = F.concat(
        F.transform(
            find_format_spans(text), lambda span: build_entry(span, kind=span["kind"])
        ),
        F.transform(
            find_matches(text, _CANDIDATE_PATTERN, _CONTEXT_CHARACTERS),
            lambda match: build_mention(match, null_string),
        ),
        F.transform(keyword_values, lambda match: build_mention(match, F.lit(SECRET))),
    )
    texts = docs.filter(text.rlike(_IDENTIFIER_HINT_PATTERN) | has_keyword).select(
        *key_and_text
    )
    matches = with_columns_evaluated_once(
        texts, {ROW_KEY: F.col(ROW_KEY), "entries": entries}
    ).select(ROW_KEY, F.inline("entries"))
    matches = matches.filter(
        F.isnotnull("kind") | (F.length("value") >= _MIN_CHARACTERS)
    )
    if seeds is not None:
        seed_matches = _find_seed_matches(docs.select(*key_and_text), seeds)
        matches = matches.union(
            seed_matches.select(
                ROW_KEY, F.inline(F.array(build_mention(F.col("match"), null_string)))
            )
        )
    matches = matches.distinct()

    # Find the known-format span with the greatest end offset among those starting at or before the mention.
    format_span = F.when(F.isnull("value"), F.struct("end", "kind"))
    matches = matches.withColumn(
        "furthest",
        F.max(format_span).over(Window.partitionBy(ROW_KEY).orderBy("start")),
    )
    is_covered = F.coalesce(F.col("furthest.end") >= F.col("end"), F.lit(False))
    follows_keyword = F.col("before").rlike(keyword_pattern + r"""["']?\z""")
    inferred_kinds = [
        F.when(is_covered, F.col("furthest.kind")),
        identifier_kind(F.col("value")),
        F.when(follows_keyword, SECRET),
    ]
    return matches.select(
        ROW_KEY,
        *SPAN_FIELDS,
        "value",
        F.coalesce(
            F.when(F.isnotnull("value"), F.coalesce(*inferred_kinds)), "kind"
        ).alias("kind"),
        is_covered.alias("covered"),
        _context_patterns().alias("patterns"),
    )


def _find_keyword_values(text: Column, keyword_pattern: str) -> Column:
    """Return the value after each match of ``keyword_pattern``, with the same fields as ``find_matches``."""

    def strip_keyword(match: Column) -> Column:
        def build_value_match(prefix: Column) -> Column:
            return F.struct(
                F.substr(match["value"], F.length(prefix) + 1).alias("value"),
                (match["start"] + F.length(prefix)).alias("start"),
                (match["byte_start"] + F.octet_length(prefix)).alias("byte_start"),
                F.right(
                    F.concat(match["before"], prefix), F.lit(_CONTEXT_CHARACTERS)
                ).alias("before"),
                *[match[name].alias(name) for name in ("end", "byte_end", "after")],
            )

        return let(
            F.regexp_extract(match["value"], keyword_pattern + "[\"']?", 0),
            build_value_match,
        )

    return F.transform(
        find_matches(
            text, keyword_pattern + _SECRET_VALUE_PATTERN, _CONTEXT_CHARACTERS
        ),
        strip_keyword,
    )


def _find_seed_matches(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the row key and ``match`` of each seed mention, searching only texts with the seed's longest word."""

    def tokenize(col_name: str) -> Column:
        # Append an empty token so that a seed without letters or digits joins to every text.
        return F.array_append(
            F.array_distinct(
                F.regexp_extract_all(col_name, F.lit(f"{_WORD_CHARACTER}++"), 0)
            ),
            "",
        )

    longest = F.array_max(
        F.transform(
            tokenize("value"), lambda word: F.struct(F.length(word), word.alias("word"))
        )
    )
    seed_words = (
        seeds.filter(F.length("value") > 0)
        .select("value", longest["word"].alias("word"))
        .distinct()
    )
    candidates = (
        texts.select(ROW_KEY, F.explode(tokenize("text")).alias("word"))
        .join(seed_words, "word")
        .drop("word")
        .distinct()
    )
    escaped_value = F.regexp_replace("value", r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{_WORD_CHARACTER})"), escaped_value, F.lit(f"(?!{_WORD_CHARACTER})")
    )
    matching_texts = texts.join(candidates, ROW_KEY).filter(F.contains("text", "value"))
    return matching_texts.select(
        ROW_KEY,
        F.explode(find_matches(F.col("text"), pattern, _CONTEXT_CHARACTERS)).alias(
            "match"
        ),
    )


def _context_patterns() -> Column:
    """Build context patterns from a mention's coarse shape and its adjacent words, including punctuation.

    The contexts are the previous word, the previous two words, and one word on each side.
    """
    value = F.col("value")
    shape = (
        F.when(value.contains("@"), "<address>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )

    def extract_context(col_name: str, pattern: str) -> Column:
        return F.regexp_substr(
            F.regexp_replace(F.lower(col_name), r"\s+", " "), F.lit(pattern)
        )

    prev_word, prev_bigram = (
        extract_context("before", rf"(?:\p{{L}}+\P{{L}}{{1,4}}){{{num_words}}}\z")
        for num_words in (1, 2)
    )
    next_word = extract_context("after", r"\A\P{L}{1,4}\p{L}+")
    return F.array_compact(
        F.array(
            F.concat(prev_word, shape),
            F.concat(prev_bigram, shape),
            F.concat(prev_word, shape, next_word),
        )
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``value``, ``kind`` and ``score`` for the seeds and every instance discovered by bootstrapping."""
    edges = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    smoothed_counts = edges.groupBy("pattern").agg(
        (F.count("*") + config.doubt).alias("size")
    )
    labelled = materialize(
        seeds.dropna()
        .groupBy("value")
        .agg(F.lit(1.0).alias("score"), F.max("kind").alias("kind"))
    )
    best_label = F.max(F.struct("score", "kind")).alias("best")
    for _ in range(config.iterations):
        evidence = (
            edges.join(labelled, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("evidence"))
        )
        scored_patterns = evidence.join(smoothed_counts, "pattern").withColumn(
            "score", F.round(F.col("evidence") / F.col("size"), 9)
        )
        trusted_patterns = materialize(
            scored_patterns.filter(F.col("score") >= config.min_confidence)
        )
        candidates = (
            edges.join(trusted_patterns, "pattern")
            .groupBy("value")
            .agg(best_label)
            .select("value", "best.*")
        )
        discovered = materialize(candidates.join(labelled, "value", "left_anti"))
        if discovered.isEmpty():
            break
        labelled = labelled.union(discovered)
    return labelled
