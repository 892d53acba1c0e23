"""Detect license text using n-gram matching and diagonal voting.

Every word n-gram is hashed and joined to its positions in the templates. Each match votes for a
diagonal: its position in the text minus its position in the template. An exact copy of a template puts all its
votes on one diagonal, and each inserted or deleted word shifts the rest to an adjacent one. Nearby diagonals are
merged into bands, and a span with enough votes is verified against the template by edit distance.

Each match carries its surrounding words, from which the span is reconstructed, so full texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.arrays import with_columns_evaluated_once
from txnrisk.llm.documents import ROW_KEY, ascii_lower, join_results, row_key
from txnrisk.llm.license_templates import NOTICES, STATEMENTS, LicenseTemplate
from txnrisk.schemas import DOUBLE, INT, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import materialize

# Digits, ASCII letters and all non-ASCII characters. Java matches enumerated characters far faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Maximum length, in words, of a single edit within a span.
_REACH = 8
# Limit the total template size because the templates are broadcast.
_MAX_TEMPLATE_CHARACTERS = 5_000_000


def with_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*STATEMENTS, *NOTICES),
    ngram_size: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``spans``, an array of all template matches in the full ``text``.

    Each span has ``start`` and ``end`` word offsets (zero-based, end exclusive), the ``template`` index,
    that template's ``label``, and a ``score``: 1 minus the normalized character edit distance.
    Spans are sorted by these fields and may overlap. Punctuation and ASCII case are ignored.

    A null or empty text has no words and no spans. Every row gets the spans of its own text, even if
    ``doc_id`` is null or duplicated. Existing ``n_words`` or ``spans`` columns are replaced.
    """
    templates_df = _template_words(docs.sparkSession, templates, ngram_size)
    spans = _verify_bands(
        _merge_diagonals(
            _find_ngram_matches(docs, templates_df, ngram_size), ngram_size
        ),
        templates_df,
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    spans_by_row = materialize(
        spans.groupBy(ROW_KEY).agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    return join_results(docs.withColumn("n_words", n_words), spans_by_row).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, ngram_size: int, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its position in ``position_col`` and its hash in ``gram``."""
    last_start = F.size("words") - ngram_size
    exploded_df = df.withColumn(
        position_col,
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
    )
    return exploded_df.withColumn(
        "gram",
        F.xxhash64(
            *[F.get("words", F.col(position_col) + i) for i in range(ngram_size)]
        ),
    )


def _template_words(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Return one row per template with its ``words``, word count (``length``) and allowed word ``edits``."""
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {_MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    schema = build_schema(template=INT, label=TEXT, text=TEXT, min_score=DOUBLE)
    templates_df = create_local_dataframe(
        spark, [(i, *template) for i, template in enumerate(templates)], schema
    )
    tokenized_df = templates_df.withColumn("words", _words()).withColumn(
        "length", F.size("words")
    )
    if short_template := tokenized_df.filter(F.col("length") < ngram_size).first():
        raise ValueError(
            f"The template {short_template.text!r} has fewer than {ngram_size} words"
        )
    return tokenized_df.withColumn(
        "edits", F.col("length") - F.ceil(F.col("min_score") * F.col("length"))
    )


def _find_ngram_matches(
    docs: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Find every n-gram a text shares with a template, along with the surrounding words the template covers."""
    ngram_index = _explode_ngrams(templates_df, ngram_size, "offset").select(
        "gram", "template", "offset", "length", "edits"
    )
    tokenized_df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), {ROW_KEY: row_key(), "words": _words()}
    )
    matches = _explode_ngrams(tokenized_df, ngram_size, "place").join(
        F.broadcast(ngram_index), "gram"
    )

    position, offset = F.col("place"), F.col("offset")
    lookback = F.least(position, offset, F.lit(_REACH))
    lookahead = F.least(F.col("length") - offset, F.lit(ngram_size + _REACH))
    words_before = F.slice("words", position - lookback + 1, lookback)
    words_onward = F.slice("words", position + 1, lookahead)
    match = F.struct(
        position, words_before.alias("before"), words_onward.alias("onward")
    )
    return matches.select(
        ROW_KEY,
        "template",
        "length",
        "edits",
        (position - offset).alias("diagonal"),
        match.alias("match"),
    )


def _merge_diagonals(matches: DataFrame, ngram_size: int) -> DataFrame:
    """Merge nearby diagonals into bands and return the sorted ``matches`` of each band with enough votes."""
    group_keys = [ROW_KEY, "template", "length", "edits"]
    diagonals = matches.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("match").alias("votes")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > F.least(
        "edits", F.lit(_REACH)
    )
    banded_df = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.count_if("opens").over(window)
    )
    bands = banded_df.groupBy(*group_keys, "band").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("matches")
    )
    # Each edited word removes at most ngram_size votes (the q-gram lemma).
    return bands.filter(
        F.size("matches") > F.col("length") - ngram_size * (F.col("edits") + 1)
    )


def _verify_bands(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the ``span`` of each band whose Levenshtein similarity to its template is at least ``min_score``."""

    def slice_to_next_match(match: Column, index: Column) -> Column:
        gap = F.get("matches", index + 1)["place"] - match["place"]
        return F.slice(match["onward"], 1, F.coalesce(gap, F.size(match["onward"])))

    first = F.element_at("matches", 1)
    last = F.element_at("matches", -1)
    spans = bands.select(
        ROW_KEY,
        "template",
        (first["place"] - F.size(first["before"])).cast("long").alias("start"),
        (last["place"] + F.size(last["onward"])).cast("long").alias("end"),
        F.array_join(
            F.concat(
                first["before"], F.flatten(F.transform("matches", slice_to_next_match))
            ),
            " ",
        ).alias("found"),
    )
    template_texts = templates_df.select(
        "template", "label", "min_score", F.array_join("words", " ").alias("wanted")
    )
    score = 1 - F.levenshtein("found", "wanted") / F.greatest(
        F.length("found"), F.length("wanted")
    )
    scored_df = with_columns_evaluated_once(
        spans.join(F.broadcast(template_texts), "template"), {"score": score}
    )
    span = F.struct("start", "end", "template", "label", "score")
    return scored_df.filter(F.col("score") >= F.col("min_score")).select(
        ROW_KEY, span.alias("span")
    )
