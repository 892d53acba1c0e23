"""URL classification using static rules and association rules mined from labelled URLs, with DataFrame functions only.

FP-growth finds the token itemsets that frequently co-occur with a verdict; itemsets of long URLs are mined
level-wise. Itemsets that meet the support and confidence thresholds become rules, and the highest-ranked
matching rule determines the verdict (Liu, Hsu and Ma, 1998).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import with_columns_evaluated_once
from txnrisk.llm.documents import ROW_KEY, ascii_lower, join_results
from txnrisk.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def with_listed_verdicts(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Length ties are broken by rule order.
    """
    host = ascii_lower(_extract_url_part(1))
    path = _extract_url_part(2)

    def match_rule(rule: ListedRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(
        *map(match_rule, longest_first), F.lit(None).cast("array<string>")
    )
    return pages.withColumns(
        {"host": host, "path": path, "rule": best_match[0], "verdict": best_match[1]}
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    max_basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules from a DataFrame with ``url`` and ``verdict`` columns.

    The result has the columns ``tokens``, ``verdict``, ``support``, ``confidence`` and ``anchor`` (the rule's
    rarest token). A rule has at most ``max_rule_tokens`` tokens and must meet both ``min_support`` (a fraction of
    the URLs) and ``min_urls`` (a count). It is pruned if a rule with one token removed is at least as confident.

    ``max_basket_tokens`` does not affect the result. FP-growth enumerates itemsets of every size, and their number
    doubles with each token, so it only handles URLs with up to that many frequent tokens. The rest are mined
    level-wise.

    URLs are deduplicated, and block takes precedence when labels conflict. Null URLs and verdicts other than
    allow and block are ignored. The result is empty if there are no labels.
    """
    valid_urls = labelled_urls.filter(
        F.isnotnull("url") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialize(
        _with_tokens(valid_urls.groupBy("url").agg(F.max("verdict").alias("label")))
    )
    min_count = max(math.ceil(min_support * examples.count()), min_urls)

    exploded = examples.select(ROW_KEY, "label", F.explode("held").alias("token"))
    frequent = materialize(
        exploded.groupBy("token")
        .agg(F.count("*").alias("urls"))
        .filter(F.col("urls") >= min_count)
    )
    basket = F.sort_array(F.collect_list("token")).alias("held")
    baskets = materialize(
        exploded.join(frequent, "token")
        .groupBy(ROW_KEY, "label")
        .agg(basket)
        .drop(ROW_KEY)
    )
    is_long = F.size("held") > max_basket_tokens

    candidates = _with_anchors(
        _mine_frequent_itemsets(baskets.filter(~is_long), min_count, max_rule_tokens),
        frequent,
    )
    rules = _evaluate_candidates(materialize(candidates), baskets)
    if not baskets.filter(is_long).isEmpty():
        for level in _levels(baskets, is_long, min_count, max_rule_tokens):
            rules = rules.unionByName(_with_anchors(level, frequent))
    return _prune_rules(rules.distinct(), min_count, min_confidence)


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the ``with_listed_verdicts`` columns and ``mined_rule``, the highest-ranked match from ``mine_rules``.

    ``verdict`` comes from the listed rule, then the mined rule, and defaults to allow, including for null or empty
    URLs. Mined rules rank by confidence, then support, then block before allow. Every row, including duplicates,
    is classified on its full URL. Existing columns with the same names are replaced.
    """
    matches = _match_rules(_with_tokens(pages.select("url").distinct()), mined_rules)
    best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
        "mined_rule"
    )
    best_matches = materialize(matches.groupBy(ROW_KEY).agg(best_rule))
    joined = join_results(
        with_listed_verdicts(pages, listed_rules), best_matches, _url_key()
    )
    return joined.withColumn(
        "verdict", F.coalesce("verdict", "mined_rule.verdict", F.lit(ALLOW))
    )


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, group_index), F.lit(""))


def _url_key() -> Column:
    return F.unhex(F.md5("url"))


def _with_tokens(urls: DataFrame) -> DataFrame:
    """Replace ``url`` with a join key and ``held``, its distinct host, path and query tokens (e.g. ``path:news``)."""

    def tokenize(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )
    return with_columns_evaluated_once(
        urls, {ROW_KEY: _url_key(), "held": tokens}
    ).drop("url")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose tokens are a subset of its own, using an inverted index on rule anchors."""
    candidates = urls.withColumn("anchor", F.explode("held")).join(
        F.broadcast(rules), "anchor"
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_rule_tokens: int
) -> DataFrame:
    """Use FP-growth to find the ``tokens`` itemsets that occur in at least ``min_count`` baskets of the same label."""
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    items = baskets.select(F.array_append("held", F.col("label")).alias("items"))
    itemsets = FPGrowth(minSupport=min_support).fit(items).freqItemsets
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    candidates = itemsets.filter(
        (F.size(tokens) < F.size("items")) & F.size(tokens).between(1, max_rule_tokens)
    )
    return candidates.select(tokens.alias("tokens"))


def _levels(
    baskets: DataFrame, is_long: Column, min_count: int, max_rule_tokens: int
) -> Iterator[DataFrame]:
    """Yield, for each size, the frequent ``tokens`` itemsets that occur in a long basket, evaluated on all baskets.

    An itemset is not extended if all its URLs share a label, or if removing a token leaves its URL count unchanged.
    No superset can then be more confident than a shorter rule, so tokens that always co-occur stop at pairs.
    """
    basket_counts = materialize(baskets.groupBy("held", "label").count())
    candidates = basket_counts.withColumn("tokens", F.array().cast("array<string>"))
    next_tokens = F.filter(
        "held", lambda token: token > F.coalesce(F.array_max("tokens"), F.lit(""))
    )
    aggs = (
        *_verdict_aggregates(F.col("count")),
        F.sum("count").alias("urls"),
        F.bool_or(is_long).alias("in_long"),
    )
    extendable = None
    for size in range(1, max_rule_tokens + 1):
        candidates = candidates.withColumn("next", F.explode(next_tokens))
        candidates = candidates.withColumn(
            "tokens", F.array_append("tokens", F.col("next"))
        ).drop("next")
        level = (
            candidates.groupBy("tokens")
            .agg(*aggs)
            .filter(F.col("in_long") & (F.col("support") >= min_count))
        )
        if extendable is not None:
            subsets = extendable.select(
                F.col("tokens").alias("shorter"), F.col("urls").alias("wider")
            )
            joined = level.withColumn("shorter", _leave_one_out_subsets()).join(
                subsets, "shorter"
            )
            more_selective = (
                joined.filter(F.col("urls") < F.col("wider"))
                .groupBy(level.columns)
                .count()
            )
            level = more_selective.filter(F.col("count") == size)
        level = materialize(level)
        yield level.select("tokens", "verdict", "support", "confidence")
        extendable = level.filter(F.col("support") < F.col("urls"))
        candidates = candidates.join(extendable.select("tokens"), "tokens", "left_semi")


def _with_anchors(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", F.explode("tokens")).join(
        token_counts, "token"
    )
    return rule_tokens.groupBy(rules.columns).agg(
        F.min(F.struct("urls", "token"))["token"].alias("anchor")
    )


def _evaluate_candidates(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    return (
        _match_rules(baskets, candidates)
        .groupBy("tokens", "anchor")
        .agg(*_verdict_aggregates(F.lit(1)))
    )


def _verdict_aggregates(url_count: Column) -> list[Column]:
    """Return aggregates for a group's majority ``verdict``, its ``support`` (a URL count) and its ``confidence``."""
    blocked, allowed = (
        F.sum(F.when(F.col("label") == verdict, url_count).otherwise(0))
        for verdict in (BLOCK, ALLOW)
    )
    support = F.greatest(blocked, allowed)
    return [
        F.when(blocked > allowed, BLOCK).otherwise(ALLOW).alias("verdict"),
        support.alias("support"),
        (support / F.sum(url_count)).alias("confidence"),
    ]


def _leave_one_out_subsets() -> Column:
    """Explode ``tokens`` into one row per subset that omits a single token."""
    return F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )


def _prune_rules(rules: DataFrame, min_urls: int, min_confidence: float) -> DataFrame:
    strong_rules = materialize(
        rules.filter(
            (F.col("support") >= min_urls) & (F.col("confidence") >= min_confidence)
        )
    )
    subsets = strong_rules.select(
        F.col("tokens").alias("shorter"),
        "verdict",
        F.col("confidence").alias("as_good"),
    )
    joined = strong_rules.withColumn("shorter", _leave_one_out_subsets()).join(
        subsets, ["shorter", "verdict"]
    )
    redundant = joined.filter(F.col("as_good") >= F.col("confidence")).select("tokens")
    return materialize(strong_rules.join(redundant, "tokens", "left_anti"))
