# All URLs in this file are synthetic test data.

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tests.support import assert_matches_sql
from txnrisk.llm.jobs import URL_RULES, filter_urls
from txnrisk.llm.jobs_sql import LISTED_URL_RULES
from txnrisk.llm.urls import classify_urls, mine_rules, with_listed_verdicts
from txnrisk.schemas import TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe


def make_labelled_urls(spark, rows):
    return create_local_dataframe(spark, rows, build_schema(url=TEXT, verdict=TEXT))


def pages(spark, urls):
    return with_conflicting_columns(
        make_labelled_urls(spark, [(url, None) for url in urls])
    )


def example(seed: int) -> tuple[str, str, list[str]]:
    """Generate a (URL, verdict, tokens) example. Casino sites and shop offer pages are blocked."""
    rng = random.Random(seed)
    site = rng.choice(["casino", "shop", "news", "wiki"])
    tld = rng.choice(["test", "invalid"])
    section = rng.choice(["offers", "help", "about"])
    verdict = (
        "block"
        if site == "casino" or (site, section) == ("shop", "offers")
        else "allow"
    )
    return (
        f"https://{site}.{tld}/{section}/{seed}",
        verdict,
        [f"host:{site}", f"host:{tld}", f"path:{section}"],
    )


@pytest.fixture(scope="module")
def rules(spark):
    rows = [example(seed)[:2] for seed in range(400)]
    return mine_rules(
        make_labelled_urls(
            spark,
            [*rows, *rows[:1] * 200, (None, "block"), ("https://wiki.test/", None)],
        )
    )


def brute_force_rules(examples) -> set[tuple]:
    """Mine association rules from (verdict, tokens) pairs by brute force."""
    counts = Counter(
        (tokens, verdict)
        for verdict, url_tokens in examples
        for size in (1, 2, 3)
        for tokens in combinations(sorted(url_tokens), size)
    )
    confidences = {
        rule: count / (counts[rule[0], "allow"] + counts[rule[0], "block"])
        for rule, count in counts.items()
    }
    return {
        (tokens, verdict, counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidences.items()
        if counts[tokens, verdict] >= 10 and confidence >= 0.9
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }


def test_rules_match_brute_force(rules):
    expected = brute_force_rules(example(seed)[1:] for seed in range(400))
    assert {
        (tuple(row.tokens), row.verdict, row.support, row.confidence)
        for row in rules.collect()
    } == expected


def test_rules_match_brute_force_for_long_and_short_urls(spark):
    rng = random.Random(1)
    common_tokens = [f"fixed{i}" for i in range(12)]
    paths = (
        [(common_tokens, "allow")] * 190
        + [([*common_tokens, "casino"], "block")] * 10
        + [(["casino"], "allow")] * 12
    )
    paths += [(["other"], "block")] * 150 + [
        ([*common_tokens, "split"], "block"),
        (["split"], "block"),
    ] * 5
    paths = [([*words, *rng.sample("abcdef", 2)], verdict) for words, verdict in paths]
    rows = [
        (f"https://{n}/{'/'.join(words)}", verdict)
        for n, (words, verdict) in enumerate(paths)
    ]
    expected = brute_force_rules(
        (verdict, [f"path:{word}" for word in words]) for words, verdict in paths
    )
    assert {
        (("path:casino", "path:fixed0"), "block", 10, 1.0),
        (("path:split",), "block", 10, 1.0),
    } <= expected
    actual = mine_rules(make_labelled_urls(spark, rows)).collect()
    assert sorted(
        (tuple(row.tokens), row.verdict, row.support, row.confidence) for row in actual
    ) == sorted(expected)


def test_classifies_unseen_urls_correctly(spark, rules):
    expected = dict(example(seed)[:2] for seed in range(1000, 1200))
    classified_df = classify_urls(pages(spark, expected), [], rules)
    assert dict(
        classified_df.select("url", "verdict").collect()
    ) == expected and not uses_python_udf(classified_df)


def test_longest_matching_listed_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, None),
        "x?://É.com/de/\n://org/": ("É.com", "/de/\n://org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = with_listed_verdicts(pages(spark, expected), URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_handles_edge_case_rows(spark, rules, no_broadcast):
    long_url = "https://shop.example/" + "/".join(map(str, range(20_000))) + "/offers"
    urls = [
        None,
        "",
        "://",
        "https://casino.org/",
        long_url,
        *["https://casino.example/"] * 3,
    ]
    classified_df = classify_urls(pages(spark, urls), URL_RULES, rules)
    assert Counter(classified_df.select("url", "verdict").collect()) == Counter(
        zip(urls, ["allow"] * 4 + ["block"] * 4)
    )
    assert classify_urls(pages(spark, []), URL_RULES, rules).count() == 0


def test_handles_many_shared_tokens_and_empty_training_set(spark):
    base_url = "https://deep.test/" + "/".join(f"part{i}" for i in range(60))
    rows = [(f"{base_url}/{n}", "block") for n in range(20)] + [
        (f"https://flat.invalid/{n}", "allow") for n in range(20)
    ]
    assert (
        classify_urls(
            pages(spark, [base_url]), [], mine_rules(make_labelled_urls(spark, rows))
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        classify_urls(
            pages(spark, [base_url]), [], mine_rules(make_labelled_urls(spark, []))
        )
        .first()
        .verdict
        == "allow"
    )


def test_job_matches_sql(spark, large_dir):
    result_df = filter_urls(spark, large_dir)
    assert_matches_sql(
        result_df.select("page_id", "host", "path", "rule"), LISTED_URL_RULES, large_dir
    )
    assert {row.verdict for row in result_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
