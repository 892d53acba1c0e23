"""Sliced windows and joins equal their brute-force definitions, and really spread heavy keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import (
    Highest,
    Total,
    with_row_number,
    with_running_aggregates,
)
from txnrisk.operators.slicing import MIN_ROWS_SETTING, SLICE, Slicing
from txnrisk.operators.trailing import (
    TrailingMax,
    TrailingTotal,
    with_window_aggregates,
)
from txnrisk.schemas import LONG, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

SCHEMA = build_schema(key=TEXT, time=LONG, id=LONG, value=LONG)
SPAN = 12


def events(heavy_keys, crowded_instant: bool) -> list[tuple]:
    draw = random.Random(3)
    keys = [*heavy_keys * 20, *"abcdefghijklmnopqrst"]
    times = [
        5 if crowded_instant and row % 2 else draw.randrange(-150, 150)
        for row in range(600)
    ]
    return [
        (draw.choice(keys), time, row, draw.randrange(-9, 10))
        for row, time in enumerate(times)
    ]


@pytest.fixture(
    params=["unsliced", "one heavy key", "heavy keys and a crowded instant"]
)
def rows(request, configure):
    if request.param != "unsliced":
        configure(MIN_ROWS_SETTING, 24)
    return (
        events(["hot"], False)
        if request.param == "one heavy key"
        else events(["hot", None], True)
    )


def test_running_aggregates(spark, rows):
    table = create_local_dataframe(spark, rows, SCHEMA)
    value = F.col("value")
    frames = {
        "before": tuple.__lt__,
        "through": tuple.__le__,
        "after": tuple.__gt__,
        "all": lambda *_: True,
    }
    measures = {
        f"{kind.__name__}_{over}": kind(value, over)
        for over in frames
        for kind in (Total, Highest)
    }
    result = with_running_aggregates(
        table, Slicing.fit(table, ["key"], ["time", "id"]), **measures
    )

    def expected(row):
        same_key = [other for other in rows if other[0] == row[0]]
        framed = [
            [other[3] for other in same_key if holds(other[1:3], row[1:3])]
            for holds in frames.values()
        ]
        return row[2], *(
            aggregate
            for values in framed
            for aggregate in (sum(values), max(values, default=None))
        )

    assert_same_rows(
        collect_sorted_rows(result.select("id", *measures)),
        [expected(row) for row in rows],
    )


def test_trailing_aggregates(spark, rows):
    table = create_local_dataframe(spark, rows, SCHEMA)
    value = F.col("value")
    result = with_window_aggregates(
        table,
        Slicing.fit(table, ["key"], ["time", "id"]).shifted([SPAN]),
        recent=TrailingTotal(value, SPAN),
        earlier=TrailingTotal(value, 3 * SPAN, strictly_before=True),
        peak=TrailingMax(value, SPAN),
    )

    def between(row, first, last):
        return [
            other[3]
            for other in rows
            if other[0] == row[0] and first <= other[1] - row[1] <= last
        ]

    expected = [
        (
            row[2],
            sum(between(row, -SPAN, 0)),
            sum(between(row, -3 * SPAN, -1)),
            max(between(row, -SPAN, -1), default=None),
        )
        for row in rows
    ]
    assert_same_rows(
        collect_sorted_rows(result.select("id", "recent", "earlier", "peak")), expected
    )


def test_row_numbers_follow_the_global_order(spark, rows):
    numbered = with_row_number(
        create_local_dataframe(spark, rows, SCHEMA), ["time", "id"], "number"
    )
    in_order = sorted(rows, key=lambda row: row[1:3])
    assert_same_rows(
        collect_sorted_rows(numbered),
        [(*row, number) for number, row in enumerate(in_order, 1)],
    )


@pytest.mark.parametrize(
    "time", ["id", "7L"], ids=["spread over time", "all at one instant"]
)
def test_a_key_with_a_third_of_the_rows_is_cut_small(spark, time):
    table = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", f"{time} AS time", "id"
    )
    sizes = (
        Slicing.fit(table, ["key"], ["time", "id"])
        .assign(table)
        .groupBy("key", SLICE)
        .count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 600_000 * 0.02
    assert sizes.filter(F.col(SLICE) > 0).select("key").distinct().collect() == [(-1,)]


def test_salted_lookup_matches_keys_of_different_widths(
    spark, small_slices, no_broadcast
):
    facts = spark.range(500).selectExpr("id % 2 AS key", "id")
    assert (
        lookup_join(
            facts, spark.range(2).selectExpr("int(id) AS key"), "key", spread_by="id"
        ).count()
        == 500
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "threshold", [10**9, 20_000, -1], ids=["small table", "few rows", "salted"]
)
def test_lookup_equals_a_plain_join(spark, configure, small_slices, threshold, how):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    facts = create_local_dataframe(
        spark, events(["hot", "unknown", None], True), SCHEMA
    )
    keys = ["hot", *"abcdefg", *map(str, range(2000))]
    table = create_local_dataframe(
        spark, [(key, key.upper()) for key in keys], build_schema(key=TEXT, name=TEXT)
    )
    joined = lookup_join(facts, table, "key", how, spread_by="id")
    assert Counter(collect_sorted_rows(joined)) == Counter(
        collect_sorted_rows(facts.join(table, "key", how))
    )
