"""Tests for column expressions against plain Python reference results."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from txnrisk.functions import behaviour, labels, numbers
from txnrisk.functions.arrays import bisect_prefix_length
from txnrisk.functions.draws import RowRandom
from txnrisk.functions.time import MINUTE, epoch_micros, from_epoch_micros
from txnrisk.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from txnrisk.sources.tables import create_local_dataframe

A, B, C = "a", "b", "c"


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on rows with columns a, b and c."""

    def evaluate_expression(expression, rows, *types):
        df = create_local_dataframe(
            spark, rows, build_schema(**dict(zip((A, B, C), types)))
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_is_odd_hour_flags_hours_one_to_five(evaluate):
    flags = evaluate(
        behaviour.is_odd_hour(F.col(A)), [(hour,) for hour in range(24)], LONG
    )
    assert flags == [0] + [1] * 5 + [0] * 18


@pytest.mark.parametrize("hour", [-1, 24])
def test_is_odd_hour_rejects_out_of_range_hour(evaluate, hour):
    with pytest.raises(SparkRuntimeException, match="from 0 to 23"):
        evaluate(behaviour.is_odd_hour(F.col(A)), [(hour,)], LONG)


def test_day_of_week_supports_sunday_or_monday_start(evaluate):
    days = [(datetime(2025, 4, day),) for day in (5, 6, 7)]
    assert evaluate(behaviour.day_of_week(A), days, TIME) == [6, 0, 1]
    assert evaluate(behaviour.day_of_week(A, monday_first=True), days, TIME) == [
        5,
        6,
        0,
    ]


def test_only_request_mismatch_flag_ignores_case_and_surrounding_whitespace(evaluate):
    pairs = [
        (text, "Écrin")
        for text in ("Écrin", "éCRIN", "\xa0Écrin\t\u3000", "Ecrin", "Alderby", "")
    ]
    assert evaluate(behaviour.mismatch_flag(A, B), pairs, TEXT, TEXT) == [
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    assert evaluate(behaviour.request_mismatch_flag(A, B), pairs, TEXT, TEXT) == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_request_ratio_defaults_to_one_without_baseline(evaluate):
    rows = [
        (90.0, 30.0),
        (6.0, 24.0),
        (7.0, 0.0),
        (7.0, None),
        (26.75, 10.0),
        (12.5, 100.0),
    ]
    ratios = evaluate(behaviour.request_ratio(F.col(A), F.col(B)), rows, DOUBLE, DOUBLE)
    assert ratios == [3.0, 0.25, 1.0, 1.0, 2.67, 0.12]


def test_request_baseline_treats_zero_as_missing(evaluate):
    rows = [(5.0, 9.0), (-5.0, 9.0), (0.0, 9.0), (None, 9.0)]
    assert evaluate(
        behaviour.request_baseline(F.col(A), F.col(B)), rows, DOUBLE, DOUBLE
    ) == [5.0, -5.0, 9.0, 9.0]


def test_minutes_since_returns_elapsed_minutes_or_sentinel(evaluate):
    rows = [(45 * MINUTE, 0), (MINUTE // 2, 0), (7, 7), (7, None)]
    assert evaluate(behaviour.minutes_since(F.col(A), F.col(B)), rows, LONG, LONG) == [
        45.0,
        0.5,
        0.0,
        999999.0,
    ]


def test_decision_threshold_is_inclusive_and_invalid_scores_return_null(evaluate):
    scores = [(score,) for score in (0.0, 0.39, 0.4, 1.0, 1.01, -0.01, math.nan, None)]
    assert (
        evaluate(labels.decision(F.col(A), 0.4), scores, DOUBLE)
        == ["Legit"] * 2 + ["Fraud"] * 2 + [None] * 4
    )


@pytest.mark.parametrize("threshold", [-0.01, 1.01, math.nan])
def test_threshold_must_be_a_probability(spark, threshold):
    with pytest.raises(ValueError, match="from 0 to 1"):
        labels.decision(F.col(A), threshold)


@pytest.mark.parametrize("places", [2, 4])
def test_round_binary_matches_python_round(evaluate, places):
    rng = random.Random(1)
    midpoints = [(step + 0.5) / 10**places for step in range(-2000, 2000)]
    values = (
        midpoints
        + [math.nextafter(midpoint, 0) for midpoint in midpoints]
        + [0.0, 1e300, math.inf, 5e-324]
    )
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 18) for _ in range(4000)]
    rounded = evaluate(
        numbers.round_binary(F.col(A), places), [(value,) for value in values], DOUBLE
    )
    assert rounded == [round(value, places) for value in values]


def test_quotient_rounds_half_away_from_zero_without_double_rounding(evaluate):
    rng = random.Random(2)
    rows = [
        (500000, 4000001, 1),
        (1, 8, 1),
        (-1, 8, 1),
        (1, -8, 3),
        (0, -5, 1),
        (9_999_999_999, 7 * 10**17, 10**12),
    ]
    rows += [
        (rng.randint(-999, 999), rng.choice([-200, -7, 3, 40, 800]), rng.randint(1, 9))
        for _ in range(500)
    ]

    def compute_expected(dividend, divisor, factor):
        quotient = Fraction(dividend * factor, divisor)
        return (
            math.copysign(math.floor(abs(quotient) * 100 + Fraction(1, 2)), quotient)
            / 100
        )

    quotient = numbers.rounded_quotient(F.col(A), F.col(B), 2, F.col(C))
    assert evaluate(quotient, [*rows, (1, 0, 1)], LONG, LONG, LONG) == [
        *(compute_expected(*row) for row in rows),
        None,
    ]


def test_epoch_micros_uses_wall_clock_time_and_round_trips(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 58, 7),
        datetime.min,
        datetime.max,
    ]
    rows = [(ts,) for ts in timestamps]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta.resolution for ts in timestamps
    ]
    assert evaluate(epoch_micros(A), rows, TIME) == expected
    assert evaluate(from_epoch_micros(epoch_micros(A)) == F.col(A), rows, TIME) == [
        True
    ] * len(timestamps)


def test_bisect_prefix_length_counts_leading_matches(evaluate):
    prefix_length = bisect_prefix_length(
        5, lambda index: F.get(F.lit([1, 3, 3, 5, 8]), index) < F.col(A)
    )
    assert evaluate(prefix_length, [(value,) for value in range(10)], LONG) == [
        0,
        0,
        1,
        1,
        3,
        3,
        4,
        4,
        4,
        5,
    ]


def test_row_random_values_are_uniform_and_independent(spark):
    rng = RowRandom(42, "id")
    random_columns = {"x": rng.uniform("x"), "die": rng.integer("die", 1, 6)}
    sample = spark.range(20_000).withColumns(random_columns).toPandas()
    assert (
        0 <= sample.x.min()
        and sample.x.max() < 1
        and sample.x.mean() == pytest.approx(0.5, abs=0.01)
    )
    frequencies = sample.die.value_counts(normalize=True).to_dict()
    assert frequencies == pytest.approx(dict.fromkeys(range(1, 7), 1 / 6), abs=0.01)
    assert abs(sample.x.corr(sample.die)) < 0.03
