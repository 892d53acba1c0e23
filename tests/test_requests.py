"""Tests for request body parsing and validation. All bodies, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest

from tests.support import ABSENT, START, request_body
from txnrisk.ml.layout import encode
from txnrisk.operators import requests
from txnrisk.schemas import NUMERIC_FEATURES, REQUESTS
from txnrisk.sources.tables import create_local_dataframe


@pytest.fixture
def through(spark):
    """Return a helper that applies a transform to request bodies and collects the rows in input order."""

    def apply(transform, bodies):
        df = create_local_dataframe(
            spark, [(index, START, body) for index, body in enumerate(bodies)], REQUESTS
        )
        return sorted(transform(df).collect(), key=lambda row: row.request_id)

    return apply


def body_with_raw_field(field: str, value: str) -> str:
    """Append a field to a valid request body, inserting its value verbatim."""
    return f'{request_body()[:-1]}, "{field}": {value}}}'


def test_body_must_be_a_single_valid_json_object(through):
    body = request_body()
    invalid = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{body}]",
        body[:-1],
        body + "x",
        body + body,
        f"{body},{body}",
    ]
    invalid += [
        body + "]",
        body + ',{"_checksum":1}]',
        body.replace('"', "'"),
        body[:-1] + ",}",
        body_with_raw_field("x", "NaN"),
    ]
    invalid += [
        body_with_raw_field("x", "01"),
        body_with_raw_field("x", '"\t"'),
        body_with_raw_field("previous_txn_timestamp", '"unclosed\t'),
    ]
    for row in through(requests.parse, invalid):
        assert (row.is_object, row.errors) == (False, ["body"]), invalid[row.request_id]
        assert all(row[column] is None for column in requests.PARSED_COLUMNS)

    valid = [
        f" \n{body}\r\n",
        body_with_raw_field("x", '{"amount": -1, "a": 1, "a": [{}]}'),
        body_with_raw_field("_checksum", '"text"'),
    ]
    assert [row.errors for row in through(requests.parse, valid)] == [[]] * len(valid)


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "amount",
            {
                "3": 3.0,
                '"-2.5e1"': -25.0,
                "0.1": 0.1,
                "1e400": None,
                '"NaN"': None,
                '" 1"': None,
                '"1d"': None,
            },
        ),
        (
            "amount",
            {
                "true": None,
                "[1]": None,
                "null": None,
                '"+1"': None,
                '""': None,
                "1" + "0" * 40: 1e40,
            },
        ),
        (
            "city",
            {
                '""': "",
                '"\\u00c9\\n"': "É\n",
                '"12"': "12",
                "12": None,
                "false": None,
                '{"a": "b"}': None,
            },
        ),
        (
            "txns_last_1h",
            {
                "3.0": 3,
                '"4"': 4,
                "1e2": 100,
                "-2": -2,
                "2.5": None,
                "1e-30": None,
                "null": None,
            },
        ),
        (
            "txns_last_1h",
            {
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
                str(2**63): None,
                "1e19": None,
            },
        ),
        (
            "txns_last_1h",
            {
                "1e-400": None,
                '"1e-400"': None,
                f"1.{'0' * 30}1": None,
                "0e-400": 0,
                "0.0e999": 0,
            },
        ),
        (
            "txns_last_1h",
            {
                "1200e-2": 12,
                "1250e-2": None,
                "0.05e2": 5,
                f"7.{'0' * 60}": 7,
                "-0": 0,
                "1e999": None,
            },
        ),
        (
            "city",
            {
                '{"a": 1, "a": 2}': None,
                '[{"a": 1, "a": 2}]': None,
                '{"a": 1, "a": 2}, "city": "last"': "last",
            },
        ),
    ],
)
def test_parses_values_strictly_and_uses_last_duplicate_key(through, column, readings):
    parsed = through(
        requests.parse,
        [body_with_raw_field(column, raw_value) for raw_value in readings],
    )
    assert dict(zip(readings, (row[column] for row in parsed))) == readings


def test_timestamps_preserve_wall_clock_time(through):
    expected = {
        "2025-03-09 02:30:00": (datetime(2025, 3, 9, 2, 30), None),
        "2025-01-01T23:00:00.5Z": (datetime(2025, 1, 1, 23, 0, 0, 500000), 0),
        "2025-01-01T23:00:00-00:30": (datetime(2025, 1, 1, 23), -30),
        "2025-01-01T23:00:00+05:45": (datetime(2025, 1, 1, 23), 345),
        **dict.fromkeys(["2025-02-30T10:00:00Z", "2025-01-01T10:00:60"], (None, None)),
        **dict.fromkeys(["2025-01-01", "2025-01-01T10:00"], (None, None)),
        **dict.fromkeys(
            ["2025-01-01T10:00:00+0100", "2025-01-01T10:00:00.1234567", 1735725600],
            (None, None),
        ),
    }
    parsed = through(
        requests.parse, [request_body(timestamp=raw_value) for raw_value in expected]
    )
    assert (
        dict(zip(expected, ((row.txn_ts, row.txn_offset_minutes) for row in parsed)))
        == expected
    )


def test_errors_list_every_invalid_field(through):
    previous = "previous_txn_timestamp"
    cases = [
        ({"city": "", "customer_avg_spend": 0, "txns_last_1h": 0}, []),
        ({"customer_rolling_avg_amount": None, previous: None}, []),
        (
            {"amount": 0, "city": ABSENT, "customer_risk_profile": "Low"},
            ["amount", "city", "customer_risk_profile"],
        ),
        ({"amount": ABSENT, "Amount": 5}, ["amount"]),
        (
            {"customer_avg_spend": -1, "txns_last_24h": None},
            ["customer_avg_spend", "txns_last_24h"],
        ),
        (
            {"customer_rolling_avg_amount": "some", "txns_last_1h": -1},
            ["customer_rolling_avg_amount", "txns_last_1h"],
        ),
        ({previous: "2025-04-06T10:30:00"}, []),
        ({previous: "2025-04-06T10:30:00.000001"}, [previous]),
        ({previous: "2025-04-01T00:00:00Z"}, [previous]),
        (
            {
                previous: "2025-04-06T12:00:00+02:00",
                "timestamp": "2025-04-06T10:30:00Z",
            },
            [],
        ),
        ({previous: "2025-04-06T12:00:00Z", "timestamp": "soon"}, ["timestamp"]),
        ({previous: ""}, [previous]),
    ]
    parsed = through(
        requests.parse, [request_body(**overrides) for overrides, _ in cases]
    )
    assert [row.errors for row in parsed] == [errors for _, errors in cases]


def test_transaction_validation_allows_zero_amount(through):
    bodies = [
        request_body(amount=0, city=None),
        request_body(amount=-3),
        request_body(amount=None),
    ]
    bodies += [request_body(timestamp=ABSENT, city=ABSENT, amount=-3), "[]"]
    assert [row[1:] for row in through(requests.check_transaction_records, bodies)] == [
        (True, None, []),
        (False, "bad_amount", []),
        (False, "bad_amount", []),
        (False, "missing_fields", ["city", "timestamp"]),
        (False, "missing_fields", ["amount", "city", "merchant_category", "timestamp"]),
    ]


def test_customer_validation_allows_null_avg_spend(through):
    bodies = [
        request_body(customer_avg_spend=spend) for spend in (None, "0", -1, "plenty")
    ]
    bodies += [request_body(customer_home_city=ABSENT)]
    assert [row[1:] for row in through(requests.check_customer_records, bodies)] == [
        (True, None, []),
        (True, None, []),
        (False, "bad_avg_spend", []),
        (False, "bad_avg_spend", []),
        (False, "missing_fields", ["home_city"]),
    ]


def test_features_use_caller_supplied_history(through):
    body = request_body(
        amount=900,
        city="Corrin",
        merchant_category=" DINING",
        timestamp="2025-04-06T03:00:00+02:00",
        previous_txn_timestamp="2025-04-06T00:58:30Z",
        customer_rolling_avg_amount=70,
        txns_last_24h=6,
    )
    (row,) = through(lambda df: requests.with_features(requests.parse(df)), [body])
    assert [row[name] for name in NUMERIC_FEATURES] == [
        900.0,
        3,
        0,
        1,
        0,
        6,
        1,
        70.0,
        12.86,
        1.5,
        1,
    ]


def test_encoding_matches_categories_exactly_and_zero_fills_missing_features(through):
    columns = [
        "risk_profile_low",
        "retired_input",
        "amount",
        "merchant_category_dining",
        "favorite_category_a_b",
    ]

    def encode_features(df):
        return requests.with_features(requests.parse(df)).withColumn(
            "features", encode(columns)
        )

    bodies = [
        request_body(),
        request_body(merchant_category="Dining", customer_favorite_category="a_b"),
    ]
    assert [row.features for row in through(encode_features, bodies)] == [
        [1, 0, 20, 1, 0],
        [1, 0, 20, 0, 1],
    ]
