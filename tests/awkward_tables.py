"""Sample tables extended with synthetic edge-case rows, some deliberately malformed."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import ABSENT, START, at, payment, request_body, write_table
from txnrisk import schemas

HOT_CUSTOMER_ID = 1
CUSTOMER_IDS = range(1, 21)
RISK_LEVELS = ["low", "?"]
CITIES = [
    "Alderby",
    "alderby",
    "Alderby\xa0",
    "\tÉcrin",
    "écrin",
    "Ecrin",
    "",
    " ",
    'Quay "3", West',
]
# Offsets exactly on, and one microsecond either side of, the trailing window boundaries.
BOUNDARY_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 0.25, 1, 24, 25, 720)
    for micros in (-1, 0, 0, 1)
]
# This local time does not exist in time zones that start daylight saving time that night.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    rng = random.Random(7)
    transactions = _transactions(rng)
    edge_cases = {
        "card_customers": (schemas.CUSTOMERS, _customers(rng)),
        "card_merchants": (
            schemas.MERCHANTS,
            [(-1, "", "Alderby"), (-2, "Ñandú", "Alderby"), (-3, "unused", "")],
        ),
        "card_transactions": (schemas.TRANSACTIONS, transactions),
        "txn_feed": (schemas.FEED, _change_feed(rng, transactions)),
        "csv_lines": (schemas.CSV_LINES, _csv_lines()),
        "scoring_requests": (schemas.REQUESTS, _requests()),
        "score_log": (schemas.SCORE_LOG, _scores(rng, len(transactions))),
        "device_logins": (schemas.LOGINS, _logins(rng)),
        "events": (schemas.EVENTS, _events(rng)),
        "model_trees": (schemas.MODEL_TREES, []),
        "model_manifest": (schemas.MODEL_MANIFEST, []),
    }
    for name, (schema, extra_rows) in edge_cases.items():
        sample_rows = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=schema.names
        ).to_pylist()
        write_table(
            output_dir,
            name,
            [tuple(row.values()) for row in sample_rows] + extra_rows,
            schema,
        )


def _customers(rng: random.Random) -> list[tuple]:
    spends = ["0.00", "-4.00", "0.01", "12.50", "40.00"]
    return [
        (
            customer_id,
            rng.choice(CITIES),
            Decimal(spends[customer_id % 5]),
            rng.choice(["dining", ""]),
            rng.choice(RISK_LEVELS),
        )
        for customer_id in CUSTOMER_IDS
    ]


def _random_time(rng: random.Random) -> datetime:
    return rng.choice(
        [START, DST_GAP_TIME, at(minutes=rng.randrange(3000))]
    ) + rng.choice(BOUNDARY_OFFSETS)


def _random_payment(
    rng: random.Random, txn_id: int, customer_id: int, timestamp: datetime
) -> tuple:
    amount = rng.choice(
        ["0.00", "1.00", "15.00", "15.01", "-15.00", "26.75", "100.00", "320.00"]
    )
    label = rng.choice([0, 0, 0, 0, 0, 0, 1, 2, -1]) if customer_id < 4 else 0
    return payment(
        txn_id,
        timestamp,
        amount,
        customer_id,
        rng.choice([1, 1, 2, -1, -2]),
        rng.choice(CITIES),
        label,
    )


def _transactions(rng: random.Random) -> list[tuple]:
    """Generate skewed transactions: one customer has a third of all payments, many with the same timestamp."""
    customer_times = [(HOT_CUSTOMER_ID, START)] * 400 + [
        (HOT_CUSTOMER_ID, _random_time(rng)) for _ in range(1300)
    ]
    customer_times += [
        (rng.randrange(2, 18), _random_time(rng)) for _ in range(300)
    ] + [(2, datetime(1969, 12, 31, 23, 59, 59, 5))]
    rng.shuffle(customer_times)
    rows = [
        _random_payment(rng, txn_id, *customer_time)
        for txn_id, customer_time in enumerate(customer_times)
    ]
    refund_rows = [
        payment(-1 - day, at(days=day), amount, 18)
        for day, amount in enumerate(["9.00", "-9.00", "5.00"])
    ]
    return rows + refund_rows


def _change_feed(rng: random.Random, existing_rows: list[tuple]) -> list[tuple]:
    """Generate change records for new, backdated, reassigned and unchanged payments, with frequent timestamp ties."""
    payments = [
        _random_payment(
            rng,
            rng.randrange(1900, 2400),
            rng.choice([HOT_CUSTOMER_ID, rng.randrange(2, 23)]),
            _random_time(rng),
        )
        for _ in range(600)
    ]
    payments += existing_rows[:5]
    payments += [
        payment(None),
        payment(1, amount=None),
        payment(2, city="x" * 51),
        payment(3, merchant=-9),
    ]
    payments += [
        payment(5000, city="𝔵" * 50),
        payment(5001, customer=None, merchant=-9),
    ]
    messages = [
        (-i, at(days=60, hours=rng.randrange(150)), *row)
        for i, row in enumerate(payments)
    ]
    return messages + messages[::7]


def _csv_lines() -> list[tuple]:
    files = {
        ("extra_customers.csv", "customers"): [
            '7,"",45.125,"a ""b"", c",low',
            "007,Alderby,1,dining,low",
            "-8, Alderby ,-0.005,dining,0123456789",
            "9,Alderby,99999999.995,dining,low",
            "10,Alderby,1.,dining,01234567890",
            '11,Ald"erby,1,dining,low',
            '12,"Alderby"x,1,dining,low',
            "9223372036854775808,Alderby,1,dining,low",
            '"",Alderby,1,dining,low',
            "",
        ],
        ("extra_merchants.csv", "merchants"): ['"7",dining,' + "𝔵" * 50],
        ("header_only.csv", "merchants"): [],
        ("extra_transactions.csv", "transactions"): [
            "1,7,7,5,2025-03-09 02:30:00.5,Alderby,2",
            "2,-8,7,-5.555,2024-02-29 00:00:00,Alderby,1",
        ],
        ("bad_transactions.csv", "transactions"): [
            "3,9,99,5,2025-03-09 02:30:00,Alderby,0",
            "3,7,7,5,2025-03-09 02:30:00,Alderby,0",
            "4,7,7,5,2025-02-29 00:00:00,Alderby,0",
            "5,7,7,5,2025-01-01 24:00:00,Alderby,0",
            "6,7,7,+5,2025-01-01 00:00:00.1234567,Alderby,32768",
            "7,7,99, 5,2025-01-01T00:00:00,,0",
            *["8,7,7,5,2025-01-01 00:00:00,Alderby,0"] * 300,
        ],
    }
    lines = [
        (*file, *line)
        for file, texts in files.items()
        for line in enumerate(["header", *texts], 1)
    ]
    return [(100_000 + i, *line) for i, line in enumerate(lines)]


def _requests() -> list[tuple]:
    bodies = [
        "{}",
        "null",
        request_body(
            amount=26.75, customer_rolling_avg_amount=10, city="\xa0ALDERBY\t"
        ),
        request_body(amount="1e2", customer_avg_spend=0, txns_last_1h=3.0),
        request_body(
            amount=0, customer_avg_spend=None, city=ABSENT, txns_last_24h=None
        ),
        request_body(
            timestamp="2025-03-09 02:30:00.25",
            previous_txn_timestamp="2025-03-09T01:30:00",
        ),
        request_body(
            timestamp="2025-04-06T01:00:00-00:30",
            previous_txn_timestamp="2025-04-06T01:30:00Z",
        ),
        request_body(previous_txn_timestamp="2025-04-06T09:00:00Z"),
    ]
    return [
        (request_id, DST_GAP_TIME, body) for request_id, body in enumerate(bodies)
    ] * 2


def _scores(rng: random.Random, num_transactions: int) -> list[tuple]:
    score_generators = {
        "coarse": lambda: rng.choice(
            [0.0, 0.3, 0.5, 0.7, 1.0, math.nan, None, -0.1, math.inf]
        ),
        "Fine": rng.random,
        "broken": lambda: rng.choice([math.nan, None, 1.5]),
    }
    entries = [
        (
            rng.choice(
                [
                    rng.randrange(num_transactions + 50),
                    rng.randrange(num_transactions),
                    5,
                    None,
                ]
            ),
            model_name,
            generate_score(),
            at(days=day % 3),
        )
        for model_name, generate_score in score_generators.items()
        for day in range(900)
    ]
    rng.shuffle(entries)
    rows = [(-i, *entry) for i, entry in enumerate(entries)]
    return rows + rows[::3]


def _logins(rng: random.Random) -> list[tuple]:
    """Generate logins skewed towards one customer, with customers 3 to 12 chained by shared devices."""
    chain_logins = [
        (customer_id + offset, f"link-{customer_id}", None, _random_time(rng))
        for customer_id in range(3, 12)
        for offset in (0, 1)
    ]
    skewed_logins = [
        (
            rng.choice(
                [HOT_CUSTOMER_ID, HOT_CUSTOMER_ID, HOT_CUSTOMER_ID, 2, 14, None, 99]
            ),
            rng.choice(["kiosk", "", None]),
            "gateway",
            _random_time(rng),
        )
        for _ in range(400)
    ]
    bridge_logins = [
        (99, "via-unknown", None, START),
        (19, "via-unknown", None, START),
        (20, "Kiosk", None, START),
    ]
    rows = [
        (-i, *login)
        for i, login in enumerate(chain_logins + skewed_logins + bridge_logins)
    ]
    return rows + rows[::5]


def _events(rng: random.Random) -> list[tuple]:
    values = [0.0, 2.5, -2.5, 7.0, math.nan, math.inf, None]
    return [
        (
            rng.randrange(20),
            rng.choice([START, _random_time(rng), _random_time(rng), None]),
            rng.choice([-1, -1, -2, None]),
            value,
        )
        for value in values * 300
    ]
