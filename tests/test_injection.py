"""Tests that injected fraud follows the specified patterns, uses new IDs and is deterministic."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    START,
    assert_same_rows,
    at,
    connect,
    payment,
    collect_sorted_rows,
)
from txnrisk import schemas
from txnrisk.operators.injection import FraudInjector
from txnrisk.plans import injection
from txnrisk.plans.features_sql import build_features_sql
from txnrisk.plans.scoring_sql import scored
from txnrisk.sources.csv_files import read_csv
from txnrisk.sources.tables import Tables, create_local_dataframe

CUSTOMERS = [
    (7 * i, ["Alderby", "alderby", ""][i % 3], Decimal(10 + i % 90), "dining", "low")
    for i in range(4001)
]
PROFILES = {row[0]: row for row in CUSTOMERS}


def make_injector(
    spark, customers=CUSTOMERS, ids=(5, 9), partitions=1
) -> FraudInjector:
    return FraudInjector(
        create_local_dataframe(
            spark,
            [payment(ids[0], at(hours=23)), payment(ids[1], at(days=2))],
            schemas.TRANSACTIONS,
        ),
        create_local_dataframe(spark, customers, schemas.CUSTOMERS).repartition(
            partitions
        ),
        create_local_dataframe(
            spark,
            [(merchant_id, "dining", "") for merchant_id in (-4, 0, 11)],
            schemas.MERCHANTS,
        ),
    )


@pytest.fixture(scope="module")
def planted(spark) -> dict:
    injector = make_injector(spark)
    return {
        "burst": injector.bursts().collect(),
        "spike": injector.spikes().collect(),
        "away": injector.away().collect(),
    }


def test_all_patterns_use_existing_merchants_and_dates_with_new_ids(planted):
    for rows, case_count in zip(planted.values(), (176, 301, 226)):
        assert {row.case_no for row in rows} == set(range(1, case_count + 1))
        assert {row.merchant_id for row in rows} == {-4, 0, 11} and {
            row.is_fraud for row in rows
        } == {1}
        assert {(row.txn_ts - START).days for row in rows} == {0, 1, 2}
    ids = [row.txn_id for rows in planted.values() for row in rows]
    assert len({5, 9, *ids}) == len(ids) + 2


def test_bursts_are_rapid_small_payments_by_one_customer(planted):
    rows_by_case = defaultdict(list)
    for row in sorted(planted["burst"]):
        rows_by_case[row.case_no].append(row)
    assert {len(rows) for rows in rows_by_case.values()} == {4, 5, 6, 7, 8}
    for rows in rows_by_case.values():
        assert (
            rows[0].txn_ts.minute == 0 and len({row.customer_id for row in rows}) == 1
        )
        for step, row in enumerate(rows):
            assert (
                row.step_no == step
                and 1 <= row.amount <= 15
                and row.city == PROFILES[row.customer_id][1]
            )
            assert row.txn_ts - rows[0].txn_ts in [
                timedelta(minutes=step * interval) for interval in (1, 2, 3)
            ]


def test_spikes_are_large_night_payments_in_home_city(planted):
    assert {row.txn_ts.hour for row in planted["spike"]} == {1, 2, 3, 4, 23}
    for row in planted["spike"]:
        _, home_city, baseline_spend, *_ = PROFILES[row.customer_id]
        assert (
            8 * baseline_spend <= row.amount <= 20 * baseline_spend
            and row.city == home_city
        )


def test_away_payments_exceed_baseline_spend_outside_home_city(planted):
    assert all(
        2 <= row.amount / PROFILES[row.customer_id][2] <= 6 for row in planted["away"]
    )
    cities = {row[1] for row in CUSTOMERS}
    city_pairs = {(PROFILES[row.customer_id][1], row.city) for row in planted["away"]}
    assert city_pairs == {
        (home_city, city) for home_city in cities for city in cities - {home_city}
    }


def test_injection_is_independent_of_row_order_and_partitioning(
    spark, planted, small_slices
):
    assert sorted(
        make_injector(spark, CUSTOMERS[::-1], partitions=5).away().collect()
    ) == sorted(planted["away"])


def test_injection_handles_extreme_amounts_and_ids_with_single_city(spark):
    injector = make_injector(
        spark,
        [(1, "Alderby", Decimal("-99999999.99"), "", "")],
        ids=(-(2**63), 2**63 - 1),
    )
    (spike,) = injector.spikes().collect()
    assert (
        spike.amount == Decimal("-99999999.99") and -(2**63) < spike.txn_id < 2**63 - 1
    )
    assert injector.away().isEmpty()


def test_appended_table_is_exported_in_time_order(spark, awkward_dir, tmp_path):
    combined_df = injection.append_injected_patterns(spark, awkward_dir, str(tmp_path))
    exported_df = read_csv(
        spark,
        str(tmp_path / "injected/transactions"),
        schemas.TRANSACTIONS,
        numbered=True,
    )
    rows = collect_sorted_rows(combined_df)
    assert_same_rows(
        collect_sorted_rows(exported_df), [(*row[:7], row[-1]) for row in rows]
    )
    assert [row[:7] for row in rows if row[7] == "stored"] == collect_sorted_rows(
        Tables(spark, awkward_dir).transactions
    )
    jobs = {
        "burst": injection.inject_bursts,
        "spike": injection.inject_spikes,
        "away": injection.inject_away,
    }
    for origin, job in jobs.items():
        standalone_rows = collect_sorted_rows(
            job(spark, awkward_dir).select(*schemas.TRANSACTIONS.names)
        )
        assert (
            standalone_rows
            and [row[:7] for row in rows if row[7] == origin] == standalone_rows
        )


def test_recall_matches_reference_sql_over_combined_history(spark, awkward_dir):
    result = injection.injected_pattern_recall(spark, awkward_dir).toArrow()
    conn = connect(awkward_dir)
    conn.register("planted", result)
    history_sql = f"(FROM card_transactions UNION ALL SELECT {', '.join(schemas.TRANSACTIONS.names)} FROM planted)"
    expected = conn.sql(
        f"""SELECT txn_id, s.fraud_probability, s.decision, avg((s.decision = 'Fraud')::INT) OVER pattern,
                   count(DISTINCT if(s.decision = 'Fraud', case_no, NULL)) OVER pattern / max(case_no) OVER pattern
            FROM ({scored(build_features_sql(history_sql), "txn_id")}) s JOIN planted USING (txn_id)
            WINDOW pattern AS (PARTITION BY origin)"""
    )
    actual = conn.sql(
        "SELECT txn_id, fraud_probability, decision, payment_recall, case_recall FROM planted"
    )
    assert len(result) > 30
    assert_same_rows(actual.fetchall(), expected.fetchall())
