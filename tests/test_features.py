"""Tests for feature computation, its query plan, and incremental updates."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, payment, collect_sorted_rows, write_table
from txnrisk import schemas
from txnrisk.operators import profiling
from txnrisk.operators.features import build_features
from txnrisk.plans.features import transaction_features
from txnrisk.plans.feed import feature_backfill, feed_upsert
from txnrisk.plans.run import Run
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.workspace import materialize

CUSTOMERS = [
    (1, "Alderby", Decimal("50.00"), "dining", "low"),
    (2, "Brackwater", Decimal("0.00"), "transit", "high"),
]
MERCHANTS = [(1, "chemist", "Alderby"), (2, "dining", "Corrin")]
PAYMENTS = [
    payment(1, at(hours=0), "100.00", merchant=2),
    payment(2, at(hours=1), "12.50", merchant=2),
    payment(3, at(hours=1), "37.50", city="alderby"),
    payment(4, at(hours=2, microseconds=1), "500.00", city="Brackwater", label=1),
    payment(5, at(hours=25), "65.00", merchant=2),
    payment(
        6, at(hours=29, minutes=59), "10.00", customer=2, city="Brackwater", label=1
    ),
    payment(7, at(hours=30), "26.75", customer=2, merchant=2, city="Brackwater"),
]


@pytest.fixture
def dimensions(spark):
    return create_local_dataframe(
        spark, CUSTOMERS, schemas.CUSTOMERS
    ), create_local_dataframe(spark, MERCHANTS, schemas.MERCHANTS)


@pytest.fixture
def features_of(spark, dimensions):
    return lambda payments: build_features(
        create_local_dataframe(spark, payments, schemas.TRANSACTIONS), *dimensions
    )


@pytest.fixture
def data_dir(tmp_path):
    write_table(tmp_path, "card_customers", CUSTOMERS, schemas.CUSTOMERS)
    write_table(tmp_path, "card_merchants", MERCHANTS, schemas.MERCHANTS)
    write_table(tmp_path, "card_transactions", PAYMENTS, schemas.TRANSACTIONS)
    return tmp_path


def test_features_handle_window_boundaries_ties_and_cold_starts(features_of):
    assert collect_sorted_rows(
        features_of(PAYMENTS).select("txn_id", *schemas.NUMERIC_FEATURES[1:])
    ) == [
        (1, 0, 0, 0, 0, 1, 1, 50.0, 2.0, 999999.0, 0),
        (2, 1, 0, 0, 0, 3, 3, 100.0, 0.13, 60.0, 1),
        (3, 1, 0, 1, 1, 3, 3, 56.25, 0.67, 0.0, 1),
        (4, 2, 0, 1, 1, 4, 1, 50.0, 10.0, 60.00000001666667, 1),
        (5, 1, 1, 0, 0, 4, 1, 162.5, 0.4, 1379.9999999833333, 1),
        (6, 5, 1, 0, 1, 1, 1, 0.0, None, 999999.0, 1),
        (7, 6, 1, 0, 1, 2, 2, 10.0, 2.68, 1.0, 0),
    ]


def test_class_means_skip_null_ratios(features_of):
    assert collect_sorted_rows(profiling.class_means(features_of(PAYMENTS))) == [
        (0, 5, 2.0, 1.18, 0.2, 0.6),
        (1, 2, 1.0, 10.0, 0.5, 1.0),
    ]


def test_later_and_orphaned_payments_do_not_affect_existing_features(features_of):
    extra_payments = [
        payment(8, at(hours=26), "999.00"),
        payment(9, at(minutes=5), merchant=404),
        payment(10, customer=404),
    ]
    assert collect_sorted_rows(
        features_of(extra_payments + PAYMENTS).filter("txn_id != 8")
    ) == collect_sorted_rows(features_of(PAYMENTS))


def test_windows_and_customer_join_share_one_shuffle(
    spark, awkward_dir, small_slices, no_broadcast, capsys
):
    Run(spark, awkward_dir).derive_features().explain()
    plan = capsys.readouterr().out.splitlines()
    shuffles = [
        line for line in plan if "Exchange hashpartitioning(customer_id" in line
    ]
    # Expect one shuffle per input: payments, customers and the slice totals for skewed customers.
    assert sum("_slice" in line for line in shuffles) == 3


def test_feed_upsert_is_idempotent(spark, data_dir):
    feed_rows = [
        payment(1, amount="7.00"),
        payment(1, amount=None),
        payment(8),
        payment(9, customer=404),
        PAYMENTS[1],
    ]
    write_table(
        data_dir,
        "txn_feed",
        [(i, at(days=i), *row) for i, row in enumerate(feed_rows)] * 2,
        schemas.FEED,
    )
    run = Run(spark, str(data_dir), str(data_dir / "output"))

    first_result = collect_sorted_rows(
        feed_upsert(spark, str(data_dir), run.outputs.folder)
    )
    second_result = collect_sorted_rows(
        feed_upsert(spark, str(data_dir), run.outputs.folder)
    )

    assert {row[0]: row[-1] for row in first_result if row[-1] != "unchanged"} == {
        1: "updated",
        8: "inserted",
    }
    assert second_result == [(*row[:-1], "unchanged") for row in first_result]
    quarantine_df = spark.read.parquet(run.path("quarantined_messages.parquet"))
    assert collect_sorted_rows(quarantine_df.select("message_id", "reason")) == [
        (1, "null_value"),
        (3, "unknown_customer"),
    ]


def test_backfill_overwrites_only_requested_dates(spark, data_dir, features_of):
    output_dir = str(data_dir / "output")
    monday = date(2025, 2, 3)
    original_rows = collect_sorted_rows(
        transaction_features(spark, str(data_dir), output_dir)
    )
    revised_payments = [
        payment(1, amount="1.00"),
        *PAYMENTS[1:6],
        payment(8, at(hours=47)),
    ]
    write_table(data_dir, "card_transactions", revised_payments, schemas.TRANSACTIONS)
    expected = [(*row, False) for row in original_rows[:4]] + [
        (*row, True) for row in collect_sorted_rows(features_of(revised_payments))[4:]
    ]

    for _ in range(2):
        assert (
            collect_sorted_rows(
                feature_backfill(
                    spark, str(data_dir), output_dir, first=monday, last=monday
                )
            )
            == expected
        )


def test_feature_table_is_rebuilt_only_when_input_changes(spark, data_dir, sample_dir):
    def get_row_count_and_version(source_dir) -> tuple[int, int]:
        run = Run(spark, str(source_dir), str(data_dir / "output"))
        assert (
            run.payments().count()
            == run.features().count()
            == run.stored_features().count()
        )
        return run.feature_table.read().count(), run.feature_table.storage.version()

    assert [
        get_row_count_and_version(source_dir)
        for source_dir in (sample_dir, data_dir, data_dir)
    ] == [(3000, 0), (7, 1), (7, 1)]
    write_table(
        data_dir, "card_transactions", [*PAYMENTS, payment(8)], schemas.TRANSACTIONS
    )
    assert get_row_count_and_version(data_dir) == (8, 2)


def test_backfill_does_not_mark_incomplete_table_as_up_to_date(spark, data_dir):
    output_dir = str(data_dir / "output")
    monday = date(2025, 2, 3)

    def backfill_and_read(*new_payments) -> tuple[int, int, bool]:
        write_table(
            data_dir,
            "card_transactions",
            [*PAYMENTS, *new_payments],
            schemas.TRANSACTIONS,
        )
        count_after_backfill = feature_backfill(
            spark, str(data_dir), output_dir, first=monday, last=monday
        ).count()
        run = Run(spark, str(data_dir), output_dir)
        version = run.feature_table.storage.version()
        return (
            count_after_backfill,
            run.stored_features().count(),
            run.feature_table.storage.version() > version,
        )

    assert backfill_and_read() == (7, 7, False)
    assert backfill_and_read(payment(8, at(hours=47))) == (8, 8, False)
    assert backfill_and_read(payment(8, at(hours=47)), payment(9, at(days=9))) == (
        8,
        9,
        True,
    )
