"""Tests for loading CSV files from disk and lossless export. The invalid lines are synthetic test data."""

from datetime import datetime
from decimal import Decimal
from itertools import accumulate

import pytest

from tests.support import at, payment, collect_sorted_rows, write_table
from txnrisk import schemas
from txnrisk.plans import loading
from txnrisk.sources.csv_files import read_csv, read_csv_batch, write_csv
from txnrisk.sources.tables import Tables, create_local_dataframe

TRANSACTION_LINES = {
    "1,1,1,45.125" + "0" * 60 + ',2025-01-01 10:00:00.25," Quay ""3"", West",0': None,
    '2,1,1,"-0.005",2025-01-01 10:00:00,"",1': None,
    "3,1,1,5,2025-01-01 10:00:00,Alderby": "malformed",
    '4,1,1,5,2025-01-01 10:00:00,Al"der"by,0': "malformed",
    "": "malformed",
    "5,1,1,x,2025-01-01 10:00:00,,0": "null_value",
    "6,1,1.0,5,2025-01-01 10:00:00," + "x" * 51 + ",0": "bad_value",
    "7,1,1,1e3,2025-01-01 10:00:00,Alderby,0": "bad_value",
    "8,1,1,5,2025-04-31 10:00:00,Alderby,0": "bad_value",
    "١,1,1,5,2025-01-01 10:00:00,Alderby,0": "bad_value",
    "1,1,1,5,2025-01-01 10:00:00," + "x" * 51 + ",0": "too_long",
    "01,9,1,5,2025-01-01 10:00:00,Alderby,0": "duplicate_key",
    "10,9,9,5,2025-01-01 10:00:00,Alderby,0": "unknown_customer",
    "11,1,9,5,2025-01-01 10:00:00,Alderby,0": "unknown_merchant",
    '12,1,1,5,2025-01-01 10:00:00,"Alderby,0': "malformed",
}


@pytest.fixture
def delivery(tmp_path):
    files = {
        "customers.csv": ["1,Alderby,50,dining,low"],
        "more_customers.csv": ["2,Alderby,50,dining,low", "3,Alderby,,dining,low"],
        "merchants.csv": ["1,dining,Alderby"],
        "transactions/a.csv": list(TRANSACTION_LINES),
        "transactions/b.csv": ["20,2,1,5,2025-01-01 10:00:00,Alderby,0"],
        "transactions/c.csv": ["21,1,1,5,2025-01-01 10:00:00,Alderby,0"],
    }
    (tmp_path / "in/transactions").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes("\r\n".join(["header", *lines]).encode())
    return str(tmp_path / "in")


def test_invalid_lines_are_quarantined_with_first_validation_error(
    spark, delivery, tmp_path
):
    loading.csv_load_quarantine(spark, delivery, str(tmp_path))

    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined_lines.parquet"))
    expected = [
        (line_no, *line)
        for line_no, line in enumerate(TRANSACTION_LINES.items(), 2)
        if line[1]
    ]
    transaction_lines_df = quarantine_df.filter("file_kind = 'transactions'").select(
        "line_no", "line_text", "reason"
    )
    assert sorted(transaction_lines_df.collect()) == expected
    assert collect_sorted_rows(
        Tables(spark, str(tmp_path)).transactions.filter("txn_id < 20")
    ) == [
        (
            1,
            1,
            1,
            Decimal("45.13"),
            datetime(2025, 1, 1, 10, 0, 0, 250000),
            ' Quay "3", West',
            0,
        ),
        (2, 1, 1, Decimal("-0.01"), datetime(2025, 1, 1, 10), "", 1),
    ]


def test_strict_load_rejects_entire_files_and_overwrites_existing_tables(
    spark, delivery, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    tables.store(
        "card_transactions",
        create_local_dataframe(spark, [payment(99)], schemas.TRANSACTIONS),
    )

    report_df = loading.csv_load_strict(spark, delivery, str(tmp_path))

    rejected_files = {
        row.file_name for row in report_df.filter("load_status = 'refused'").collect()
    }
    assert rejected_files == {
        "more_customers.csv",
        "transactions/a.csv",
        "transactions/b.csv",
    }
    assert collect_sorted_rows(tables.customers.select("customer_id")) == [(1,)]
    assert collect_sorted_rows(tables.transactions.select("txn_id")) == [(21,)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    for name in ("a", "b"):
        (tmp_path / f"merchants_{name}.csv").write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 201))
        )
    lines = read_csv_batch(spark, str(tmp_path)).records.orderBy("line_id").collect()
    assert [(line.line_id, line.line_no, line.line_text) for line in lines] == [
        (offset + line_no, line_no, f"{name}{line_no}")
        for offset, name in ((0, "a"), (200, "b"))
        for line_no in range(1, 201)
    ]


def test_csv_round_trip_preserves_values_and_order(spark, tmp_path):
    cities = [
        "",
        " ",
        '""',
        '"',
        " a\t",
        "a,b",
        "\\",
        '\\"',
        "#1",
        "null",
        "two\nlines",
        "a\r\nb",
        "Вельд\xa0",
        "'",
    ]
    rows = [
        payment(-i, at(days=35, hours=2.5, microseconds=i), "-0.10", city=city)
        for i, city in enumerate(cities)
    ]
    write_csv(
        create_local_dataframe(spark, rows[::-1], schemas.TRANSACTIONS),
        str(tmp_path / "out"),
        ["txn_ts", "txn_id"],
    )
    loaded_df = read_csv(
        spark, str(tmp_path / "out"), schemas.TRANSACTIONS, numbered=True
    )
    assert sorted(collect_sorted_rows(loaded_df), key=lambda row: row[-1]) == [
        (*row, i) for i, row in enumerate(rows, 1)
    ]


def test_export_and_reload_preserves_tables(spark, awkward_dir, tmp_path):
    loading.csv_export(spark, awkward_dir, str(tmp_path))
    assert loading.csv_load_quarantine(
        spark, str(tmp_path / "csv"), str(tmp_path)
    ).isEmpty()
    for kind in schemas.CSV_SCHEMAS:
        loaded_df, original_df = (
            getattr(Tables(spark, folder), kind)
            for folder in (str(tmp_path), awkward_dir)
        )
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(original_df)


def test_export_and_reload_preserves_embedded_line_breaks(spark, tmp_path):
    cities = ["two\nlines", "\n", "a\r\nb", "end\r", "\rstart", '"\n"', 'a,"\n\n,b']
    write_table(
        tmp_path,
        "card_customers",
        [(1, cities[0], Decimal(5), "dining", "low\n")],
        schemas.CUSTOMERS,
    )
    write_table(
        tmp_path,
        "card_merchants",
        [(i, "dining", city) for i, city in enumerate(cities)],
        schemas.MERCHANTS,
    )
    payments = [payment(i, city=city) for i, city in enumerate(cities)]
    write_table(tmp_path, "card_transactions", payments, schemas.TRANSACTIONS)
    loading.csv_export(spark, str(tmp_path), str(tmp_path))

    assert (
        loading.csv_folder_load(spark, str(tmp_path / "csv"), str(tmp_path / "once"))
        .filter("reason > ''")
        .isEmpty()
    )
    assert loading.csv_load_quarantine(
        spark, str(tmp_path / "once/csv"), str(tmp_path / "twice")
    ).isEmpty()

    for kind in schemas.CSV_SCHEMAS:
        loaded_df, original_df = (
            getattr(Tables(spark, str(folder)), kind)
            for folder in (tmp_path / "twice", tmp_path)
        )
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(original_df)


def test_multiline_records_span_splits_and_unclosed_quote_consumes_remaining_lines(
    spark, tmp_path, configure, small_slices
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    filler = '\nsaid ""so"", twice' * 300
    records = {
        '1,dining,"Upper\nAlderby"': (None, 1, "Upper\nAlderby"),
        f'2,"long{filler}","short\ntext"': ("too_long", None, None),
        f'3,"long{filler}",x,"one field too many{filler}"': ("malformed", None, None),
        f'"4{filler}",dining,Alderby': ("bad_value", None, None),
        "5,dining,Alderby": (None, 5, "Alderby"),
        '6,dining,"Alderby\n7,dining,Alderby': ("malformed", None, None),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/merchants 100%+.csv").write_text(
        "\n".join(['"head\ner"', *records, ""])
    )

    report = sorted(
        loading.csv_folder_load(spark, str(tmp_path / "in"), str(tmp_path)).collect()
    )

    start_lines = accumulate([record.count("\n") + 1 for record in records], initial=3)
    numbered_outcomes = enumerate(zip(start_lines, records.values()), 2)
    assert report == [
        ("merchants 100%+.csv", record_no, start_line, *outcome)
        for record_no, (start_line, outcome) in numbered_outcomes
    ]
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantined_lines.parquet"))
        .orderBy("line_no")
        .collect()
    )
    assert "\n".join(row.line_text for row in quarantined_rows) == "\n".join(
        text for text, (reason, *_) in records.items() if reason
    )
