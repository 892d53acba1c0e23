"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from txnrisk.schemas import DOUBLE, LABEL, LONG, build_schema
from txnrisk.sources.tables import create_local_dataframe

# Sentinel that omits a field from a request body.
ABSENT = object()
# Base timestamp for test data; falls on a Sunday.
START = datetime(2025, 2, 2)


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def payment(
    txn_id, time=START, amount="10.00", customer=1, merchant=1, city="Alderby", label=0
) -> tuple:
    """Build a row for the transactions table."""
    return txn_id, customer, merchant, amount and Decimal(amount), time, city, label


def request_body(**overrides) -> str:
    """Build a JSON scoring request from valid defaults and the given field overrides."""
    defaults = {
        "amount": 20.0,
        "timestamp": "2025-04-06T10:30:00",
        "merchant_category": "dining",
        "city": "Alderby",
        "customer_home_city": "Alderby",
        "customer_avg_spend": 40.0,
        "customer_favorite_category": "dining",
        "customer_risk_profile": "low",
    }
    return json.dumps(
        {
            name: value
            for name, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def make_feature_vectors(
    spark: SparkSession, points, frauds: int | None = None
) -> DataFrame:
    """Build feature vectors with sequential IDs, labelling the first ``frauds`` rows (default: all) as fraud."""
    rows = [
        (txn_id, int(frauds is None or txn_id < frauds), list(point))
        for txn_id, point in enumerate(points)
    ]
    return create_local_dataframe(
        spark,
        rows,
        build_schema(txn_id=LONG, is_fraud=LABEL, features=ArrayType(DOUBLE)),
    )


def write_table(folder: Path, name: str, rows: list[tuple], schema: StructType) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        folder / f"{name}.parquet",
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically by content."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    mismatches = [
        (left, right)
        for left, right in zip(_sort_rows(actual), _sort_rows(expected))
        if not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first as {mismatches[0]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
