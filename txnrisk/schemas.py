"""Schema definitions for the input tables and the feature table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
LABEL = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def max_length(column: str) -> int:
    """Return the maximum length, in characters, of a stored string column."""
    return 10 if column == "risk_profile" else 50


def csv_header(column: str) -> str:
    """Return the CSV header name for a table column."""
    return "timestamp" if column == "txn_ts" else column


CUSTOMERS = build_schema(
    customer_id=LONG,
    home_city=TEXT,
    avg_spend=MONEY,
    favorite_category=TEXT,
    risk_profile=TEXT,
)
MERCHANTS = build_schema(merchant_id=LONG, merchant_category=TEXT, city=TEXT)
TRANSACTIONS = build_schema(
    txn_id=LONG,
    customer_id=LONG,
    merchant_id=LONG,
    amount=MONEY,
    txn_ts=TIME,
    city=TEXT,
    is_fraud=LABEL,
)
# Target table schema for each kind of CSV file, in load order.
CSV_SCHEMAS = {
    "customers": CUSTOMERS,
    "merchants": MERCHANTS,
    "transactions": TRANSACTIONS,
}

FEED = StructType(
    build_schema(message_id=LONG, sent_at=TIME).fields + TRANSACTIONS.fields
)
CSV_LINES = build_schema(
    line_id=LONG, file_name=TEXT, file_kind=TEXT, line_no=LONG, line_text=TEXT
)
REQUESTS = build_schema(request_id=LONG, received_at=TIME, request_body=TEXT)
SCORE_LOG = build_schema(
    score_id=LONG, txn_id=LONG, model_name=TEXT, score=DOUBLE, scored_at=TIME
)
LOGINS = build_schema(
    login_id=LONG, customer_id=LONG, device_id=TEXT, ip_address=TEXT, login_ts=TIME
)
EVENTS = build_schema(event_id=LONG, ts=TIME, user_id=LONG, value=DOUBLE)

TREE_NODE = build_schema(
    node_no=INT,
    feature=TEXT,
    cut=DOUBLE,
    left_no=INT,
    right_no=INT,
    leaf_value=DOUBLE,
    cover=LONG,
)
MODEL_TREES = build_schema(tree_id=LONG, nodes=ArrayType(TREE_NODE))
MODEL_MANIFEST = build_schema(
    bundle_name=TEXT,
    model_columns=ArrayType(TEXT),
    base_margin=DOUBLE,
    threshold=DOUBLE,
)

FEATURES = build_schema(
    txn_id=LONG,
    customer_id=LONG,
    merchant_id=LONG,
    amount=MONEY,
    txn_ts=TIME,
    txn_hour=INT,
    txn_day_of_week=INT,
    city=TEXT,
    home_city=TEXT,
    is_away_from_home_city=INT,
    merchant_category=TEXT,
    favorite_category=TEXT,
    is_unusual_category=INT,
    risk_profile=TEXT,
    txns_last_24h=LONG,
    txns_last_1h=LONG,
    customer_rolling_avg_amount=DOUBLE,
    amount_vs_own_avg_ratio=DOUBLE,
    minutes_since_last_txn=DOUBLE,
    is_odd_hour=INT,
    is_fraud=LABEL,
)

# Numeric features, in model input order.
NUMERIC_FEATURES = (
    "amount",
    "txn_hour",
    "txn_day_of_week",
    "is_away_from_home_city",
    "is_unusual_category",
    "txns_last_24h",
    "txns_last_1h",
    "customer_rolling_avg_amount",
    "amount_vs_own_avg_ratio",
    "minutes_since_last_txn",
    "is_odd_hour",
)
# Categorical features to one-hot encode, in model input order.
CATEGORICAL_FEATURES = ("merchant_category", "favorite_category", "risk_profile")
