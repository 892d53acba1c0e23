"""Jobs that deduplicate and validate scoring requests and convert them to model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.ml.bundle import load_columns
from txnrisk.ml.layout import encode
from txnrisk.operators import requests
from txnrisk.plans.run import Run
from txnrisk.schemas import NUMERIC_FEATURES


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's transaction record for required fields and a non-negative amount."""
    return requests.check_transaction_records(Run(spark, data_dir).requests())


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's customer record for required fields and a non-negative average spend."""
    return requests.check_customer_records(Run(spark, data_dir).requests())


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON bodies into typed columns and apply defaults, without failing on malformed input."""
    return requests.parse(Run(spark, data_dir).requests()).select(
        "request_id", "is_object", *requests.PARSED_COLUMNS
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all validation rules and list each request's invalid fields."""
    parsed_df = requests.parse(Run(spark, data_dir).requests())
    return parsed_df.select(
        "request_id", requests.is_accepted().alias("accepted"), "errors"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the numeric features of each accepted request from the caller-supplied history."""
    return (
        Run(spark, data_dir).request_features().select("request_id", *NUMERIC_FEATURES)
    )


def align_request_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode each accepted request as a feature vector in the model's column order."""
    model_columns = load_columns(spark, model_dir or data_dir)
    return (
        Run(spark, data_dir)
        .request_features()
        .select("request_id", encode(model_columns).alias("features"))
    )
