"""Parse and validate JSON scoring requests and derive their model features.

Every step maps one row to one row and preserves the caller's other columns, so the same code works
for batch and streaming, and an invalid request only affects its own row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import behaviour, json_fields
from txnrisk.functions.arrays import true_condition_names, with_columns_evaluated_once
from txnrisk.functions.time import MINUTE, epoch_micros

RISK_PROFILES = ("low", "medium", "high")

# Required transaction and customer fields. In a request, customer fields are prefixed with 'customer_'.
TRANSACTION_FIELDS = ("amount", "timestamp", "merchant_category", "city")
CUSTOMER_FIELDS = ("home_city", "avg_spend", "favorite_category", "risk_profile")

# Maps each output column to its source JSON field and parser.
PARSED_COLUMNS = {
    "amount": ("amount", json_fields.number),
    "txn_ts": ("timestamp", json_fields.wall_clock),
    "txn_offset_minutes": ("timestamp", json_fields.offset_minutes),
    "merchant_category": ("merchant_category", json_fields.text),
    "city": ("city", json_fields.text),
    "customer_home_city": ("customer_home_city", json_fields.text),
    "customer_avg_spend": ("customer_avg_spend", json_fields.number),
    "customer_favorite_category": ("customer_favorite_category", json_fields.text),
    "customer_risk_profile": ("customer_risk_profile", json_fields.text),
    "customer_rolling_avg_amount": ("customer_rolling_avg_amount", json_fields.number),
    "txns_last_24h": ("txns_last_24h", json_fields.whole_number),
    "txns_last_1h": ("txns_last_1h", json_fields.whole_number),
    "previous_txn_ts": ("previous_txn_timestamp", json_fields.wall_clock),
    "previous_offset_minutes": ("previous_txn_timestamp", json_fields.offset_minutes),
}
_TEXT_FIELDS = [
    field for field, parser in PARSED_COLUMNS.values() if parser is json_fields.text
]
_NON_TEXT_FIELDS = sorted(
    {field for field, _ in PARSED_COLUMNS.values()} - set(_TEXT_FIELDS)
)
# Omitted counts default to 1, which counts only the current transaction.
_FIELD_DEFAULTS = {"txns_last_24h": 1, "txns_last_1h": 1}


def check_transaction_records(requests: DataFrame) -> DataFrame:
    """Validate that each request has the required transaction fields and a non-negative amount."""
    is_valid = json_fields.number(_field("amount")) >= 0
    return _validate_record(
        requests, {name: name for name in TRANSACTION_FIELDS}, is_valid, "bad_amount"
    )


def check_customer_records(requests: DataFrame) -> DataFrame:
    """Validate that each request has the required customer fields and a null or non-negative average spend."""
    is_valid = ~_is_non_null("customer_avg_spend") | (
        json_fields.number(_field("customer_avg_spend")) >= 0
    )
    return _validate_record(
        requests,
        {name: f"customer_{name}" for name in CUSTOMER_FIELDS},
        is_valid,
        "bad_avg_spend",
    )


def parse(requests: DataFrame) -> DataFrame:
    """Replace ``request_body`` with ``is_object``, the ``PARSED_COLUMNS`` and an ``errors`` array.

    ``errors`` lists the JSON fields that fail validation, or only 'body' if the body is not a JSON object.
    """
    is_object = F.isnotnull("_fields")
    parsed_cols = {
        column: (
            parser(_field(field), F.col("_repeats")[field])
            if field in _TEXT_FIELDS
            else parser(_field(field))
        )
        for column, (field, parser) in PARSED_COLUMNS.items()
    }
    for column, default in _FIELD_DEFAULTS.items():
        parsed_cols[column] = F.when(
            is_object & ~_is_present(column), default
        ).otherwise(parsed_cols[column])
    extracted_df = _parse_bodies(requests, _NON_TEXT_FIELDS, _TEXT_FIELDS)
    typed_df = with_columns_evaluated_once(
        extracted_df, {"is_object": is_object, **parsed_cols}
    )

    violations = {
        field: ~rule.eqNullSafe(True) for field, rule in _field_rules().items()
    }
    errors = F.when(F.col("is_object"), true_condition_names(violations)).otherwise(
        F.array(F.lit("body"))
    )
    return with_columns_evaluated_once(typed_df, {"errors": errors}).drop(
        "_fields", "_repeats", "_names"
    )


def is_accepted() -> Column:
    return F.size("errors") == 0


def with_features(parsed_df: DataFrame) -> DataFrame:
    """Add the model's numeric and categorical features, using the history supplied in each request."""
    baseline = behaviour.request_baseline(
        F.col("customer_rolling_avg_amount"), F.col("customer_avg_spend")
    )
    baseline_df = parsed_df.withColumns(
        {"customer_rolling_avg_amount": baseline, "txn_hour": F.hour("txn_ts")}
    )
    return baseline_df.withColumns(
        {
            "txn_day_of_week": behaviour.day_of_week("txn_ts"),
            "is_away_from_home_city": behaviour.request_mismatch_flag(
                "city", "customer_home_city"
            ),
            "is_unusual_category": behaviour.request_mismatch_flag(
                "merchant_category", "customer_favorite_category"
            ),
            "amount_vs_own_avg_ratio": behaviour.request_ratio(
                F.col("amount"), F.col("customer_rolling_avg_amount")
            ),
            "minutes_since_last_txn": behaviour.minutes_since(*_utc_micros()),
            "is_odd_hour": behaviour.is_odd_hour(F.col("txn_hour")),
            "favorite_category": F.col("customer_favorite_category"),
            "risk_profile": F.col("customer_risk_profile"),
        }
    )


def _field_rules() -> dict[str, Column]:
    """Return the validation rule for each JSON field, expressed over the parsed columns."""
    current_micros, previous_micros = _utc_micros()
    same_tz_awareness = F.isnull("txn_offset_minutes") == F.isnull(
        "previous_offset_minutes"
    )
    is_previous_valid = F.isnotnull("previous_txn_ts") & (
        F.isnull("txn_ts") | (same_tz_awareness & (previous_micros <= current_micros))
    )
    rolling_avg_field = "customer_rolling_avg_amount"
    return {
        "amount": F.col("amount") > 0,
        "timestamp": F.isnotnull("txn_ts"),
        "merchant_category": F.isnotnull("merchant_category"),
        "city": F.isnotnull("city"),
        "customer_home_city": F.isnotnull("customer_home_city"),
        "customer_avg_spend": F.col("customer_avg_spend") >= 0,
        "customer_favorite_category": F.isnotnull("customer_favorite_category"),
        "customer_risk_profile": F.col("customer_risk_profile").isin(*RISK_PROFILES),
        rolling_avg_field: ~_is_non_null(rolling_avg_field)
        | F.isnotnull(rolling_avg_field),
        "txns_last_24h": F.col("txns_last_24h") >= 0,
        "txns_last_1h": F.col("txns_last_1h") >= 0,
        "previous_txn_timestamp": ~_is_non_null("previous_txn_timestamp")
        | is_previous_valid,
    }


def _utc_micros() -> tuple[Column, Column]:
    """Return the current and previous transaction times in epoch microseconds, with UTC offsets applied."""

    def to_utc_micros(time_col: str, offset_col: str) -> Column:
        return (
            epoch_micros(time_col)
            - F.coalesce(F.col(offset_col), F.lit(0)).cast("long") * MINUTE
        )

    return to_utc_micros("txn_ts", "txn_offset_minutes"), to_utc_micros(
        "previous_txn_ts", "previous_offset_minutes"
    )


def _validate_record(
    requests: DataFrame, fields: Mapping[str, str], is_valid: Column, error_code: str
) -> DataFrame:
    missing_fields = true_condition_names(
        {name: ~_is_present(field) for name, field in fields.items()}
    )
    problem = F.when(F.size("missing_fields") > 0, "missing_fields").when(
        ~is_valid.eqNullSafe(True), error_code
    )
    return (
        _parse_bodies(requests, list(fields.values()))
        .withColumn("missing_fields", missing_fields)
        .withColumn("problem", problem)
        .select(
            "request_id",
            F.isnull("problem").alias("accepted"),
            "problem",
            "missing_fields",
        )
    )


def _parse_bodies(
    requests: DataFrame, raw_fields: Sequence[str], text_fields: Sequence[str] = ()
) -> DataFrame:
    body = F.col("request_body")
    json_keys = F.col("_names")
    with_keys_df = requests.withColumn("_names", F.json_object_keys(body))
    count_fields = [name for name in raw_fields if name in _FIELD_DEFAULTS]
    extracted_cols = {
        "_fields": json_fields.parse_object_fields(
            body, json_keys, raw_fields, text_fields, exact=count_fields
        )
    }
    if text_fields:
        has_duplicate_keys = F.size(F.array_distinct(json_keys)) < F.size(json_keys)
        extracted_cols["_repeats"] = F.when(
            has_duplicate_keys,
            json_fields.parse_object_fields(body, json_keys, text_fields),
        )
    return with_columns_evaluated_once(with_keys_df, extracted_cols).drop(
        "request_body"
    )


def _field(name: str) -> Column:
    return F.col("_fields")[name]


def _is_present(name: str) -> Column:
    """Check whether the body is a JSON object containing the field, even if its value is null."""
    return (F.isnotnull("_fields") & F.array_contains("_names", name)).eqNullSafe(True)


def _is_non_null(name: str) -> Column:
    """Check whether the field is present and not null."""
    return _field(name).isNotNull()
