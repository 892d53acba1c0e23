"""Model scoring for stored payments and incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.labels import FRAUD, decision
from txnrisk.functions.numbers import money_sum, round_binary, sigmoid
from txnrisk.ml.bundle import ModelBundle
from txnrisk.ml.fitting import LinearModel
from txnrisk.ml.layout import encode
from txnrisk.ml.trees import TreeModel
from txnrisk.operators import requests

# Number of decimal places for the probability and threshold in a response.
RESPONSE_DECIMALS = 4


def with_probability(df: DataFrame, model: TreeModel | LinearModel) -> DataFrame:
    """Add ``margin`` and ``fraud_probability`` to rows with a ``features`` vector."""
    return df.withColumn("margin", model.margin("features")).withColumn(
        "fraud_probability", sigmoid(F.col("margin"))
    )


def score(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``features``, ``margin``, ``fraud_probability`` and ``decision`` to rows with named feature columns."""
    scored = with_probability(
        df.withColumn("features", encode(bundle.model.columns)), bundle.model
    )
    return scored.withColumn(
        "decision", decision(F.col("fraud_probability"), bundle.threshold)
    )


def score_raw_requests(raw_requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return every request with its validation ``errors`` and, if valid, its unrounded probability and decision."""
    return score_parsed_requests(requests.parse(raw_requests), bundle)


def score_parsed_requests(parsed_requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score requests whose bodies are already parsed. See ``score_raw_requests`` for the output."""
    scored = score(requests.with_features(parsed_requests), bundle)
    result_cols = [
        F.when(requests.is_accepted(), F.col(name)).alias(name)
        for name in ("fraud_probability", "decision")
    ]
    return scored.select("request_id", "received_at", "errors", *result_cols)


def replies(scored_requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Build a response for every request; rejected ones get only their errors. Rounding happens after the decision."""
    return scored_requests.withColumns(
        {
            "accepted": requests.is_accepted(),
            "fraud_probability": round_binary(
                F.col("fraud_probability"), RESPONSE_DECIMALS
            ),
            "threshold_used": F.when(
                requests.is_accepted(), round(bundle.threshold, RESPONSE_DECIMALS)
            ),
        }
    )


def build_responses(scored_requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Build the responses for accepted requests."""
    responses = replies(scored_requests.filter(requests.is_accepted()), bundle)
    return responses.select(
        "request_id", "received_at", "fraud_probability", "decision", "threshold_used"
    )


def get_rejected_requests(scored_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with the fields that failed validation."""
    return scored_requests.filter(~requests.is_accepted()).select(
        "request_id", "received_at", "errors"
    )


def build_review_queue(scored: DataFrame, cases_per_day: int) -> DataFrame:
    """Return the top customers for each day, ranked by their highest-scoring flagged payment.

    Spark applies the per-day limit before the shuffle, so a high-volume day is not ranked in a single task.
    """
    cases = (
        scored.filter(F.col("decision") == FRAUD)
        .groupBy(F.to_date("txn_ts").alias("txn_date"), "customer_id")
        .agg(
            F.count("*").alias("n_alerts"),
            money_sum("amount").alias("alert_amount"),
            F.min(
                F.struct(
                    (-F.col("margin")).alias("safety"), "txn_id", "fraud_probability"
                )
            ).alias("top"),
        )
    )
    daily_rank = F.row_number().over(
        Window.partitionBy("txn_date").orderBy("top.safety", "customer_id")
    )
    return cases.select(
        "txn_date",
        daily_rank.alias("queue_no"),
        "customer_id",
        "n_alerts",
        "alert_amount",
        F.col("top.txn_id").alias("top_txn_id"),
        F.col("top.fraud_probability").alias("top_probability"),
    ).filter(F.col("queue_no") <= cases_per_day)
