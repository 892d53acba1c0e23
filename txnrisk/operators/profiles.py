"""Derive customer profiles from payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.arrays import true_condition_names
from txnrisk.functions.labels import is_fraud
from txnrisk.functions.numbers import cents, from_cents, rounded_quotient
from txnrisk.operators.joins import lookup_join
from txnrisk.schemas import CUSTOMERS, MONEY


def derive_profiles(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Derive each customer's most frequent city and category and mean amount from eligible payments.

    Frauds, refunds and zero amounts are excluded, and customers with no eligible payments keep their declared
    values. Ties go to the first value in code point order. ``n_txns`` counts the eligible payments, and
    ``changed_columns`` lists the columns that differ from the declared profile.
    """
    eligible = transactions.filter((F.col("amount") > 0) & ~is_fraud())
    enriched = lookup_join(
        eligible,
        merchants.select("merchant_id", "merchant_category"),
        "merchant_id",
        "left",
    )
    unpivoted = enriched.unpivot(
        ["customer_id", "amount"], ["city", "merchant_category"], "source", "value"
    )
    counts = unpivoted.groupBy("customer_id", "source", "value").agg(
        F.count("*").alias("payments"), F.sum(cents("amount")).alias("cents")
    )

    def when_source(source: str, column: Column) -> Column:
        return F.when((F.col("source") == source) & F.isnotnull("value"), column)

    def most_frequent(source: str) -> Column:
        return F.min(when_source(source, F.struct(-F.col("payments"), "value")))[
            "value"
        ]

    n_txns, total_cents = (
        F.sum(when_source("city", F.col(name))) for name in ("payments", "cents")
    )
    profile_exprs = {
        "home_city": most_frequent("city"),
        "avg_spend": from_cents(
            rounded_quotient(total_cents, n_txns, places=0).cast("long")
        ).cast(MONEY),
        "favorite_category": most_frequent("merchant_category"),
    }
    observed = F.struct(
        *[value.alias(name) for name, value in profile_exprs.items()]
    ).alias("observed")
    joined = customers.join(
        counts.groupBy("customer_id").agg(observed, n_txns.alias("n_txns")),
        "customer_id",
        "left",
    )
    observed_cols = {name: F.col("observed")[name] for name in profile_exprs}
    return joined.select(
        *[
            (
                F.coalesce(observed_cols[name], name).alias(name)
                if name in observed_cols
                else name
            )
            for name in CUSTOMERS.names
        ],
        F.coalesce("n_txns", F.lit(0)).alias("n_txns"),
        true_condition_names(
            {name: value != F.col(name) for name, value in observed_cols.items()}
        ).alias("changed_columns"),
    )
