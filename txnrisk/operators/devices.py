"""Fraud signals from customers who log in from the same device or IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.labels import is_fraud
from txnrisk.functions.time import epoch_micros
from txnrisk.operators import graph
from txnrisk.operators.history import MICROS
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import (
    Highest,
    RunningAggregate,
    Total,
    with_running_aggregates,
)
from txnrisk.operators.slicing import SLICE, Slicing
from txnrisk.workspace import materialize

_SHARING_COUNTS = {
    "device_id": "other_customers_on_device",
    "ip_address": "other_customers_on_ip",
}


def device_sharing_features(transactions: DataFrame, logins: DataFrame) -> DataFrame:
    """Find the latest login as of each payment and count the other customers who had used its device and IP."""
    logins = logins.filter(F.isnotnull("customer_id")).withColumn(
        MICROS, epoch_micros("login_ts")
    )
    login_events = logins.select(
        "customer_id",
        MICROS,
        F.col("login_id").alias("_id"),
        F.struct(MICROS, "login_id", *_SHARING_COUNTS).alias("login"),
    )
    payments = transactions.select(
        "customer_id",
        epoch_micros("txn_ts").alias(MICROS),
        F.col("txn_id").alias("_id"),
    )
    payments = _aggregate_as_of(
        payments,
        materialize(login_events.distinct()),
        "customer_id",
        login=Highest(F.col("login")),
    )
    payments = payments.select(MICROS, "_id", "login.device_id", "login.ip_address")

    for key_col, count_col in _SHARING_COUNTS.items():
        first_logins = (
            logins.filter(F.isnotnull(key_col))
            .groupBy(key_col, F.col("customer_id").alias("_id"))
            .agg(F.min(MICROS).alias(MICROS), F.lit(1).alias(count_col))
        )
        user_counts = _aggregate_as_of(
            materialize(payments),
            materialize(first_logins),
            key_col,
            **{count_col: Total(F.col(count_col))},
        )
        # Exclude the paying customer, who is always counted unless the device or IP address is missing.
        payments = user_counts.withColumn(
            count_col, F.greatest(F.col(count_col) - 1, F.lit(0))
        )
    return payments.select(
        F.col("_id").alias("txn_id"), *_SHARING_COUNTS, *_SHARING_COUNTS.values()
    )


def find_rings(
    logins: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Assign each customer to a ring connected by shared devices, with its size and fraud customer count."""
    components = graph.connected_components(
        _device_memberships(logins, customers)
    ).toDF("customer_id", "ring_id")
    fraud_customers = _fraud_customers(transactions).withColumn(
        "has_fraud", F.lit(True)
    )
    members = materialize(
        customers.join(components, "customer_id", "left")
        .join(fraud_customers, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("ring_id", "customer_id").alias("ring_id"),
            "has_fraud",
        )
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.count("has_fraud").alias("ring_fraud_customers"),
    )
    return lookup_join(
        members, materialize(ring_stats), "ring_id", spread_by="customer_id"
    ).select("customer_id", "ring_id", "ring_size", "ring_fraud_customers")


def distance_to_fraud(
    logins: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each customer's nearest customer with fraud and the hop count in the shared-device graph."""
    distances = graph.nearest_sources(
        _device_memberships(logins, customers),
        _fraud_customers(transactions).toDF("node"),
    )
    distances = distances.toDF("customer_id", "hops", "nearest_fraud_customer_id")
    return customers.select("customer_id").join(distances, "customer_id", "left")


def _aggregate_as_of(
    query_rows: DataFrame, events: DataFrame, key: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates to each query row over events with the same key at or before its timestamp."""
    timeline = query_rows.withColumn("_asks", F.lit(1)).unionByName(
        events.withColumn("_asks", F.lit(0)), allowMissingColumns=True
    )
    slicing = Slicing.fit(timeline, [key], [MICROS, "_asks", "_id"])
    return (
        with_running_aggregates(timeline, slicing, **aggregates)
        .filter("_asks = 1")
        .drop("_asks", SLICE)
    )


def _device_memberships(logins: DataFrame, customers: DataFrame) -> DataFrame:
    device_logins = logins.select("customer_id", "device_id").dropna()
    customer_ids = customers.select("customer_id")
    memberships = lookup_join(
        device_logins.distinct(),
        customer_ids,
        "customer_id",
        "left_semi",
        spread_by="device_id",
        source=device_logins,
    )
    return memberships.toDF("node", "group")


def _fraud_customers(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_fraud()).select("customer_id").distinct()
