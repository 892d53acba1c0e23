"""Point-in-time lookups of customer history for payments that are not in the stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import cents
from txnrisk.functions.time import (
    DAY,
    HOUR,
    SECOND,
    epoch_micros,
    from_epoch_micros,
    period_start,
)
from txnrisk.operators.features import (
    select_payment_features,
    enrich,
    with_merchant_category,
)
from txnrisk.operators.history import (
    MICROS,
    earliest_per_customer,
    fit_time_slicing,
    history_since,
    mean_amount,
    history_aggregates,
    with_history_features,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.running import Total, with_running_aggregates
from txnrisk.operators.slicing import Slicing
from txnrisk.workspace import materialize

_STORED_LEVEL = -1


def build_scoring_requests(
    payments: DataFrame, stored: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build the scoring request fields for each payment from the stored history as of its timestamp.

    Input payments are excluded from each other's history, and a backdated payment uses no data after its timestamp.
    """
    queries = payments.withColumns(
        {MICROS: epoch_micros("txn_ts"), "_count": F.lit(0), "_asks": F.lit(1)}
    )
    history = _compact_history(
        history_since(stored, earliest_per_customer(payments)), payments
    ).withColumn("_asks", F.lit(0))
    timeline = materialize(queries.unionByName(history, allowMissingColumns=True))
    slicing = fit_time_slicing(timeline, ["customer_id"], ["_asks", "txn_id"])
    features = with_history_features(
        timeline, slicing, F.col("_cents"), F.col("_count")
    ).filter("_asks = 1")
    return with_merchant_category(
        slicing.join(features, customers), merchants, source=payments
    ).select(
        "txn_id",
        "amount",
        "txn_ts",
        "merchant_category",
        "city",
        *[
            F.col(name).alias(f"customer_{name}")
            for name in customers.columns
            if name != "customer_id"
        ],
        mean_amount("prior_total", "prior_count").alias("customer_rolling_avg_amount"),
        (F.col("txns_last_24h") + 1).alias("txns_last_24h"),
        (F.col("txns_last_1h") + 1).alias("txns_last_1h"),
        from_epoch_micros(F.col("previous_micros")).alias("previous_txn_ts"),
    )


def features_as_of_arrival(
    payments: DataFrame,
    history: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Compute each payment's features from ``history`` (a ``history_since`` result) and earlier arrivals.

    A payment's history is therefore bounded by both arrival order and event time. A per-customer self-join
    would be quadratic, so each customer's arrivals are split in half recursively instead: at each level,
    the later half of a block looks up its history in the earlier half. Each pair of payments is covered
    at exactly one level, the stored history has its own level, and the partial results are aggregated.
    """
    events = payments.withColumns(
        {MICROS: epoch_micros("txn_ts"), "_cents": cents("amount")}
    )
    ranked = with_running_aggregates(
        events,
        Slicing.fit(events, ["customer_id"], arrival_cols),
        _rank=Total(F.lit(1), "before"),
        _arrivals=Total(F.lit(1), "all"),
    )
    level = F.col("_level")
    max_level = F.when(
        F.col("_arrivals") > 1, F.length(F.bin(F.col("_arrivals") - 1)) - 1
    ).otherwise(_STORED_LEVEL)
    half_index = F.when(level == _STORED_LEVEL, 1).otherwise(
        F.call_function("shiftright", F.col("_rank"), level)
    )
    in_earlier_half = 1 - half_index % 2
    exploded = ranked.withColumn(
        "_level", F.explode(F.sequence(F.lit(_STORED_LEVEL), max_level))
    ).select(
        "customer_id",
        "_level",
        F.shiftright(half_index, 1).alias("_block"),
        MICROS,
        "txn_id",
        in_earlier_half.alias("_count"),
        (in_earlier_half * F.col("_cents")).alias("_cents"),
    )
    compacted = _compact_history(history, payments).withColumns(
        {"_level": F.lit(_STORED_LEVEL), "_block": F.lit(0)}
    )
    timeline = materialize(exploded.unionByName(compacted))
    slicing = fit_time_slicing(
        timeline, ["customer_id", "_level", "_block"], ["txn_id"]
    )
    history_features = (
        with_history_features(timeline, slicing, F.col("_cents"), F.col("_count"))
        .filter("_count = 0")
        .groupBy("txn_id")
        .agg(
            (F.sum("txns_last_24h") + 1).alias("txns_last_24h"),
            (F.sum("txns_last_1h") + 1).alias("txns_last_1h"),
            F.sum("prior_count").alias("prior_count"),
            F.sum("prior_total").alias("prior_total"),
            F.max("previous_micros").alias("previous_micros"),
        )
    )
    return select_payment_features(
        enrich(events, customers, merchants).join(history_features, "txn_id"),
        *arrival_cols,
    )


def _compact_history(history: DataFrame, payments: DataFrame) -> DataFrame:
    """Pre-aggregate customer history per second wherever that does not change the payments' features.

    A single backdated payment can pull in much of a high-volume account's history. Individual rows are
    therefore kept only for the seconds in which a payment's lookback window starts or ends.
    """
    columns = ["customer_id", MICROS, "txn_id", "_count", "_cents"]
    join_keys = ["customer_id", "_second"]
    txn_second = period_start(epoch_micros("txn_ts"), SECOND)
    boundaries = payments.select(
        "customer_id",
        F.explode(F.array(txn_second, txn_second - HOUR, txn_second - DAY)).alias(
            "_second"
        ),
    )
    events = materialize(
        history.select(*columns, period_start(F.col(MICROS), SECOND).alias("_second"))
    )
    flagged = lookup_join(
        events,
        materialize(boundaries.distinct().withColumn("_is_edge", F.lit(True))),
        join_keys,
        "left",
    )
    return (
        flagged.groupBy(*join_keys, F.when(F.col("_is_edge"), F.col("txn_id")))
        .agg(*history_aggregates())
        .select(*columns)
    )
