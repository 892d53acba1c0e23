"""Jobs that incrementally update the stored tables. An interrupted run leaves them readable and is safe to retry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.time import within_dates
from txnrisk.operators import as_of, feed
from txnrisk.operators.features import enrich
from txnrisk.plans.run import Run
from txnrisk.schemas import CATEGORICAL_FEATURES, TRANSACTIONS
from txnrisk.sources.feature_table import UNKNOWN_SOURCE
from txnrisk.sources.tables import Tables, compute_checksum
from txnrisk.sources.versioned import VersionedTable
from txnrisk.workspace import materialize

# Columns copied unchanged from the base tables into the feature table.
_PASSTHROUGH_COLUMNS = [*TRANSACTIONS.names, "home_city", *CATEGORICAL_FEATURES]


def feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected transactions into a stored copy of the transactions table."""
    run = Run(spark, data_dir, output_dir)
    table = VersionedTable(
        spark, run.path("transactions"), TRANSACTIONS, key=["txn_id"]
    )
    if not table.exists():
        table.replace(run.inputs.transactions)
    changes = materialize(feed.changes_against(_ingest_feed(run), table.read()))
    table.upsert(changes)
    merge_action = (
        F.when(F.isnull("replaces"), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )
    return (
        table.read()
        .join(changes.select("txn_id", merge_action), "txn_id", "left")
        .fillna("unchanged", ["merge_action"])
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new, late-arriving and corrected transactions to the feature table, recomputing only affected rows."""
    run = Run(spark, data_dir, output_dir)
    stored_features = run.stored_features()
    tables = run.inputs
    refreshed_features = feed.refreshed_features(
        stored_features, _ingest_feed(run), tables.customers, tables.merchants
    )
    run.feature_table.upsert(refreshed_features)
    return run.feature_table.read()


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first: date,
    last: date,
) -> DataFrame:
    """Backfill the stored features from ``first`` to ``last`` inclusive, leaving other dates untouched.

    If the table does not exist, all dates are built. Other jobs reuse the backfilled table only if its
    transactions and profiles match the input on all dates.
    """
    run = Run(spark, data_dir, output_dir)
    table = run.feature_table
    base_tables = (run.inputs.transactions, run.inputs.customers, run.inputs.merchants)
    if table.storage.exists():
        source = run.source
        changes = feed.backfilled_features(
            table.read_dates(first, last), *base_tables, first, last
        )
        was_current = table.source() == source
        table.set_source(source if was_current else UNKNOWN_SOURCE)
        table.upsert(changes.rows, removed=changes.removed)
        if not was_current and compute_checksum(
            table.read().select(_PASSTHROUGH_COLUMNS)
        ) == compute_checksum(enrich(*base_tables).select(_PASSTHROUGH_COLUMNS)):
            table.set_source(source)
    else:
        run.rebuild_features()
    return table.read().withColumn("backfilled", within_dates("txn_ts", first, last))


def requests_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring request for each new transaction in the feed, using the stored history as of its timestamp."""
    tables = Tables(spark, data_dir)
    latest_txns = _get_latest_payments(
        feed.check_messages(tables.feed, tables.customers, tables.merchants)
    )
    new_txns = materialize(feed.unseen(latest_txns, tables.transactions))
    return as_of.build_scoring_requests(
        new_txns, tables.transactions, tables.customers, tables.merchants
    )


def _ingest_feed(run: Run) -> DataFrame:
    """Quarantine invalid messages and return the latest valid version of each transaction."""
    validated_messages = feed.check_messages(
        run.inputs.feed, run.inputs.customers, run.inputs.merchants
    )
    run.outputs.store("quarantined_messages", feed.unsound_messages(validated_messages))
    return _get_latest_payments(validated_messages)


def _get_latest_payments(validated_messages: DataFrame) -> DataFrame:
    return materialize(
        feed.latest_versions(feed.sound_messages(validated_messages)).select(
            *TRANSACTIONS.names
        )
    )
