"""Jobs that load, validate and export the three base tables.

The load jobs take a directory containing either CSV files or a ``csv_lines`` table of their raw lines.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import constraints, feed, profiling
from txnrisk.parallel import run_concurrently
from txnrisk.plans.run import Run
from txnrisk.schemas import CSV_SCHEMAS, TRANSACTIONS
from txnrisk.sources.csv_files import (
    CsvBatch,
    read_csv,
    read_csv_folder,
    read_csv_batch,
    write_csv,
)
from txnrisk.sources.tables import Tables, compute_checksum

TIME_ORDER = ["txn_ts", "txn_id"]


def csv_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into typed tables, quarantining invalid lines and returning them with their rejection reason."""
    validated_batch = _load_delivery(
        Run(spark, data_dir, output_dir), read_csv_batch(spark, data_dir)
    )
    return validated_batch.refused.select("line_id", "file_name", "line_no", "reason")


def csv_load_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file on an all-or-nothing basis and return its load status."""
    return _load_delivery(
        Run(spark, data_dir, output_dir),
        read_csv_batch(spark, data_dir),
        whole_files=True,
    ).file_report()


def csv_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV files, export the cleaned data and return a report accounting for every record.

    Multiline quoted fields are supported. The export is written to ``csv`` under the output directory,
    which should therefore be outside the input directory.
    """
    run = Run(spark, data_dir, output_dir)
    validated_batch = _load_delivery(run, read_csv_folder(spark, data_dir))
    run_concurrently(
        spark,
        [
            partial(
                write_csv,
                getattr(run.outputs, table_name),
                run.path(f"csv/{table_name}"),
            )
            for table_name in CSV_SCHEMAS
        ],
    )
    return validated_batch.record_report()


def csv_to_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into typed tables, build the feature table and class separation report, and return the features."""
    run = Run(spark, data_dir, output_dir)
    _load_delivery(run, read_csv_batch(spark, data_dir))
    features = Run(spark, run.outputs.folder, run.outputs.folder).rebuild_features()
    run.outputs.store("class_separation", profiling.class_means(features))
    return features


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the base tables as CSV, then read back and return the transactions, numbered in time order."""
    run = Run(spark, data_dir, output_dir)
    for table_name, table in (
        ("customers", run.inputs.customers),
        ("merchants", run.inputs.merchants),
    ):
        write_csv(table, run.path(f"csv/{table_name}"))
        reloaded = read_csv(spark, run.path(f"csv/{table_name}"), table.schema)
        if compute_checksum(reloaded) != compute_checksum(table):
            raise ValueError(f"The exported {table_name} do not read back as they were")
    write_csv(run.inputs.transactions, run.path("csv/transactions"), TIME_ORDER)
    return read_csv(spark, run.path("csv/transactions"), TRANSACTIONS, numbered=True)


def column_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each CSV column that are null, unparseable or too long."""
    return constraints.field_violations(read_csv_batch(spark, data_dir).records)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or duplicate primary keys in the CSV files."""
    return constraints.key_violations(read_csv_batch(spark, data_dir).records)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer and merchant IDs referenced by the transaction feed but missing from the stored tables."""
    tables = Tables(spark, data_dir)
    return feed.missing_ids(tables.feed, tables.customers, tables.merchants)


def _load_delivery(
    run: Run, batch: CsvBatch, whole_files: bool = False
) -> constraints.ValidatedDelivery:
    """Validate a CSV batch and write its tables and quarantined lines.

    The tables use the names that downstream jobs expect, so the output directory can serve as their input.
    """
    validated_batch = constraints.ValidatedDelivery(batch.records, whole_files)
    tables = {
        f"card_{table_name}": validated_batch.rows(table_name)
        for table_name in CSV_SCHEMAS
    }
    run.outputs.store_all(
        **tables, quarantined_lines=validated_batch.quarantine(batch.lines)
    )
    return validated_batch
