"""Record-level ingestion and lossless export of CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from txnrisk.operators.running import Highest, Total, with_running_aggregates
from txnrisk.operators.slicing import Slicing
from txnrisk.schemas import CSV_SCHEMAS, CSV_LINES, TEXT, csv_header
from txnrisk.sources import files
from txnrisk.sources.tables import Tables
from txnrisk.workspace import materialize, get_shuffle_partitions

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Spark pads part file numbers to five digits; beyond that, file name order would not match row order.
_MAX_ORDERED_FILES = 100_000
# A valid record always has fewer embedded line breaks and fewer fields than these limits.
_MAX_RECORD_LINES = 200
_MAX_FIELDS = 16


class CsvBatch(NamedTuple):
    """Logical CSV ``records`` (the ``csv_lines`` columns plus ``record_no``) and their physical ``lines``.

    A record has the ``line_id`` and ``line_no`` of its first line. A line has its record's ``line_id``, and its
    own ``line_no`` and ``line_text``.
    """

    records: DataFrame
    lines: DataFrame


def read_csv_batch(spark: SparkSession, folder: str) -> CsvBatch:
    """Read the directory's ``csv_lines`` table as one record per line, falling back to its CSV files."""
    if not files.exists(spark, f"{folder}/csv_lines.parquet"):
        return read_csv_folder(spark, folder)
    lines = Tables(spark, folder).csv_lines
    return CsvBatch(
        lines.withColumn("record_no", F.col("line_no")),
        lines.select("line_id", "line_no", "line_text"),
    )


def read_csv_folder(spark: SparkSession, folder: str) -> CsvBatch:
    """Recursively read the CSV files in a directory, identified and ordered by relative path.

    A file's kind is the last occurrence of 'customers', 'merchants' or 'transactions' in its full path. A record
    ends at a line feed preceded by an even number of quotes, and its trailing carriage return is stripped.
    Quotes are counted with running totals, so a large file can still be read in parallel.
    """
    raw_lines = spark.read.text(
        files.literal(folder),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter="*.csv*",
    )
    lines = _with_record_boundaries(_with_row_numbers(raw_lines))
    is_single_line = F.col("opens") & F.col("closes")
    record_key = ["file_name", "record_no", "first"]
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row_no", "line_text")))["line_text"], "\n"
    )
    multiline = (
        lines.filter(~is_single_line & _is_needed_for_validation())
        .groupBy(*record_key)
        .agg(record_text.alias("line_text"))
    )
    records = (
        lines.filter(is_single_line).select(*record_key, "line_text").union(multiline)
    )

    file_kind = F.regexp_extract("file_name", f".*({'|'.join(CSV_SCHEMAS)})", 1)
    unknown_kind_error = F.raise_error(
        F.concat(F.lit("The path does not say which table it is for: "), "file_name")
    )
    annotated_records = records.withColumns(
        {
            "line_id": F.col("first.row_no"),
            "line_no": F.col("first.row_in_file"),
            "file_kind": F.when(file_kind != "", file_kind).otherwise(
                unknown_kind_error
            ),
            "file_name": F.replace(
                "file_name", F.lit(f"{files.qualify_path(spark, folder)}/")
            ),
        }
    )
    record_lines = lines.select(
        F.col("first.row_no").alias("line_id"),
        F.col("row_in_file").alias("line_no"),
        "line_text",
    )
    return CsvBatch(
        annotated_records.select(*CSV_LINES.names, "record_no"), record_lines
    )


def write_csv(table: DataFrame, folder: str, order: Sequence[str] = ()) -> None:
    """Export a table to CSV, overwriting any previous export. Rows are sorted by ``order`` in file name order."""
    if order:
        exceeds_limit = get_shuffle_partitions(table.sparkSession) > _MAX_ORDERED_FILES
        partitioned = (
            table.repartitionByRange(_MAX_ORDERED_FILES, *order)
            if exceeds_limit
            else table.repartitionByRange(*order)
        )
        table = partitioned.sortWithinPartitions(*order)
    table.toDF(*map(csv_header, table.columns)).write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, numbered: bool = False
) -> DataFrame:
    """Read the CSV export of a table that has no nulls, failing on a mismatched header or malformed row.

    If ``numbered`` is set, add ``row_no``, each row's position across all files in file name order.
    """
    csv_schema = StructType(
        [StructField(csv_header(field.name), field.dataType) for field in schema]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, multiLine=True
    )
    df = reader.csv(files.literal(folder), csv_schema)
    if numbered:
        df = _with_row_numbers(df).select(*csv_schema.names, "row_no")
    # Restore empty strings, which the CSV reader converts to null.
    string_columns = [field.name for field in schema if field.dataType == TEXT]
    return df.withColumnsRenamed(dict(zip(csv_schema.names, schema.names))).fillna(
        "", string_columns
    )


def _with_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add each line's ``record_no``, the record's ``first`` line, and the ``opens``/``closes`` boundary flags."""
    value = F.col("value")
    quote_count = F.length(value) - F.length(F.replace(value, F.lit('"')))
    annotated = lines.withColumns(
        {"quotes": quote_count, "delimits": F.replace(value, F.lit('""')).contains('"')}
    )
    slicing = Slicing.fit(annotated, ["file_name"], ["row_no"])
    prefix_sums = {
        "quoted": Total(F.col("quotes"), "before"),
        "delimited": Total(F.col("delimits").cast("int"), "before"),
    }
    with_totals = materialize(
        with_running_aggregates(annotated, slicing, **prefix_sums)
    )

    is_start = F.col("quoted") % 2 == 0
    is_end = (F.col("quoted") + F.col("quotes")) % 2 == 0
    first_line = Highest(
        F.when(is_start, F.struct("row_no", "row_in_file", "delimited"))
    )
    numbered = with_running_aggregates(
        with_totals, slicing, record_no=Total(is_start.cast("int")), first=first_line
    )
    line_text = F.when(is_end, F.regexp_replace(value, r"\r\z", "")).otherwise(value)
    return materialize(
        numbered.withColumns(
            {"opens": is_start, "closes": is_end, "line_text": line_text}
        ).drop("value")
    )


def _is_needed_for_validation() -> Column:
    """Return a predicate for the lines needed to validate a record. It holds for every line of a valid record.

    An unclosed quote can turn an entire file into one record. Past the line limit, a line that neither opens nor
    closes a field only extends a value that will be rejected anyway, so it is left out of the aggregation.
    """
    within_line_limit = F.col("row_no") - F.col("first.row_no") < _MAX_RECORD_LINES
    delimits_field = F.col("delimits") & (
        F.col("delimited") - F.col("first.delimited") < _MAX_FIELDS
    )
    return within_line_limit | delimits_field | F.col("closes")


def _with_row_numbers(scan: DataFrame) -> DataFrame:
    """Add ``file_name``, ``row_in_file`` and a global ``row_no`` to a DataFrame read directly from files.

    A task reads each file block sequentially, so the block's rows get consecutive IDs. Row numbers then only
    require a cumulative sum of the block row counts, which avoids sorting the rows themselves.
    """
    block_key = ["file_name", "_block_start"]
    df = materialize(
        scan.select(
            "*",
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    blocks = materialize(
        df.groupBy(*block_key).agg(
            F.count("*").alias("_size"), F.min("_id").alias("_first_id")
        )
    )
    offsets = with_running_aggregates(
        blocks,
        Slicing.fit(blocks, [], block_key),
        _before=Total(F.col("_size"), "before"),
    )
    offsets = offsets.join(
        offsets.groupBy("file_name").agg(F.min("_before").alias("_before_file")),
        "file_name",
    )
    row_no = F.col("_id") - F.col("_first_id") + F.col("_before") + 1
    return df.join(offsets, block_key).select(
        *scan.columns,
        "file_name",
        row_no.alias("row_no"),
        (row_no - F.col("_before_file")).alias("row_in_file"),
    )
