"""Validate delivered CSV lines against type, primary key and foreign key constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from txnrisk.functions import csv_fields
from txnrisk.functions.arrays import with_columns_evaluated_once
from txnrisk.operators.joins import lookup_join
from txnrisk.schemas import CSV_SCHEMAS, LONG, TEXT, csv_header, max_length
from txnrisk.workspace import materialize

_LINE_COLUMNS = ["line_id", "file_name", "file_kind", "line_no", "record_no"]
_FIELD_RULES = ("null_value", "bad_value", "too_long")


class ValidatedDelivery:
    """Split a delivery into valid rows and rejected lines, treating each record as one line.

    With ``whole_files``, one invalid line rejects its entire file, along with every transaction that
    references a customer or merchant in that file. Lines are parsed once; the checks then shuffle only keys.
    """

    def __init__(self, lines: DataFrame, whole_files: bool = False):
        self._lines = lines
        self._unit = "file_name" if whole_files else "line_id"
        self._parsed = materialize(_parse_lines(lines))
        parse_errors = self._parsed.filter(F.isnotnull("reason")).select(
            *_LINE_COLUMNS, "reason"
        )
        invalid = materialize(parse_errors.unionByName(self._repeated_keys()))
        self.refused = invalid.unionByName(materialize(self._orphans(invalid)))

    def rows(self, kind: str) -> DataFrame:
        """Return the typed rows to load into the table for ``kind``."""
        return self._loadable(kind, self.refused).select(f"{kind}.*")

    def quarantine(self, record_parts: DataFrame) -> DataFrame:
        """Return each rejected record's full text, split at line breaks, and the first rule it violates."""
        return lookup_join(
            record_parts,
            materialize(self.refused.drop("line_no")),
            "line_id",
            spread_by="line_no",
        )

    def record_report(self) -> DataFrame:
        """Return every data record with its ``reason`` if rejected, or its stored key and city otherwise."""
        city = F.coalesce("customers.home_city", "merchants.city", "transactions.city")
        validated = self._parsed.drop("reason").join(
            self.refused.select("line_id", "reason"), "line_id", "left"
        )
        return validated.select(
            "file_name",
            "record_no",
            F.col("line_no").alias("first_line"),
            "reason",
            F.when(F.isnull("reason"), _key()).alias("key_value"),
            F.when(F.isnull("reason"), city).alias("city"),
        )

    def file_report(self) -> DataFrame:
        """Return each file's load status and counts of data lines, invalid lines and loaded rows."""
        files = self._lines.groupBy("file_name", "file_kind").agg(
            F.count_if(F.col("line_no") > 1).alias("data_lines")
        )
        error_stats = self.refused.groupBy("file_name").agg(
            F.count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line")
        )
        is_rejected = F.lit(self._unit == "file_name") & (F.col("bad_lines") > 0)
        return (
            files.join(error_stats, "file_name", "left")
            .fillna(0, ["bad_lines"])
            .withColumn(
                "load_status", F.when(is_rejected, "refused").otherwise("loaded")
            )
            .withColumn(
                "rows_loaded",
                F.when(is_rejected, 0).otherwise(
                    F.col("data_lines") - F.col("bad_lines")
                ),
            )
        )

    def _loadable(self, kind: str, rejected: DataFrame) -> DataFrame:
        rejected_keys = rejected.filter(F.col("file_kind") == kind).select(self._unit)
        lines = self._parsed.filter(F.col("file_kind") == kind)
        if self._unit == "line_id":
            return lines.join(rejected_keys, "line_id", "left_anti")
        return lookup_join(
            lines,
            rejected_keys.distinct(),
            "file_name",
            "left_anti",
            spread_by="line_id",
        )

    def _repeated_keys(self) -> DataFrame:
        """Return otherwise valid lines that duplicate the key of an earlier valid line of the same kind."""
        valid = self._parsed.filter(F.isnull("reason")).select(
            *_LINE_COLUMNS, _key().alias("key")
        )
        key_counts = valid.groupBy("file_kind", "key").agg(
            F.min("line_id").alias("first_line_id"), F.count("*").alias("uses")
        )
        duplicates = lookup_join(
            valid,
            materialize(key_counts.filter("uses > 1")),
            ["file_kind", "key"],
            spread_by="line_id",
        )
        return duplicates.filter("line_id > first_line_id").select(
            *_LINE_COLUMNS, F.lit("duplicate_key").alias("reason")
        )

    def _orphans(self, invalid: DataFrame) -> DataFrame:
        """Return otherwise valid transaction lines whose customer or merchant is not loaded."""
        lines = self._parsed.filter("file_kind = 'transactions' AND reason IS NULL")
        joined = lines = lines.select(
            *_LINE_COLUMNS, "transactions.customer_id", "transactions.merchant_id"
        )
        for kind, key in (("customers", "customer_id"), ("merchants", "merchant_id")):
            parent_keys = self._loadable(kind, invalid).select(
                F.col(kind)[key].alias(key), F.lit(True).alias(kind)
            )
            joined = lookup_join(
                joined, parent_keys, key, "left", spread_by="line_id", source=lines
            )
        reason = F.when(F.isnull("customers"), "unknown_customer").when(
            F.isnull("merchants"), "unknown_merchant"
        )
        orphans = joined.select(*_LINE_COLUMNS, reason.alias("reason")).filter(
            F.isnotnull("reason")
        )
        return orphans.join(invalid, "line_id", "left_anti")


def field_violations(lines: DataFrame) -> DataFrame:
    """Count the violations of each rule per file kind and field."""
    counts = []
    for kind, schema in CSV_SCHEMAS.items():
        matches_kind = F.col("file_kind") == kind
        for position, field in enumerate(schema):
            text = F.get("fields", position)
            violations = _violation_conditions(
                field, text, csv_fields.parse_field(text, field.dataType)
            )
            counts.append(
                F.struct(
                    F.lit(kind).alias("file_kind"),
                    F.lit(csv_header(field.name)).alias("field_name"),
                    F.count_if(matches_kind).alias("n_checked"),
                    F.count_if(matches_kind & violations["null_value"]).alias("n_null"),
                    F.count_if(matches_kind & violations["bad_value"]).alias(
                        "n_bad_value"
                    ),
                    F.count_if(matches_kind & violations["too_long"]).alias(
                        "n_too_long"
                    ),
                )
            )
    well_formed = _split_fields(lines).filter(F.isnotnull("fields"))
    return well_formed.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def key_violations(lines: DataFrame) -> DataFrame:
    """Return null and duplicate primary keys with their counts of lines and distinct versions."""
    key_text = F.get("fields", 0)
    keyed = (
        _split_fields(lines)
        .filter(F.isnotnull("fields"))
        .withColumn("key_value", csv_fields.parse_field(key_text, LONG))
    )
    violation_type = F.when(F.isnull("key_value"), "null_key").otherwise(
        "duplicate_key"
    )
    return (
        keyed.filter(key_text.isNull() | F.isnotnull("key_value"))
        .groupBy("file_kind", "key_value", violation_type.alias("problem"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("line_text").alias("n_versions"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("key_value IS NULL OR n_lines > 1")
    )


def _key() -> Column:
    """Return the primary key of a parsed line, which is its first field."""
    return F.coalesce(
        *[F.col(kind)[schema.names[0]] for kind, schema in CSV_SCHEMAS.items()]
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Skip headers and split each line into a ``fields`` array, which is null for malformed lines."""
    line = F.col("line_text")
    raw_fields = F.col("raw")
    expected_count = F.coalesce(
        *[
            F.when(F.col("file_kind") == kind, len(schema))
            for kind, schema in CSV_SCHEMAS.items()
        ]
    )
    is_well_formed = (F.size(raw_fields) == expected_count) & (
        F.array_join(raw_fields, ",") == line
    )
    fields = F.when(is_well_formed, F.transform(raw_fields, csv_fields.unquoted))
    data_lines = lines.filter("line_no > 1").withColumn(
        "raw", csv_fields.split_raw_fields(line)
    )
    return with_columns_evaluated_once(data_lines, {"fields": fields}).drop("raw")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed struct named after its file kind and record the first field rule it violates."""
    structs, violations = {}, []
    for kind, schema in CSV_SCHEMAS.items():
        matches_kind = F.col("file_kind") == kind
        texts = [F.get("fields", position) for position in range(len(schema))]
        values = [
            csv_fields.parse_field(text, field.dataType).alias(field.name)
            for field, text in zip(schema, texts)
        ]
        structs[kind] = F.when(matches_kind, F.struct(*values))
        field_checks = [
            _violation_conditions(field, text, F.col(kind)[field.name])
            for field, text in zip(schema, texts)
        ]
        violations += [
            (
                rule,
                matches_kind & reduce(or_, [checks[rule] for checks in field_checks]),
            )
            for rule in _FIELD_RULES
        ]
    reason = F.coalesce(
        F.when(F.isnull("fields"), "malformed"),
        *[F.when(condition, rule) for rule, condition in violations],
    )
    return (
        _split_fields(lines)
        .withColumns(structs)
        .select(*_LINE_COLUMNS, *structs, reason.alias("reason"))
    )


def _violation_conditions(
    field: StructField, text: Column, value: Column
) -> dict[str, Column]:
    too_long = (
        F.length(text) > max_length(field.name)
        if field.dataType == TEXT
        else F.lit(False)
    )
    return dict(
        zip(_FIELD_RULES, (text.isNull(), text.isNotNull() & value.isNull(), too_long))
    )
