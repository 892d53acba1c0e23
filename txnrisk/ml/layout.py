"""Feature vector layout: numeric features, followed by one-hot indicators named ``<column>_<level>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.behaviour import NEUTRAL_RATIO
from txnrisk.schemas import (
    CATEGORICAL_FEATURES,
    INT,
    NUMERIC_FEATURES,
    TEXT,
    build_schema,
)
from txnrisk.sources.tables import create_local_dataframe

# Cardinality above this limit indicates a free-text column, which is unsuitable for one-hot encoding.
MAX_LEVELS_SETTING = "spark.txnrisk.maxLevels"
MAX_LEVELS = 10_000
# Source columns of the feature vector. They are far cheaper to store and read than the encoded vectors.
SOURCE_COLUMNS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

_LAYOUT_SCHEMA = build_schema(
    column_no=INT, column_name=TEXT, source_column=TEXT, level_name=TEXT
)


def fit_columns(features: DataFrame) -> tuple[str, ...]:
    """Return the model's input column names, dropping each categorical feature's first level as the reference."""
    max_levels = int(
        features.sparkSession.conf.get(MAX_LEVELS_SETTING, str(MAX_LEVELS))
    )
    levels = (
        features.unpivot([], list(CATEGORICAL_FEATURES), "source", "level")
        .distinct()
        .take(max_levels + 1)
    )
    if len(levels) > max_levels:
        raise ValueError(
            f"The categorical columns have more than {max_levels} levels; see {MAX_LEVELS_SETTING}"
        )
    indicators = [
        f"{source}_{level}"
        for source in CATEGORICAL_FEATURES
        for level in sorted(row.level for row in levels if row.source == source)[1:]
    ]
    return (*NUMERIC_FEATURES, *indicators)


def describe_columns(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return a DataFrame that maps each model input to its source column and categorical level."""
    return create_local_dataframe(
        spark,
        [(i, name, *_parse_input_name(name)) for i, name in enumerate(columns)],
        _LAYOUT_SCHEMA,
    )


def encode(columns: Sequence[str]) -> Column:
    """Build the feature vector in the given column order. Unseen levels and unknown names are encoded as zeros."""
    return F.array(*map(_encode_input, columns)).cast("array<double>")


def _encode_input(name: str) -> Column:
    source, level = _parse_input_name(name)
    if source is None:
        return F.lit(0.0)
    if source == "amount_vs_own_avg_ratio":
        return F.coalesce(source, F.lit(NEUTRAL_RATIO))
    return (F.col(source) if level is None else F.col(source) == level).cast("double")


def _parse_input_name(name: str) -> tuple[str | None, str | None]:
    if name in NUMERIC_FEATURES:
        return name, None
    for source in CATEGORICAL_FEATURES:
        if name.startswith(f"{source}_"):
            return source, name.removeprefix(f"{source}_")
    return None, None
