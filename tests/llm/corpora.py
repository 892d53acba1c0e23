"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import LONG, TEXT, build_schema
from txnrisk.sources.tables import create_local_dataframe

DOCUMENTS = build_schema(doc_id=LONG, text=TEXT)
# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row_key _slice count node size group root score spans leaks words token value kind grade share toxic shard slot "
    "ids n_words n_tokens class_id template sketch rule host verdict rank length block _key _carried"
).split()


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate a deterministic list of synthetic words that contain no digits."""
    rng = random.Random(f"prose {seed}")
    return [
        "w" + "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns added."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS).repartition(3)
    )


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def edge_case_rows(text: str) -> list[tuple]:
    """Return rows covering null and empty texts, null and duplicate ids, and a duplicate row. Some use ``text``."""
    rows_without_words = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "?!"), (None, None)]
    return [*rows_without_words, (None, text), (-5, text), (-5, text), (-5, "x")]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
