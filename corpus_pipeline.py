"""Prepare training tokens from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Null text is treated as empty, so null and empty texts deduplicate to a single row, as do duplicate rows. Rows with
a null id are processed normally, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe
from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.jobs import load_default_vocabulary, train_severity_model
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.personal_data import redact
from txnrisk.llm.tables import read_table
from txnrisk.llm.toxicity import drop_toxic
from txnrisk.workspace import materialize_with_cleanup, drop_scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a severity model on the labelled documents in ``sf_dir`` and drop the documents it flags as toxic."""
    model = train_severity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length. No rows are dropped."""

    def adjust_n_chars(df: DataFrame, sign: int) -> DataFrame:
        length = F.coalesce(F.length("text"), F.lit(0))
        return (
            df.withColumn("n_chars", F.col("n_chars") + sign * length)
            if "n_chars" in df.columns
            else df
        )

    return adjust_n_chars(redact(adjust_n_chars(docs, -1)), 1)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, the token count, and a flag for a lossless round trip."""
    encoded_df = bpe.encode_with_roundtrip_check(docs, load_default_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage.

    Once a stage's output is written, its scratch tables and the previous stage's output are deleted, so at most
    two versions of the corpus are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        drop_scratch_tables(*previous_outputs)
        previous_outputs = [docs]
    return docs
