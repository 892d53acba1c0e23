"""Jobs that run each corpus operator over the full tables in a data directory."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import bpe, urls
from txnrisk.llm.decontamination import OverlapConfig, with_benchmark_leaks
from txnrisk.llm.identifiers import FORMATS
from txnrisk.llm.kernels.byte_pairs import Vocabulary
from txnrisk.llm.kernels.ordinal import OrdinalModel
from txnrisk.llm.kernels.ragged import from_lists, to_structs
from txnrisk.llm.language_model import fit_language_model, with_language_scores
from txnrisk.llm.license_templates import NOTICES, STATEMENTS, LicenseTemplate
from txnrisk.llm.licenses import with_license_spans
from txnrisk.llm.near_duplicates import similarity_join
from txnrisk.llm.nearest import nearest_by_inner_product
from txnrisk.llm.personal_data import with_personal_data
from txnrisk.llm.sharding import shard_id, with_shards
from txnrisk.llm.tables import read_table
from txnrisk.llm.toxicity import fit_severity_model, with_severity

# The license report counts and locates every occurrence of these phrases.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    urls.ListedRule(urls.ALLOW, "org"),
    urls.ListedRule(urls.BLOCK, "example.org", "/es/"),
    urls.ListedRule(urls.BLOCK, "example.org", "/en/1"),
    urls.ListedRule(urls.ALLOW, "com", "/fr/"),
    urls.ListedRule(urls.BLOCK, "com", "/de/"),
)


def grade_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a severity model on the labeled documents, then predict each document's expected grade and toxic flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_severity_model(docs, read_table(spark, data_dir, "labels"))
    return with_severity(docs, model, threshold).select(
        "doc_id", "toxic", "toxic_probability", "severity"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment if one more shard were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = with_shards(
        metadata_df.withColumn("law", F.lit("key")), shards, ties=["size", "text_crc32"]
    )
    return sharded_df.withColumn("grown_shard", shard_id(sharded_df, shards + 1))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, best match score and base phrase positions."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return with_license_spans(docs, (*BASE_PHRASES, *STATEMENTS, *NOTICES)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split. The rest, and null ids, are held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    scored_df = with_language_scores(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Report whether each document contains benchmark items, with the highest similarity and the match positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_leaks(docs, benchmark, OverlapConfig(threshold)).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and count the documents similar to it."""
    return similarity_join(read_table(spark, data_dir, "documents"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests for auditing both steps."""
    vocabulary = load_default_vocabulary(tokenizer)

    def compute_digests(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists)
        return to_structs(
            n_tokens=np.diff(offsets),
            ids_sha256=[
                sha256(ids[start:end].astype("<u4")).hexdigest()
                for start, end in pairwise(offsets)
            ],
            decoded_sha256=[
                sha256(text.as_buffer()).hexdigest()
                for text in vocabulary.decode(id_lists)
            ],
        )

    digests = bpe.map_token_ids(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded_df.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the pattern-based ones."""
    base_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, FORMATS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the allowlist and blocklist, falling back to rules mined from the pages they label."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = urls.mine_rules(urls.with_listed_verdicts(pages, URL_RULES))
    return urls.classify_urls(pages, URL_RULES, mined_rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("mined_rule.tokens", " ").alias("mined_tokens"),
        F.col("mined_rule.confidence").alias("mined_confidence"),
    )


def train_severity_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Train a toxicity model on a corpus and its ``toxic`` labels, with grades from 0 (clean) to 3 (severe)."""
    return fit_severity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("grade")), toxic_levels=3
    )


def load_default_vocabulary(path: str | None = None) -> Vocabulary:
    """The given tokenizer file, or else ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.load_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
