import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    make_numbered_docs,
    edge_case_rows,
    uses_python_udf,
)
from tests.support import connect
from txnrisk.llm.jobs import shard_documents
from txnrisk.llm.sharding import jump_hash, shard_id, with_shards, write_shards


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    hashed_df = documents(spark, [(key, "") for key in keys]).select(
        "doc_id", jump_hash(F.col("doc_id"), shards)
    )
    assert dict(hashed_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    df = spark.range(9000).select(F.concat(F.lit("page-"), "id").alias("name"))
    transitions = Counter(
        map(
            tuple, df.select(shard_id(df, 8, "name"), shard_id(df, 9, "name")).collect()
        )
    )
    assert all(after in (before, 8) for before, after in transitions)
    assert sum(
        count for (_, after), count in transitions.items() if after == 8
    ) == pytest.approx(1000, abs=120)


def test_slots_are_contiguous_with_edge_case_rows_and_skewed_key(spark, small_slices):
    docs = documents(
        spark,
        [
            *edge_case_rows("x" * 2_000_000),
            *[(7, "copy")] * 300,
            *[(key, "t") for key in range(600)],
        ],
    )
    sharded_df = with_shards(docs, 8, ties=["text"])
    rows = sharded_df.drop("text").orderBy("shard", "slot").collect()
    assert sorted(sharded_df.columns) == sorted(docs.columns) and not uses_python_udf(
        sharded_df
    )
    assert len(rows) == 909 and {row["_slice"] for row in rows} == {"mine"}
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert [row.doc_id or 0 for row in shard_rows] == sorted(
            row.doc_id or 0 for row in shard_rows
        )
    assert {row.shard for row in rows if row.doc_id is None} == {0}
    assert with_shards(docs.limit(0), 8).count() == 0


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    write_shards(
        make_numbered_docs(spark, map(str, range(200))), str(tmp_path / "shards"), 4
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("doc_id", "text", "shard")
        .collect()
    )
    assert sorted(written_rows) == [
        (key, str(key), reference_jump_hash(key, 4)) for key in range(200)
    ]


def test_job_lists_sizes_and_checksums(spark, sample_dir):
    texts = (
        connect(sample_dir)
        .sql("SELECT doc_id, encode(coalesce(text, '')) FROM documents")
        .fetchall()
    )
    expected = [
        (
            key,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            reference_jump_hash(key, 8),
            reference_jump_hash(key, 9),
        )
        for key, text in texts
    ]
    assert sorted(shard_documents(spark, sample_dir).drop("slot").collect()) == sorted(
        expected
    )
