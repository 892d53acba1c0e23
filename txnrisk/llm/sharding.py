"""Stable sharding with the jump consistent hash of Lamping and Veach (2014), using only column expressions.

A row's shard depends only on its key and the number of shards. When a shard is added, the only rows
that move are those assigned to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from txnrisk.operators.running import Total, with_running_aggregates
from txnrisk.operators.slicing import Slicing
from txnrisk.workspace import materialize

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key takes about ln(num_shards) jumps. The probability of reaching this limit is below 1e-50 for any shard count.
_MAX_JUMPS = 128
_LOW_32_MASK = 0xFFFFFFFF


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard id from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def build_state(high: Column, low: Column, shard: Column) -> Column:
        return F.struct(high.alias("high"), low.alias("low"), shard.alias("shard"))

    def jump(state: Column, _: Column) -> Column:
        next_shard = F.floor(
            (state["shard"] + 1) * (2.0**31 / (F.shiftright(state["high"], 1) + 1))
        )
        return F.when(
            next_shard < num_shards,
            build_state(*_next_lcg_state(state["high"], state["low"]), next_shard),
        ).otherwise(state)

    initial_state = build_state(
        *_next_lcg_state(F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK)),
        F.lit(0).cast("long"),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_id(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard id. Integer keys are used as is, other types are hashed, and nulls map to shard 0."""
    return jump_hash(_key_to_long(df, key), num_shards)


def with_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard in ascending key order.

    Slots are unique and contiguous within a shard. Ties are broken by a hash of the ``ties`` columns, then
    nondeterministically; a null key is treated as 0. Existing ``shard`` and ``slot`` columns are replaced.
    Rows are numbered in slices, so no task holds an entire shard, even if all of its keys are equal.
    """
    sort_keys = {
        "key": _key_to_long(df, key),
        "tie": F.xxhash64(F.lit(0), *ties),
        "copy": F.monotonically_increasing_id(),
    }
    columns = {
        "row": F.struct("*"),
        "shard": shard_id(df, num_shards, key),
        **sort_keys,
    }
    sharded = materialize(
        df.select(*[value.alias(name) for name, value in columns.items()])
    )
    numbered = with_running_aggregates(
        sharded,
        Slicing.fit(sharded, ["shard"], list(sort_keys)),
        slot=Total(F.lit(1), "before"),
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Spark splits large shards into multiple files."""
    sharded = df.withColumn("shard", shard_id(df, num_shards, key))
    sharded.hint("rebalance", "shard").write.parquet(output_dir, partitionBy="shard")


def _key_to_long(df: DataFrame, key: str) -> Column:
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return F.when(F.isnull(key), 0).otherwise(
        F.col(key).cast("long") if is_integer else F.xxhash64(key)
    )


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64 in 32-bit halves, since ANSI mode raises on overflow.

    The multiplier's low half is treated as signed, which keeps every product within 63 bits.
    """
    multiplier_low = (_LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (_LCG_MULTIPLIER - multiplier_low) >> 32
    low_product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(
        _LOW_32_MASK
    ) + low * multiplier_high
    return (F.shiftright(low_product, 32) + cross_terms).bitwiseAND(
        _LOW_32_MASK
    ), low_product.bitwiseAND(_LOW_32_MASK)
