"""Range-partition the rows of skewed (heavy) keys into slices of similar size.

A window sends all rows of a key to one task. Partitioning by key *and slice* instead distributes an
account with a third of all transactions across the cluster. Slice boundaries come from a sample, but
they only determine where rows are processed and never affect the results.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from txnrisk.functions.arrays import bisect_prefix_length
from txnrisk.schemas import INT, LONG
from txnrisk.workspace import get_shuffle_partitions

SLICE = "_slice"

# Keys with fewer rows than this setting are not worth splitting.
MIN_ROWS_SETTING = "spark.txnrisk.minSliceRows"
_DEFAULT_MIN_ROWS = 2_000
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 16
# Caps the number of boundaries, and therefore the amount of data collected or broadcast for them.
_MAX_SLICES = 32_768
_SAMPLED_ROWS_PER_SLICE = 24
# A task buffers its rows once per window sort order, at many times their shuffle size.
TASK_ROWS_SETTING = "spark.txnrisk.windowTaskRows"
_DEFAULT_TASK_ROWS = 250_000


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for each skewed value of ``keys``, over the ascending ``order`` columns.

    Order columns may be integers, doubles, strings or timestamps. ``cuts`` maps the skewed keys' hashes, in
    ascending order, to the order values at which a new slice starts. Without keys, the whole table is treated
    as one skewed key. ``tasks`` is the number of tasks needed to bound the row count per task.
    """

    key_type: StructType
    order_type: StructType
    cuts: Mapping[int, Sequence[tuple]]
    tasks: int = 1

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Slicing:
        """Estimate slice boundaries from a count and a bounded sample of ``df``, which should be cheap to scan."""
        spark, total_rows = df.sparkSession, df.count()
        n_tasks = math.ceil(
            total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
        )
        n_slices = min(
            _SLICES_PER_TASK * max(get_shuffle_partitions(spark), n_tasks), _MAX_SLICES
        )
        rows_per_slice = max(
            total_rows / n_slices,
            int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS))),
        )
        key_type = df.select(*keys).schema
        cuts = defaultdict(list)
        if total_rows > rows_per_slice:
            stride = int(min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice))
            hashed_df = df.select(
                F.expr(_key_hash(key_type)).alias("_key"), *order_cols
            )
            sample_df = hashed_df.sample(stride / rows_per_slice, seed=1).dropna()
            row_number = F.row_number().over(
                Window.partitionBy("_key").orderBy(*order_cols)
            )
            for key, *cut, _ in (
                sample_df.withColumn("_place", row_number)
                .filter(F.col("_place") % stride == 0)
                .collect()
            ):
                cuts[key].append(tuple(cut))
        return cls(
            key_type, df.select(*order_cols).schema, dict(sorted(cuts.items())), n_tasks
        )

    @property
    def keys(self) -> list[str]:
        return self.key_type.names

    @property
    def order(self) -> list[str]:
        return self.order_type.names

    @cached_property
    def is_heavy(self) -> Column:
        return F.expr(
            f"{_key_hash(self.key_type)} IN ({', '.join(f'{key}L' for key in self.cuts)})"
        )

    def shifted(self, offsets: Iterable[int]) -> Slicing:
        """Return a slicing with extra boundaries for row copies shifted by each offset in the first order column."""
        offsets = {0, *offsets}

        def apply_offsets(cuts: Sequence[tuple]) -> list[tuple]:
            return [
                (first + offset, *rest) for first, *rest in cuts for offset in offsets
            ]

        return replace(
            self, cuts={key: apply_offsets(cuts) for key, cuts in self.cuts.items()}
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: 0 for non-skewed keys, and increasing from 1 in sort order for skewed keys."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(0))
        sorted_cuts = [sorted(cuts) for cuts in self.cuts.values()]
        # Boundary values for the row's key, for each order column needed to distinguish the boundaries.
        bounds = {}
        for col_index, field in enumerate(
            self.order_type.fields[: self._deciding_columns()]
        ):
            values = [[cut[col_index] for cut in cuts] for cuts in sorted_cuts]
            bounds[field.name] = F.get(
                _array_literal(values, ArrayType(field.dataType)), "_key_no"
            )

        def is_at_or_after_cut(cut_index: Column) -> Column:
            condition = F.lit(True)
            for name, values in reversed(bounds.items()):
                bound = F.get(values, cut_index)
                value = F.col(name)
                condition = (bound <= value) & ((bound < value) | condition)
            return condition

        slice_id = F.when(
            F.isnotnull("_key_no"),
            bisect_prefix_length(max(map(len, sorted_cuts)), is_at_or_after_cut) + 1,
        )
        return (
            self._with_key_no(df)
            .withColumn(SLICE, F.coalesce(slice_id, F.lit(0)))
            .drop("_key_no")
        )

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by key and slice into ``tasks`` partitions, unless Spark would already use at least that many."""
        spark = sliced_df.sparkSession
        if self.tasks <= min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        ):
            return sliced_df
        return sliced_df.repartition(self.tasks, *self.keys, SLICE)

    def join(
        self, sliced_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join sliced rows to a lookup table with one row per key, and drop the slice column.

        A skewed key's lookup row is replicated for each of its slices. This avoids join skew, and
        rows that come from a window over this slicing are not shuffled again.
        """
        slice_ids = F.array(F.lit(0))
        if self.cuts:
            max_slice_id = F.get(
                _array_literal([len(cuts) + 1 for cuts in self.cuts.values()], INT),
                "_key_no",
            )
            lookup_df = self._with_key_no(lookup_df)
            slice_ids = F.coalesce(F.sequence(F.lit(1), max_slice_id), slice_ids)
        replicated_df = lookup_df.withColumn(SLICE, F.explode(slice_ids)).drop(
            "_key_no"
        )
        return sliced_df.join(replicated_df, [*self.keys, SLICE], how).drop(SLICE)

    def _with_key_no(self, df: DataFrame) -> DataFrame:
        """Add ``_key_no``: the index of a skewed key in ``cuts``, or null for other keys."""
        skewed_hashes = _array_literal(list(self.cuts), LONG)
        key_index = bisect_prefix_length(
            len(self.cuts), lambda index: F.get(skewed_hashes, index) < F.col("_key")
        )
        hashed_df = df.withColumn(
            "_key", F.when(self.is_heavy, F.expr(_key_hash(self.key_type)))
        )
        return hashed_df.withColumn(
            "_key_no", F.when(F.isnotnull("_key"), key_index)
        ).drop("_key")

    def _deciding_columns(self) -> int:
        """Count the leading order columns needed to distinguish all boundaries (one, unless many rows tie on it)."""
        prefix_length = 1
        while any(
            len({cut[:prefix_length] for cut in cuts}) < len(set(cuts))
            for cuts in self.cuts.values()
        ):
            prefix_length += 1
        return prefix_length


def _key_hash(key_type: StructType) -> str:
    """Build the SQL expression that hashes the key columns.

    Equal keys of different types hash differently, so a joined table's keys are cast first.
    """
    key_exprs = [
        f"try_cast(`{key.name}` AS {key.dataType.simpleString()})" for key in key_type
    ]
    return f"xxhash64({', '.join(['0', *key_exprs])})"


def _array_literal(items: list, item_type: DataType) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per item."""
    return F.from_json(
        F.lit(json.dumps(items, default=datetime.isoformat)), ArrayType(item_type)
    )
