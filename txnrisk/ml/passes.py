"""Helpers for iterative passes over training data cached as compact blocks on the executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

# Training makes hundreds of passes, so the overhead of small tasks outweighs the added parallelism.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 4_000_000
# Above this many partitions, partial sums are first combined on the executors with treeReduce.
_MAX_COLLECTED_SUMS = 256


def tasks_per_pass(spark: SparkSession, rows: int) -> int:
    """Return the task count: one per core, fewer for small inputs, or a multiple of the cores to cap task size."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(rows / _MIN_TASK_ROWS),
        cores * math.ceil(rows / (cores * _MAX_TASK_ROWS)),
    )


def kept(blocks: RDD) -> RDD:
    """Persist blocks on the executors as byte arrays that each pass can forward without deserializing."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def sum_over_partitions(
    blocks: RDD, partition_func: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_func`` to the blocks of each partition and sum the results."""
    sums = blocks.mapPartitions(lambda partition: [partition_func(partition)])
    return (
        sums.treeReduce(add)
        if sums.getNumPartitions() > _MAX_COLLECTED_SUMS
        else sums.reduce(add)
    )
