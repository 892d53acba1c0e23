"""Train/test splits that label each row 'train' or 'test' in a ``split_name`` column."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, RowRandom
from txnrisk.functions.labels import is_fraud
from txnrisk.functions.time import before_date

TEST_SHARE = Fraction(1, 5)
# Default first day of the holdout period for jobs that split by time.
DEFAULT_HOLDOUT_FROM = date(2025, 3, 14)

# Number of low bits dropped from the random key in each pass of the per-class cutoff search.
_PASS_SHIFTS = (51, 38, 25, 12, 0)


def is_training() -> Column:
    return F.col("split_name") == "train"


def held_out(rows: int, share: Fraction = TEST_SHARE) -> int:
    """Return how many of a class's rows to assign to the test set."""
    return math.floor(rows * share + Fraction(1, 2))


def split_by_time(rows: DataFrame, holdout_from: date) -> DataFrame:
    """Assign rows before ``holdout_from`` to the training set and the rest to the test set."""
    return _with_split_name(rows, ~before_date("txn_ts", holdout_from))


def split_stratified(
    rows: DataFrame, share: Fraction = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly hold out an exact fraction of each class, regardless of input partitioning or order.

    Each row gets a random key derived from its id, and the lowest keys in each class are held out.
    The cutoff is refined using histograms of the keys' leading bits, so the rows are neither
    sorted nor shuffled, and each pass collects at most 2^13 counts per class to the driver.
    """
    random_key = RowRandom(seed, "txn_id").bits("split")
    label_col = is_fraud()
    is_test = F.lit(False)
    is_unassigned = F.lit(True)
    remaining_by_label = {}
    for shift in _PASS_SHIFTS:
        bucket = F.shiftright(random_key, shift)
        histogram = sorted(
            rows.filter(is_unassigned).groupBy(label_col, bucket).count().collect()
        )
        is_unassigned = F.lit(False)
        next_remaining_by_label = {}
        for label in {row[0] for row in histogram}:
            bucket_counts = [row[1:] for row in histogram if row[0] == label]
            remaining = remaining_by_label.get(
                label, held_out(sum(count for _, count in bucket_counts), share)
            )
            cutoff, remaining = _find_cutoff_bucket(bucket_counts, remaining)
            is_test |= (label_col == label) & (bucket < cutoff)
            if remaining:
                next_remaining_by_label[label] = remaining
                is_unassigned |= (label_col == label) & (bucket == cutoff)
        remaining_by_label = next_remaining_by_label
        if not remaining_by_label:
            break
    return _with_split_name(rows, is_test)


def _find_cutoff_bucket(
    bucket_counts: list[tuple[int, int]], remaining: int
) -> tuple[int, int]:
    """Return the first bucket whose cumulative count exceeds ``remaining``, and how many of its rows are needed."""
    for bucket, count in bucket_counts:
        if count > remaining:
            return bucket, remaining
        remaining -= count
    return bucket_counts[-1][0] + 1, 0


def _with_split_name(rows: DataFrame, is_test: Column) -> DataFrame:
    return rows.withColumn("split_name", F.when(is_test, "test").otherwise("train"))
