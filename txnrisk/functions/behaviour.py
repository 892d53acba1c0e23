"""Per-transaction feature expressions.

The feature table uses exact amounts and compares strings as stored. Scoring requests contain
floating-point amounts and user-entered strings, so some features have a ``request_`` variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.numbers import round_binary
from txnrisk.functions.text import normalized
from txnrisk.functions.time import MINUTE

# Inclusive range of night hours in which a transaction is considered unusual.
UNUSUAL_HOURS = (1, 5)
# Sentinel gap, in minutes, used when there is no previous transaction.
NO_PREVIOUS_PAYMENT = 999999.0
# Fallback ratio used when the baseline is null or zero.
NEUTRAL_RATIO = 1.0


def day_of_week(timestamp_col: str, monday_first: bool = False) -> Column:
    """Return the day of the week from 0 to 6, starting on Sunday unless ``monday_first`` is set."""
    return F.weekday(timestamp_col) if monday_first else F.dayofweek(timestamp_col) - 1


def is_odd_hour(hour: Column) -> Column:
    """Return 1 if the hour is within ``UNUSUAL_HOURS``, else 0. A value outside 0-23 fails the query."""
    return F.when(
        ~hour.between(0, 23), F.raise_error("An hour must be from 0 to 23")
    ).otherwise(hour.between(*UNUSUAL_HOURS).cast("int"))


def mismatch_flag(value_col: str, reference_col: str) -> Column:
    """Return 1 if two string columns differ under exact comparison, else 0."""
    return (F.col(value_col) != F.col(reference_col)).cast("int")


def minutes_since(micros: Column, previous_micros: Column) -> Column:
    """Return fractional minutes since the previous transaction, or ``NO_PREVIOUS_PAYMENT`` if there is none."""
    return F.coalesce((micros - previous_micros) / MINUTE, F.lit(NO_PREVIOUS_PAYMENT))


def request_mismatch_flag(value_col: str, reference_col: str) -> Column:
    """Return 1 if two string columns differ, ignoring case and surrounding whitespace, else 0."""
    return (
        (F.col(value_col) != F.col(reference_col))
        & (normalized(value_col) != normalized(reference_col))
    ).cast("int")


def request_baseline(rolling_mean: Column, avg_spend: Column) -> Column:
    """Return the caller's rolling mean, falling back to the profile's average spend if it is null or 0."""
    return F.when(rolling_mean != 0, rolling_mean).otherwise(avg_spend)


def request_ratio(amount: Column, baseline: Column) -> Column:
    """Return the ratio of a floating-point amount to its baseline, rounded to 2 decimal places."""
    return F.coalesce(
        round_binary(F.try_divide(amount, baseline), 2), F.lit(NEUTRAL_RATIO)
    )
