"""Wall-clock time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schemas import TIME

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regular expressions for date and time-of-day strings.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day.isoformat()).cast(TIME)


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a wall-clock timestamp to integer microseconds since 1970-01-01.

    The built-in conversions use the session time zone and would shift timestamps that fall in a
    daylight-saving gap. Casting an interval truncates to seconds, so the remainder is scaled up first.
    """
    elapsed = F.col(timestamp_col) - midnight(_EPOCH)
    seconds = elapsed.cast("long")
    remainder = elapsed - F.expr("INTERVAL 1 SECOND") * seconds
    return seconds * SECOND + (remainder * SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. This is the inverse of ``epoch_micros``."""
    seconds = micros * Decimal("0.000001")
    return midnight(_EPOCH) + seconds.cast("interval day to second")


def period_start(micros: Column, length: int) -> Column:
    """Floor epoch microseconds to a multiple of ``length``, including for timestamps before 1970."""
    return micros - F.pmod(micros, F.lit(length))


def before_date(timestamp_col: str, day: date) -> Column:
    return F.col(timestamp_col) < midnight(day)


def within_dates(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Return true if the timestamp's date is between ``start_date`` and ``end_date``, inclusive."""
    return ~before_date(timestamp_col, start_date) & before_date(
        timestamp_col, end_date + timedelta(days=1)
    )
