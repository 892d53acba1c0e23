"""Exact monetary arithmetic and rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schemas import MONEY_TOTAL

WIDE_INTEGER = "decimal(38,0)"


def cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def from_cents(total_cents: Column) -> Column:
    return (total_cents * Decimal("0.01")).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def share(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 where ``total`` is 0."""
    return F.coalesce(F.try_divide(part, total), F.lit(0.0))


def integer_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def rounded_quotient(
    dividend: Column, divisor: Column, places: int, factor: Column | int = 1
) -> Column:
    """Compute ``dividend * factor / divisor`` exactly for integers, rounding half away from zero.

    ``factor`` must be positive, and a zero divisor returns null. Decimal division would round twice, first
    to its own scale, and can be off by one in the last digit. The slower ``WIDE_INTEGER`` type is used
    only where a long could overflow.
    """
    scale = 10**places

    def divide_as(integer_type: str) -> Column:
        abs_divisor = F.abs(divisor).cast(integer_type)
        return integer_quotient(
            F.abs(dividend).cast(integer_type) * factor * (2 * scale) + abs_divisor,
            abs_divisor * 2,
        )

    fits_long = F.abs(dividend.cast("double")) * factor * scale + F.abs(
        divisor.cast("double")
    ) < float(2**61)
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(
        divisor != 0,
        F.when(fits_long, divide_as("long")).otherwise(divide_as(WIDE_INTEGER))
        * sign
        / scale,
    )


def round_binary(value: Column, places: int) -> Column:
    """Round a double half to even based on its exact binary value, matching Python's ``round``.

    Spark's ``bround`` uses the decimal string representation instead, so it rounds 2.675 to 2.68 even
    though that double is slightly less than 2.675. Scaling error only matters when it produces an exact
    tie. The sign of the error, recovered with Dekker's splitting method (1971), then breaks the tie.
    """
    scale = float(10**places)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    nearest = F.rint(scaled)
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (error != 0)
    return (
        F.when(F.abs(scaled) >= float(2**53), value)
        .when(is_false_tie, (scaled + F.signum(error) / 2) / scale)
        .otherwise(nearest / scale)
    )


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))
