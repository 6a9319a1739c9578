"""Exact currency conversion and rounding. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.schemas import AMOUNT, AMOUNT_TOTAL, RATE, ROUBLES

# Numeric currency codes of the rouble, after and before its redenomination.
ROUBLE_CODES = ("643", "810")


def is_rouble(currency_code_col: str) -> Column:
    """Check whether a currency code denotes the rouble, returning null for a null code."""
    return F.col(currency_code_col).isin(*ROUBLE_CODES)


def _multiply_by_rate(amount: Column, rate: Column) -> Column:
    return amount.cast(AMOUNT) * rate


def multiply_total_by_rate(total: Column, rate: Column) -> Column:
    """Multiply an aggregated amount by a rate, preserving all twelve decimal places.

    Spark reduces a product's scale to six when the operands' combined precision is too high. To
    avoid this, the rate is cast to a lower precision if it is below 1; otherwise the total is.
    That cast fails only if the rouble value would overflow the marts' decimal type.
    """
    small_rate_product = total.cast(AMOUNT_TOTAL) * rate.cast(
        DecimalType(RATE.scale, RATE.scale)
    )
    return F.when(F.abs(rate) < 1, small_rate_product).otherwise(
        _multiply_by_rate(total, rate)
    )


def to_roubles(amount: Column, rate: Column) -> Column:
    """Convert a single amount to roubles, treating a null rate as 1."""
    return _multiply_by_rate(amount, F.coalesce(rate, F.lit(1)))


def total_to_roubles(total_col: str, rate_col: str = "rate") -> Column:
    """Like :func:`to_roubles`, but for totals, which may overflow ``AMOUNT`` in a weak currency."""
    return multiply_total_by_rate(F.col(total_col), F.coalesce(rate_col, F.lit(1)))


def to_kopecks(roubles: Column | str) -> Column:
    """Round a rouble amount to two decimal places."""
    return F.round(roubles, 2).cast(ROUBLES)


def to_thousands(roubles: Column | str) -> Column:
    """Convert to thousands of roubles to one decimal, rounding first to avoid double rounding."""
    return (F.round(roubles, -2) * F.lit(Decimal("0.001"))).cast(ROUBLES)


def truncate_for_rounding(roubles: str) -> Column:
    """Truncate roubles to three decimal places without affecting rounding to kopecks or thousands.

    Any amount that fits the marts then has at most 18 digits, which Spark stores as a single long.
    """
    truncated = F.when(F.col(roubles) < 0, F.ceil(roubles, 3)).otherwise(
        F.floor(roubles, 3)
    )
    return truncated.cast(DecimalType(ROUBLES.precision - ROUBLES.scale + 3, 3))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
