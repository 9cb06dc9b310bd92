"""Monetary expressions: exact cents for the ledger and reproducible sums for unrounded marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

HALF_CENT = 0.005
# At or above this magnitude, a double loses the third decimal place needed to round to cents.
CENTS_LIMIT = 1e12


def cents(number: Column) -> Column:
    """Round a double half up to cents using its decimal representation (1.005 becomes 1.01).

    Return null for NaN and for magnitudes at or above ``CENTS_LIMIT``.
    """
    return when(F.abs(number) < CENTS_LIMIT, number.try_cast(AMOUNT_TYPE))


def as_total(amount: Column) -> Column:
    """Cast an exact amount to the type used for report totals, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, returning 0.00 if there are none."""
    return as_total(F.sum(amount))


def stable_sum(number: Column) -> Column:
    """Sum doubles without order-dependent floating-point drift.

    A plain sum accumulates rounding error, so its last digits vary with the partitioning. This
    splits each value into whole cents, which sum exactly, and a remainder that is zero for
    typical amounts. Sub-cent precision is preserved. NaN and Infinity propagate through the
    remainder as they do in a plain sum.
    """
    whole_cents = when(F.abs(number) < CENTS_LIMIT, rint(number * 100)).otherwise(0.0)
    return F.sum(whole_cents) / 100 + F.sum(number - whole_cents / 100)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
