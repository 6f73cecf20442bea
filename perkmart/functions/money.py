"""Arithmetic on monetary amounts that handles nulls and floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, signum, try_divide, when

from perkmart.functions.columns import ColumnOrName, as_column

# Sums of doubles vary slightly with row order. Differences this small are floating-point error.
ABSOLUTE_TOLERANCE = 1e-9
# A sum this small relative to the magnitude of its inputs is also floating-point error.
RELATIVE_TOLERANCE = 1e-12


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def _zero_if_negligible(total: Column, magnitude: Column) -> Column:
    return when(F.abs(total) <= RELATIVE_TOLERANCE * magnitude, 0).otherwise(total)


def net_sum(amount: ColumnOrName) -> Column:
    """Sum a column, returning exactly 0 if the amounts cancel out, regardless of row order."""
    return _zero_if_negligible(F.sum(amount), F.sum(F.abs(as_column(amount))))


def net_total(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Add two amounts, returning exactly 0 if they cancel out. Nulls are treated as 0."""
    first = zero_if_null(first)
    return _zero_if_negligible(first + zero_if_null(second), F.abs(first))


def total_discount(
    voucher_discount: ColumnOrName, promo_discount: ColumnOrName
) -> Column:
    """Return a voucher's weight in a transaction: its discount plus its receipt's promotions."""
    return net_total(voucher_discount, promo_discount)


def safe_divide(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null for a null or zero divisor. Aggregate divisors with :func:`net_sum`."""
    return try_divide(amount, divisor)


def round_money(amount: ColumnOrName, places: int = 2) -> Column:
    """Round half away from zero, including values just below a tie due to floating-point error.

    This makes the result independent of summation order, and avoids the decimal conversion
    that ``F.round`` does for every value.
    """
    amount = as_column(amount)
    scale_factor = 10.0**places
    magnitude = (
        floor((F.abs(amount) + ABSOLUTE_TOLERANCE) * scale_factor + 0.5) / scale_factor
    )
    # A very large double has no fractional digits to round, and ``floor`` would overflow on it.
    has_fraction = F.abs(amount) * scale_factor < 2.0**52
    return when(has_fraction, signum(amount) * magnitude + 0.0).otherwise(amount)
