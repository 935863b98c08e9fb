"""Monetary aggregates, safe division and exact rounding.

Rounded results use decimal division so that ties round correctly: 201 / 200 is 1.005 and not
1.00499.... Division by zero always returns null, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, count, isnan, lit, try_divide, when

from marketloom.functions.columns import ColumnOrName, as_column
from marketloom.schemas import MONEY

# Dividing these two types keeps 16 decimal places in Spark, versus 6 for two uncast sums.
_DIVIDEND_TYPE = "decimal(26,6)"
_DIVISOR_TYPE = "decimal(20,2)"


def money_sum(value: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or null if there are no non-null values."""
    return F.sum(value).cast(MONEY)


def money_sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(value)).cast(MONEY)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return when(~isnan(as_column(value)), as_column(value))


def is_finite(value: ColumnOrName) -> Column:
    """Check that ``value`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(as_column(part) * 100, total)


def rounded_ratio(
    dividend: ColumnOrName,
    divisor: ColumnOrName,
    scale: int = 2,
    *,
    half_even: bool = False,
) -> Column:
    """Return the quotient as a decimal, rounded HALF_UP, or HALF_EVEN if ``half_even`` is set."""
    quotient = try_divide(
        as_column(dividend).cast(_DIVIDEND_TYPE), as_column(divisor).cast(_DIVISOR_TYPE)
    )
    round_fn = bround if half_even else F.round
    return round_fn(quotient, scale).cast(f"decimal(18,{scale})")


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Return the percentage as a decimal, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(as_column(part) * 100, total, scale, half_even=half_even)


def rounded_mean(
    value: ColumnOrName, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Aggregate function: return the mean of integer or monetary values, rounding only once."""
    return rounded_ratio(F.sum(value), count(value), scale, half_even=half_even)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``, to two decimal places."""
    return rounded_percent(as_column(current) - as_column(previous), previous)
