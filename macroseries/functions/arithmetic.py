"""Exact decimal arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, try_divide, try_mod

from macroseries.functions import ColumnOrName, as_column
from macroseries.schemas import BILLIONS_TYPE, TWO_DECIMALS_TYPE


def decimal_literal(number: float | Decimal) -> Column:
    """Return a decimal literal, so that comparisons with thresholds such as 0.1 are exact."""
    return lit(Decimal(str(number)))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName, scale: int) -> Column:
    """Return the quotient rounded to ``scale`` decimal places, or null if the divisor is zero.

    Spark rounds a decimal quotient to fit its type, which can push a value just below a tie onto
    it. Subtracting the remainder first truncates at ``scale + 1`` places and avoids double rounding.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    remainder = try_mod(dividend, divisor * _power_of_ten(-scale - 1))
    return F.round(try_divide(dividend - remainder, divisor), scale)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimals. Null if ``total`` is zero."""
    return (ratio(part, total, 4) * 100).cast(TWO_DECIMALS_TYPE)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def to_billions(dollars: ColumnOrName) -> Column:
    """Convert a dollar amount to billions, rounded to three decimal places."""
    return (as_column(dollars) * _power_of_ten(-9)).cast(BILLIONS_TYPE)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate the non-null values to their unweighted mean, rounded to two decimal places."""
    return avg(value).cast(TWO_DECIMALS_TYPE)


def _power_of_ten(exponent: int) -> Column:
    return expr(f"1E{exponent}BD")
