"""Column expressions for ratios, rounding, occupancy rules and growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def exact_round(numerator: Column, denominator: Column, scale: int = 1, digits: int = 2,
                out_type: str = "decimal(38,2)") -> Column:
    """``round(numerator / denominator * scale, digits)`` in decimal arithmetic.

    Half away from zero; NULL when the denominator is NULL or 0. Inputs are
    counts or money with at most two decimals. The quotient of a decimal(30,2) by
    a decimal(22,2) keeps eight fractional digits, so the final rounding does not
    depend on binary floating-point error.
    """
    num = (numerator * F.lit(scale)).cast("decimal(30,2)")
    den = F.nullif(denominator, F.lit(0)).cast("decimal(22,2)")
    return F.round(F.try_divide(num, den), digits).cast(out_type)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Non-integer ratio as a double, NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def mean_of(c: Column) -> Column:
    """Mean of the non-NULL values as a double: ``sum(x) / count(x)``.

    The sum is taken in the column's own type (exact for decimals and integers),
    and only the quotient is floating point, so the result does not depend on
    the order rows arrive in. NULL over no rows.
    """
    return F.try_divide(F.sum(c).cast("double"), F.nullif(F.count(c), F.lit(0)).cast("double"))


def availability_or_zero(availability: Column) -> Column:
    return F.coalesce(availability, F.lit(0))


def booked_nights_clamped(availability: Column) -> Column:
    """``30 - availability`` clamped to 0..30, NULL availability read as 0."""
    return F.greatest(F.lit(0), F.least(F.lit(30), F.lit(30) - availability_or_zero(availability)))


def booked_nights_unclamped(availability: Column) -> Column:
    """``30 - availability`` with no clamp, NULL availability read as 0."""
    return F.lit(30) - availability_or_zero(availability)


def compound_annual_growth(first: Column, last: Column, first_month: Column, last_month: Column) -> Column:
    """``(last / first) ^ (1 / years) - 1``, with years = max(1, whole months) / 12.

    NULL when ``first`` is NULL or not positive, or ``last`` is NULL.
    """
    months = F.floor(F.months_between(last_month, first_month))
    years = F.greatest(F.lit(1), months).cast("double") / F.lit(12.0)
    growth = F.pow(last.cast("double") / first.cast("double"), F.lit(1.0) / years) - F.lit(1.0)
    return F.when(first.isNotNull() & (first > 0) & last.isNotNull(), growth)
