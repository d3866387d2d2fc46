"""Percentages and means with the exact decimal rounding the reports use.

Sums of decimal(20,2) are decimal(30,2); dividing two of them gives Spark's
decimal(38,8) quotient, rounded half away from zero to eight places, which is
then scaled by 100 and rounded half away from zero to two places.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(c: Column, precision: int = 30, scale: int = 2) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def pct(x: Column, y: Column) -> Column:
    """round(round(x / y, 8) * 100, 2) as decimal(38,2); NULL when y is 0 or NULL.
    A negative denominator is allowed and gives a signed ratio."""
    quotient = F.try_divide(as_decimal(x), as_decimal(y))
    return F.round(quotient * 100, 2).cast("decimal(38,2)")


def pct_if_positive(x: Column, y: Column) -> Column:
    """pct(x, y) when y > 0, else 0 (also for a NULL y), as the Gold rollup does."""
    return F.when(y > 0, pct(x, y)).otherwise(F.lit(0).cast("decimal(38,2)"))


def mean_rounded(c: Column) -> Column:
    """Mean of non-null values rounded half away from zero to two places,
    computed from the exact sum so no intermediate rounding leaks in."""
    return F.round(F.try_divide(as_decimal(F.sum(as_decimal(c))), F.count(c)), 2).cast("decimal(38,2)")
