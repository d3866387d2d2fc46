"""Versions of keyed rows with the time spans in which they were current, and
what they tell: a table as it stood at any time, and how totals were restated."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions import as_decimal
from fiscalspark.operators.upsert import differs


def version_spans(versions: DataFrame, keys, compare, seq_col: str, null_safe: bool = False) -> DataFrame:
    """The versions that an upsert in order of seq_col would have written.

    versions holds at most one row per (keys, seq_col).  The first of a key
    counts, and each later one in which a compared column differs from the one
    before (NULL read as 0, or null-safely).  They get `version`, from 1,
    `valid_from`, their seq_col, and `valid_to`, that of the key's next version
    or NULL.  A key's rows are one per load, so no window grows with a load.
    """
    order = Window.partitionBy(*keys).orderBy(seq_col)
    before = {c: F.lag(c).over(order) for c in compare}
    changed = (F.row_number().over(order) == 1) | differs(before, {c: F.col(c) for c in compare}, compare, null_safe)
    kept = versions.withColumn("_changed", changed).where("_changed").drop("_changed")
    return (kept.withColumn("version", F.row_number().over(order).cast("bigint"))
            .withColumn("valid_from", F.col(seq_col)).withColumn("valid_to", F.lead(seq_col).over(order)))


def as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The versions that were current at an instant; a version holds from its valid_from on."""
    at = F.lit(instant).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def restatement_triangle(history: DataFrame, until: datetime) -> DataFrame:
    """Per month, ministry and age in months since the month closed: the agencies
    known by then and their committed and paid totals, as they stood at that time.

    Age 0 is the start of the next month.  Ages that lie after `until` are left
    out.  A version enters every age within its span, so the rows grow with the
    ages a version lasted, not with their square.
    """
    month = _month_number(F.col("month"))
    # Cutoffs are starts of months: the first after valid_from, the last that isn't after valid_to.
    first = F.greatest(_month_number(F.col("valid_from")) - month, F.lit(0))
    last = F.least(_month_number(F.coalesce("valid_to", F.lit(until).cast("timestamp_ntz"))), _month_number(F.lit(until))) - month - 1
    known = history.where(F.col("ministry").isNotNull()).withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    known = known.withColumn("age", F.explode(F.sequence("_first", "_last")))
    return known.groupBy("month", "ministry", "age").agg(
        F.count("*").alias("agency_count"), as_decimal(F.sum("committed")).alias("total_committed"), as_decimal(F.sum("paid")).alias("total_paid"))
