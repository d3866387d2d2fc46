"""How ministries progress through the year: execution to date, a projection to
the year's end, and series that survive reorganisations.

Silver is first reduced to one row per ministry and month, so the windows run
over the months of one ministry only.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions import as_decimal, pct


def year_to_date_execution(silver: DataFrame) -> DataFrame:
    """Per month and ministry: committed, settled and paid since January, the
    share of commitments paid, and that share at the same point of the year
    before, whether or not that month has rows.  Rows without a ministry are
    left out; sums are NULL where every value is."""
    months = silver.where(F.col("ministry").isNotNull() & F.col("month").isNotNull()).groupBy("ministry", "month").agg(
        *[F.sum(c).alias(c) for c in ("committed", "settled", "paid")])
    year = Window.partitionBy("ministry", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    months = months.select("ministry", "month", *[as_decimal(F.sum(c).over(year)).alias(f"{c}_to_date") for c in ("committed", "settled", "paid")])
    months = months.withColumn("execution_pct", pct(F.col("paid_to_date"), F.col("committed_to_date")))
    # The latest month at least 12 months back; it counts if it lies in the year before.
    number = F.year("month") * 12 + F.month("month")
    back = Window.partitionBy("ministry").orderBy(number).rangeBetween(-23, -12)
    prior = F.last(F.struct(F.year("month").alias("year"), "execution_pct")).over(back)
    return months.withColumn("_prior", prior).select(
        "month", "ministry", "committed_to_date", "settled_to_date", "paid_to_date", "execution_pct",
        F.when(F.col("_prior.year") == F.year("month") - 1, F.col("_prior.execution_pct")).alias("prior_execution_pct"))


def year_end_projection(silver: DataFrame, as_of: date) -> DataFrame:
    """What each ministry will have committed and paid by the end of as_of's
    year: the sum of the year's full months, scaled by how the ministry's whole
    earlier years compare with the same months of them.  Ministries without
    rows in these months have no row."""
    day, year = F.col("month"), F.year("month")
    full = F.month("month") < as_of.month
    now, before = (year == as_of.year) & full, year < as_of.year
    over = lambda c, rows: as_decimal(F.sum(F.when(rows, F.col(c))))
    sums = silver.where(F.col("ministry").isNotNull() & day.isNotNull()).groupBy("ministry").agg(
        F.count_if(now).alias("_rows"),
        *[over(c, rows).alias(f"{c}_{name}") for c in ("committed", "paid") for name, rows in (("to_date", now), ("whole", before), ("part", before & full))])
    projected = {c: F.try_divide(F.col(f"{c}_to_date").cast("double") * F.col(f"{c}_whole").cast("double"), F.col(f"{c}_part").cast("double"))
                 for c in ("committed", "paid")}
    return sums.where("_rows > 0").select(
        "ministry", "committed_to_date", "paid_to_date", projected["committed"].alias("projected_committed"), projected["paid"].alias("projected_paid"),
    ).withColumn("projected_execution_pct", F.try_divide(100 * F.col("projected_paid"), F.col("projected_committed")))


def current_ministries(staged: DataFrame) -> DataFrame:
    """The ministry that each agency's latest delivered record names.  An empty code names no agency."""
    named = staged.where(F.col("ministry").isNotNull() & (F.col("agency_code") != ""))
    latest = named.groupBy("agency_code").agg(F.max(F.struct("loaded_at", "month", "ministry")).alias("_latest"))
    return latest.select("agency_code", F.col("_latest.ministry").alias("current_ministry"))


def comparable_series(silver: DataFrame, staged: DataFrame) -> DataFrame:
    """Monthly totals per ministry as if agencies had always belonged to the
    ministry that their latest delivered record names.  moved_paid is the part
    of total_paid that Silver has under another ministry, or under none."""
    rows = silver.join(current_ministries(staged), "agency_code", "left").withColumn("_own", F.coalesce("current_ministry", "ministry"))
    moved = ~F.col("ministry").eqNullSafe(F.col("_own"))
    sums = rows.where(F.col("_own").isNotNull()).groupBy("month", F.col("_own").alias("ministry")).agg(
        as_decimal(F.sum("committed")).alias("total_committed"), as_decimal(F.sum("paid")).alias("total_paid"),
        as_decimal(F.sum(F.when(moved, F.col("paid")))).alias("moved_paid"))
    return sums.select("month", "ministry", "total_committed", "total_paid", pct(F.col("total_paid"), F.col("total_committed")).alias("execution_pct"), "moved_paid")
