"""Global ranks without gathering every row into one task.

rank() over an unpartitioned window moves the whole input to a single
partition.  Here the values are cut into ranges that grow with their magnitude,
rows are ranked inside each range, and the ranges' totals give each range its
offset.  Ties share a rank and leave gaps, as with SQL RANK.  Building the plan
runs no job.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 16


def rank_by(df: DataFrame, value: str, rank_col: str, descending: bool = True,
            ranges: int = DEFAULT_RANGES) -> DataFrame:
    """df with `rank_col`: 1 plus the number of rows with a strictly better
    `value` (larger when descending).  NULL values are ranked after all others
    and tie with each other.  Each doubling of the value has `ranges` ranges."""
    v = F.col(value).cast("double")
    # Grows with the value, so every value of one range lies before every value
    # of the next.  NULL has the NULL range.
    keyed = df.withColumn("_range", (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * ranges)).cast("int"))
    order = lambda c: F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()
    # The totals read the same columns as the ranks, so that Spark computes df's last shuffle once for both.
    totals = keyed.groupBy("_range").agg(F.count("*").alias("_total"), F.max(F.xxhash64(*df.columns)).alias("_all")).where("_all IS NOT NULL")
    # One row per range: a double has some 2,000 doublings at most, so this is small whatever the input.
    prior = Window.orderBy(order("_range")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_range").alias("_of"), F.coalesce(F.sum("_total").over(prior), F.lit(0)).alias("_offset"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(order(value)))
    return (keyed.withColumn("_within", within).join(F.broadcast(offsets), F.col("_range").eqNullSafe(F.col("_of")), "left")
            .select(*df.columns, (F.col("_offset") + F.col("_within")).cast("int").alias(rank_col)))
