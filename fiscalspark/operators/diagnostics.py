"""Diagnostics the upserts do not surface: repeated loads, restated months,
renamed agencies, duplicate Silver keys, Gold drift, the balance of every load
and inflated amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions import as_decimal
from fiscalspark.operators.staging import classify_bronze, dedupe_staged_keys, split_staged
from fiscalspark.schemas import GOLD_MEASURES, SILVER_AMOUNTS


def bronze_double_loads(bronze: DataFrame) -> DataFrame:
    """File versions (path, size, modification time) appended under more than
    one distinct loaded_at."""
    g = bronze.groupBy("file_path", "file_size", "file_modified_at").agg(
        F.count_distinct("loaded_at").alias("loads"), F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return g.where(F.col("loads") > 1).select(
        "file_path", "file_size", "file_modified_at", F.col("loads").cast("bigint"), F.col("rows").cast("bigint"),
        "first_loaded_at", "last_loaded_at")


def restated_keys(staged: DataFrame, keys=("agency_code", "month")) -> DataFrame:
    """Keys delivered with at least two distinct amount tuples (compared
    null-safely), with how many loads carried them and when."""
    # First collapse to one row per (key, amount tuple, load): a partial
    # aggregation, so a key repeated in many deliveries is combined early.
    per_load = staged.groupBy(*keys, *SILVER_AMOUNTS, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    version = F.struct(*[F.col(c) for c in SILVER_AMOUNTS])
    g = per_load.groupBy(*keys).agg(
        F.count_distinct(version).alias("versions"), F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    return g.where(F.col("versions") >= 2).select(
        *keys, F.col("versions").cast("bigint"), F.col("loads").cast("bigint"), "first_loaded_at",
        "last_loaded_at")


def agency_renames(staged: DataFrame) -> DataFrame:
    """Agency codes delivered under two or more distinct names, with the names
    sorted by code point."""
    names = staged.where(F.col("agency").isNotNull()).select("agency_code", "agency").distinct()
    g = names.groupBy("agency_code").agg(F.count(F.lit(1)).alias("name_count"),
                                         F.array_sort(F.collect_list("agency")).alias("names"))
    return g.where(F.col("name_count") >= 2).select("agency_code", F.col("name_count").cast("bigint"), "names")


def silver_duplicate_keys(silver: DataFrame, keys=("agency_code", "month")) -> DataFrame:
    """Keys held by more than one Silver row; identical tells whether all of
    them are equal in every column (NULL equal to NULL)."""
    others = [c for c in silver.columns]
    g = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("_distinct"))
    return g.where(F.col("rows") > 1).select(*keys, F.col("rows").cast("bigint"),
                                             (F.col("_distinct") == 1).alias("identical"))


def gold_drift(rollup: DataFrame, gold: DataFrame) -> DataFrame:
    """Pairs (month, ministry) only in the rollup (missing_in_gold), only in
    Gold (missing_in_silver), or in both with a measure or agency count that
    differs null-safely (different)."""
    cols = list(GOLD_MEASURES) + ["agency_count"]
    r = rollup.select("month", "ministry", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    g = gold.select("month", "ministry", *[F.col(c).alias(f"g_{c}") for c in cols], F.lit(True).alias("_g"))
    j = r.join(g, ["month", "ministry"], "full_outer")
    same = None
    for c in cols:
        e = F.col(f"r_{c}").eqNullSafe(F.col(f"g_{c}"))
        same = e if same is None else same & e
    status = (F.when(F.col("_g").isNull(), F.lit("missing_in_gold"))
              .when(F.col("_r").isNull(), F.lit("missing_in_silver"))
              .when(~same, F.lit("different")))
    return j.select("month", "ministry", status.alias("status")).where(F.col("status").isNotNull())


def control_totals(bronze: DataFrame) -> DataFrame:
    """Per delivered file and load: how many rows, and how much paid money, are
    current in their key, superseded by another row, or rejected.  The three
    fates add up to what was read.  Current rows are counted where they are
    kept, so only the deduplication moves rows."""
    file = ["source_file", "loaded_at"]
    rows = classify_bronze(bronze)
    total = lambda c: F.coalesce(as_decimal(F.sum(c)), as_decimal(F.lit(0)))
    rejected = F.col("_reject").isNotNull()
    read = rows.groupBy(*file).agg(F.count("*").alias("rows_read"), F.count_if(rejected).alias("rows_rejected"), total("paid").alias("paid_read"),
                                   total(F.when(rejected, F.col("paid"))).alias("paid_rejected"))
    current = dedupe_staged_keys(split_staged(rows)[0]).groupBy(*file).agg(F.count("*").alias("_rows"), total("paid").alias("_paid"))
    both = read.join(current.toDF("_file", "_load", "_rows", "_paid"), F.col("source_file").eqNullSafe(F.col("_file")) & (F.col("loaded_at") == F.col("_load")), "left")
    both = both.withColumn("rows_current", F.coalesce("_rows", F.lit(0))).withColumn("paid_current", F.coalesce("_paid", as_decimal(F.lit(0))))
    return both.select(*file, "rows_read", "rows_current", (F.col("rows_read") - F.col("rows_current") - F.col("rows_rejected")).alias("rows_superseded"),
                       "rows_rejected", "paid_read", "paid_current",
                       as_decimal(F.col("paid_read") - F.col("paid_current") - F.col("paid_rejected")).alias("paid_superseded"), "paid_rejected")


def inflated_amounts(kept: DataFrame, measures=("committed", "settled", "paid"), factor: int = 10, min_amounts: int = 6) -> DataFrame:
    """Amounts at least `factor` times the agency's usual level, as when a
    decimal point was read as a thousands separator.

    kept has one row per agency and month.  The usual level is the exact median
    of the absolute amounts of that agency and measure, where it is above zero
    and rests on at least min_amounts of them.
    """
    amounts = kept.where(F.col("agency_code") != "").select(
        "agency_code", "month", "source_file", "loaded_at",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("amount")) for m in measures])).alias("_m"))
    amounts = amounts.select("agency_code", "month", "source_file", "loaded_at", "_m.*").where(F.col("amount").isNotNull())
    size = F.abs("amount")
    # An agency has at most one amount per month, so the list stays short.
    ordered = F.sort_array(F.collect_list(size).over(Window.partitionBy("agency_code", "measure")))
    n = F.size("_all")
    twice = F.col("_all")[F.floor((n - 1) / 2).cast("int")] + F.col("_all")[F.floor(n / 2).cast("int")]
    found = amounts.withColumn("_all", ordered).where(n >= min_amounts).withColumn("_twice", twice)
    return found.where((F.col("_twice") > 0) & (2 * size >= factor * F.col("_twice"))).select(
        "agency_code", "month", "measure", "amount", (F.col("_twice").cast("double") / 2).alias("usual"), "source_file", "loaded_at")
