"""Bronze text to typed rows.

Every operator here is one narrow projection and filter over Bronze (no
shuffle), except the deduplication and the per-load profile, which are
aggregations with map-side partial aggregation, so a key or a load that holds
a large share of the rows is combined on the map side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.functions import (AMOUNT_COLUMNS, is_missing, named_period, null_marker, numeric_period,
                                   parse_amount, parse_period, present, trim_spaces)
from fiscalspark.schemas import BRONZE_WIDTHS, FILE_COLUMNS, LAYOUT_A_FIELDS, LAYOUT_B_FIELDS

# Order in which staged rows of one key are compared to choose the kept one:
# latest load, then greatest file name, then the greatest payload.
DEDUPE_ORDER = ("loaded_at", "source_file", "paid", "committed", "settled", "carryover", "carryover_paid",
                "agency", "ministry")

STAGED_COLUMNS = ("agency_code", "month", "ministry", "agency") + AMOUNT_COLUMNS + ("source_file", "loaded_at")


def normalize_amounts(bronze: DataFrame, cols=AMOUNT_COLUMNS) -> DataFrame:
    """Every Bronze row with its amounts parsed; a bad amount is NULL, the row stays."""
    return bronze.select("file_path", "loaded_at", *[parse_amount(F.col(c)).alias(c) for c in cols])


def period_lookup(bronze: DataFrame, rule: str = "numeric") -> DataFrame:
    """One row per distinct non-null period text with the month it parses to."""
    parse = {"numeric": numeric_period, "named": named_period, "either": parse_period}[rule]
    periods = bronze.select("period").where(F.col("period").isNotNull()).distinct()
    return periods.select("period", parse(F.col("period")).alias("month"))


def _code(c="agency_code"):
    return trim_spaces(null_marker(F.col(c)))


def _staged_projection(month):
    return [
        _code().alias("agency_code"),
        month.alias("month"),
        trim_spaces(null_marker(F.col("ministry"))).alias("ministry"),
        trim_spaces(null_marker(F.col("agency"))).alias("agency"),
        *[parse_amount(F.col(c)).alias(c) for c in AMOUNT_COLUMNS],
        F.col("source_file"),
        F.col("loaded_at"),
    ]


def stage_silver(bronze: DataFrame) -> DataFrame:
    """Current-layout Bronze rows typed for Silver, keeping only rows with both
    keys.  A code made of spaces trims to the empty string and is kept."""
    month = parse_period(F.col("period"))
    staged = bronze.select(*_staged_projection(month))
    return staged.where(F.col("agency_code").isNotNull() & F.col("month").isNotNull())


def key_rejects(bronze: DataFrame) -> DataFrame:
    """The Bronze rows stage_silver drops, with the reason."""
    reason = (F.when(is_missing(F.col("agency_code")), F.lit("missing_code"))
              .when(parse_period(F.col("period")).isNull(), F.lit("bad_period")))
    return (bronze.select("file_path", "loaded_at", "period", "agency_code", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def classify_bronze(bronze: DataFrame) -> DataFrame:
    """Every Bronze row typed as stage_silver types it, with the raw key texts
    and `_reject`, the key_rejects reason or NULL for rows that stage."""
    month = parse_period(F.col("period"))
    reason = (F.when(is_missing(F.col("agency_code")), F.lit("missing_code"))
              .when(month.isNull(), F.lit("bad_period")))
    return bronze.select(*_staged_projection(month), F.col("file_path"), F.col("period").alias("_raw_period"),
                         F.col("agency_code").alias("_raw_code"), reason.alias("_reject"))


def split_staged(classified: DataFrame):
    """(staged rows, rejected rows) of classify_bronze's output."""
    staged = classified.where(F.col("_reject").isNull()).select(*STAGED_COLUMNS)
    rejects = classified.where(F.col("_reject").isNotNull()).select(
        "file_path", "loaded_at", F.col("_raw_period").alias("period"), F.col("_raw_code").alias("agency_code"),
        F.col("_reject").alias("reason"))
    return staged, rejects


def dedupe_staged_keys(staged: DataFrame, keys=("agency_code", "month"), order=DEDUPE_ORDER) -> DataFrame:
    """One row per key: the greatest row by `order` (NULL lowest), with
    `copies`, the number of staged rows of that key.

    Expressed as max over a struct, which Spark aggregates partially on the
    map side, so a key repeated across many deliveries never gathers all its
    rows in one task.
    """
    payload = [c for c in staged.columns if c not in keys]
    order = [c for c in order if c in payload]
    rest = [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = staged.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("copies"))
    cols = [F.col(k) for k in keys] + [F.col("_best")[c].alias(c) for c in payload] + [F.col("copies")]
    return out.select(*cols)


def bronze_parse_profile(bronze: DataFrame) -> DataFrame:
    """Per load (file_path, loaded_at): rows, key rejects, unparseable present
    periods, unparseable present amounts and missing amounts."""
    month = parse_period(F.col("period"))
    rejected = is_missing(F.col("agency_code")) | month.isNull()
    bad_period = present(F.col("period")) & month.isNull()
    bad_amounts = sum((F.when(present(F.col(c)) & parse_amount(F.col(c)).isNull(), 1).otherwise(0)
                       for c in AMOUNT_COLUMNS), F.lit(0))
    missing = sum((F.when(is_missing(F.col(c)), 1).otherwise(0) for c in AMOUNT_COLUMNS), F.lit(0))
    return bronze.groupBy("file_path", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(bad_period).alias("bad_periods"),
        F.sum(bad_amounts).cast("bigint").alias("bad_amounts"),
        F.sum(missing).cast("bigint").alias("missing_amounts"),
    )


def bronze_superset(bronze_b: DataFrame, bronze_a: DataFrame) -> DataFrame:
    """Both layouts as one text table in the current layout, tagged b or a;
    older-layout rows get NULL agency_code and carryover_paid."""
    cols = list(LAYOUT_B_FIELDS) + list(FILE_COLUMNS)

    def tag(df, layout):
        return df.select(F.lit(layout).alias("layout"),
                         *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in cols])

    return tag(bronze_b, "b").unionByName(tag(bronze_a, "a"))


def stage_layout_a(bronze_a: DataFrame) -> DataFrame:
    """Older-layout rows typed: month, trimmed names, four amounts; rows
    without a month are dropped."""
    month = parse_period(F.col("period"))
    return bronze_a.select(
        month.alias("month"),
        trim_spaces(null_marker(F.col("ministry"))).alias("ministry"),
        trim_spaces(null_marker(F.col("agency"))).alias("agency"),
        *[parse_amount(F.col(c)).alias(c) for c in LAYOUT_A_FIELDS[3:]],
        F.col("source_file"), F.col("loaded_at"),
    ).where(F.col("month").isNotNull())


def conform_bronze(bronze: DataFrame, widths=BRONZE_WIDTHS):
    """(rows whose fields fit the declared widths, rejects).  Rejects carry
    `overlong_column`, the first column, in declaration order, that is too long."""
    first = None
    for col, width in widths:
        cond = F.length(F.col(col)) > width
        first = F.when(cond, F.lit(col)) if first is None else first.when(cond, F.lit(col))
    tagged = bronze.withColumn("overlong_column", first)
    good = tagged.where(F.col("overlong_column").isNull()).drop("overlong_column")
    rejects = tagged.where(F.col("overlong_column").isNotNull())
    return good, rejects


def to_variant_bronze(bronze: DataFrame, fields=LAYOUT_B_FIELDS) -> DataFrame:
    """Each raw record as one variant object keyed by field name; a NULL field
    is kept as a variant null, so reading any key gives back the stored text."""
    record = F.to_variant_object(F.struct(*[F.col(c) for c in fields]))
    return bronze.select(record.alias("record"), "file_path", "loaded_at")
