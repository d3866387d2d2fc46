"""Declared layouts of every layer.

Bronze keeps delivered text; the current layout (b) carries the agency code and
the carryover paid, the older layout (a) lacks both.  Silver is one row per
agency code and month, Gold one row per month and ministry.
"""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(20, 2)

# Record fields of a current-layout delivery, in file order.
LAYOUT_B_FIELDS = ("period", "agency_code", "ministry", "agency", "committed", "settled", "paid",
                   "carryover", "carryover_paid")
# Record fields of an older-layout delivery, in file order.
LAYOUT_A_FIELDS = ("period", "ministry", "agency", "committed", "settled", "paid", "carryover")
# File columns every Bronze row carries.
FILE_COLUMNS = ("source_file", "file_path", "file_size", "file_modified_at", "loaded_at")

# Column widths declared for Bronze text, in characters.  Columns not listed
# are unlimited.  The order is the order in which overlong fields are reported.
BRONZE_WIDTHS = (("period", 20), ("ministry", 200), ("agency", 200), ("committed", 50),
                 ("settled", 50), ("paid", 50), ("carryover", 50), ("carryover_paid", 50))

_FILE_FIELDS = [StructField("source_file", StringType()), StructField("file_path", StringType()),
                StructField("file_size", LongType()), StructField("file_modified_at", TimestampNTZType()),
                StructField("loaded_at", TimestampNTZType())]

BRONZE_B = StructType([StructField(c, StringType()) for c in LAYOUT_B_FIELDS] + _FILE_FIELDS)
# Bronze as the file load keeps it: both layouts in the current one's fields, with the layout's letter.
BRONZE = StructType([StructField("layout", StringType())] + BRONZE_B.fields)
BRONZE_A = StructType([StructField(c, StringType()) for c in LAYOUT_A_FIELDS] + _FILE_FIELDS)

SILVER = StructType([
    StructField("agency_code", StringType()), StructField("month", DateType()),
    StructField("ministry", StringType()), StructField("agency", StringType()),
    StructField("committed", MONEY), StructField("settled", MONEY), StructField("paid", MONEY),
    StructField("carryover", MONEY), StructField("carryover_paid", MONEY),
    StructField("loaded_at", TimestampNTZType()), StructField("updated_at", TimestampNTZType()),
    StructField("source_file", StringType()),
])

SILVER_KEY = ("agency_code", "month")
SILVER_AMOUNTS = ("committed", "settled", "paid", "carryover", "carryover_paid")

GOLD_MEASURES = ("total_committed", "total_settled", "total_paid", "total_carryover",
                 "total_carryover_paid", "execution_pct", "carryover_to_paid_pct")
GOLD = StructType(
    [StructField("month", DateType()), StructField("ministry", StringType())]
    + [StructField(c, MONEY) for c in GOLD_MEASURES]
    + [StructField("agency_count", LongType()), StructField("loaded_at", TimestampNTZType()),
       StructField("updated_at", TimestampNTZType())]
)
GOLD_KEY = ("month", "ministry")

# Records that no layout fits; line_no counts a file's records, its header being 1.
QUARANTINE = StructType([
    StructField("file_path", StringType()), StructField("file_size", LongType()), StructField("file_modified_at", TimestampNTZType()),
    StructField("line_no", LongType()), StructField("line", StringType()), StructField("field_count", IntegerType()),
    StructField("quarantined_at", TimestampNTZType()),
])
# File versions that loads took; a load counts once its versions are here.
LOADED_FILES = StructType([
    StructField("file_path", StringType()), StructField("file_size", LongType()), StructField("modified_at", TimestampNTZType()),
    StructField("load", StringType()), StructField("loaded_at", TimestampNTZType()),
])


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to its types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])
