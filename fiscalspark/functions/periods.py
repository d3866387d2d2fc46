"""Accounting-period text to the first day of the month.

Two shapes occur in deliveries: numeric (03/25, 3/25) and Portuguese month
abbreviations (mar/25, FEV/25).  The two-digit year always means 20YY.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalspark.functions.text import null_marker, trim_spaces

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")

_NUMERIC = r"^([0-9]{1,2})/([0-9]{2})\z"
_NAMED = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r")/([0-9]{2})\z"


def _first_of_month(year_2d: Column, month: Column) -> Column:
    return F.make_date(F.lit(2000) + year_2d.cast("int"), month, F.lit(1))


def numeric_period(c: Column) -> Column:
    """03/25 or 3/25 (spaces trimmed at both ends) to 2025-03-01; anything
    else, including month 13, four-digit years and names, to NULL."""
    t = trim_spaces(null_marker(c))
    month = F.regexp_extract(t, _NUMERIC, 1).try_cast("int")
    valid = t.rlike(_NUMERIC) & month.between(1, 12)
    return F.when(valid, _first_of_month(F.regexp_extract(t, _NUMERIC, 2), month))


def named_period(c: Column) -> Column:
    """mar/25 or MAR/25 (case ignored, spaces trimmed) to 2025-03-01; anything
    else, including full month names and four-digit years, to NULL."""
    t = F.lower(trim_spaces(null_marker(c)))
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(names, F.regexp_extract(t, _NAMED, 1)).cast("int")
    return F.when(t.rlike(_NAMED), _first_of_month(F.regexp_extract(t, _NAMED, 2), month))


def parse_period(c: Column) -> Column:
    """The numeric rule, else the named rule."""
    return F.coalesce(numeric_period(c), named_period(c))
