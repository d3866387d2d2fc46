"""Column expressions shared by the jobs: null markers, amount and period
parsing, percentages and label bands.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from fiscalspark.functions.text import null_marker, is_missing, trim_spaces, present
from fiscalspark.functions.amounts import parse_amount, AMOUNT_COLUMNS
from fiscalspark.functions.periods import numeric_period, named_period, parse_period, MONTH_ABBREVIATIONS
from fiscalspark.functions.ratios import pct, pct_if_positive, mean_rounded, as_decimal

__all__ = [
    "null_marker", "is_missing", "trim_spaces", "present",
    "parse_amount", "AMOUNT_COLUMNS",
    "numeric_period", "named_period", "parse_period", "MONTH_ABBREVIATIONS",
    "pct", "pct_if_positive", "mean_rounded", "as_decimal",
]
