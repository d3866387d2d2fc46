"""Text helpers.  Deliveries mark a missing field as an empty field or the
literal text NULL; both count as NULL before any other cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that stand for a missing value.
NULL_MARKERS = ("", "NULL")


def is_missing(c: Column) -> Column:
    """True when the raw text is NULL, empty or exactly NULL."""
    return c.isNull() | c.isin(*NULL_MARKERS)


def present(c: Column) -> Column:
    """True when the raw text carries a value (the negation of is_missing)."""
    return ~is_missing(c)


def null_marker(c: Column) -> Column:
    """The raw text, or NULL when it is a missing-value marker."""
    return F.when(present(c), c)


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces are kept."""
    return F.trim(c)
