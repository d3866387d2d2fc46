"""Brazilian-format money text (1.234,56) to decimal(20,2)."""

from pyspark.sql import Column

from fiscalspark.functions.text import null_marker, trim_spaces

# The five money columns of the current layout, in delivery order.
AMOUNT_COLUMNS = ("committed", "settled", "paid", "carryover", "carryover_paid")

# After quotes and thousands dots are removed and the decimal comma becomes a
# period: an optional sign, ASCII digits, at most one period, one digit at least.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def normalize_amount_text(c: Column) -> Column:
    """Trim spaces, then in one pass turn every comma into a period and delete
    every period and double quote of the original text."""
    from pyspark.sql import functions as F

    return F.translate(trim_spaces(null_marker(c)), ',."', ".")


def parse_amount(c: Column, precision: int = 20, scale: int = 2) -> Column:
    """Parse an amount to decimal(precision, scale), rounding half away from zero.

    US-format text such as 1234.56 therefore reads as 123456.00, as the
    deliveries' own loader did.  Text that is not a plain signed number, or
    whose integer part does not fit the precision, becomes NULL; the row is
    always kept.
    """
    from pyspark.sql import functions as F

    normalized = normalize_amount_text(c)
    return F.when(normalized.rlike(_NUMBER), normalized.try_cast(f"decimal({precision},{scale})"))
