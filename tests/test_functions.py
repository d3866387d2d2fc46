from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalspark.functions import named_period, numeric_period, parse_amount, parse_period, pct, pct_if_positive


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,expected", [
    ("1.234,56", Decimal("1234.56")), ('"1.234,56"', Decimal("1234.56")), ("  -1.000,5 ", Decimal("-1000.50")),
    ("1234.56", Decimal("123456.00")), ("1,005", Decimal("1.01")), ("-1,005", Decimal("-1.01")),
    ("0,00", Decimal("0.00")), ("+5", Decimal("5.00")), (",5", Decimal("0.50")),
    ("1,2,3", None), ("R$ 10,00", None), ("- 5,00", None), ("(5,00)", None),
    ("1.000.000.000.000.000.000,00", None), ("999.999.999.999.999.999,99", Decimal("999999999999999999.99")),
    ("NULL", None), ("", None), (None, None), (" 10,00", None), ("１０,00", None), ("1e5", None),
])
def test_amounts(spark, text, expected):
    assert one(spark, parse_amount, text) == expected


@pytest.mark.parametrize("text,numeric,named", [
    ("03/25", date(2025, 3, 1), None), (" 3/25 ", date(2025, 3, 1), None), ("12/99", date(2099, 12, 1), None),
    ("mar/25", None, date(2025, 3, 1)), ("MAR/25", None, date(2025, 3, 1)), ("fev/25", None, date(2025, 2, 1)),
    (" dez/21  ", None, date(2021, 12, 1)), ("13/25", None, None), ("00/24", None, None), ("03/2025", None, None),
    ("2025-03", None, None), ("fevereiro/25", None, None), ("", None, None), ("NULL", None, None),
    ("0 3/25", None, None), ("\t03/25", None, None),
])
def test_periods(spark, text, numeric, named):
    assert one(spark, numeric_period, text) == numeric
    assert one(spark, named_period, text) == named
    assert one(spark, parse_period, text) == (numeric or named)


def test_pct_rounds_quotient_then_percentage(spark):
    df = spark.createDataFrame([(Decimal("123449999.99"), Decimal("1000000000.00")), (Decimal("1"), Decimal("0")),
                                (Decimal("5"), None), (Decimal("-20"), Decimal("100")), (None, Decimal("3"))],
                               "x decimal(20,2), y decimal(20,2)")
    got = [r[0] for r in df.select(pct(F.col("x"), F.col("y"))).collect()]
    assert got == [Decimal("12.35"), None, None, Decimal("-20.00"), None]
    pos = [r[0] for r in df.select(pct_if_positive(F.col("x"), F.col("y"))).collect()]
    assert pos == [Decimal("12.35"), Decimal("0"), Decimal("0"), Decimal("-20.00"), None]


def test_a_final_line_feed_spoils_amounts_and_periods(spark):
    from fiscalspark.functions.amounts import parse_amount
    from fiscalspark.functions.periods import named_period, numeric_period
    from pyspark.sql import functions as F

    r = spark.range(1).select(parse_amount(F.lit("10,00\n")), numeric_period(F.lit("03/25\n")), named_period(F.lit("mar/25\n"))).first()
    assert tuple(r) == (None, None, None)
