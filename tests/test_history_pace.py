"""Versions, restatements, pace through the year, control totals, inflated
amounts, views and withdrawn files, against hand-worked rows and plain versions."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from fiscalspark.operators import diagnostics, history, pace
from fiscalspark.plans import jobs, refresh
from fiscalspark.schemas import SILVER


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def silver(spark, rows):
    """Silver rows of (code, month, ministry, committed, paid)."""
    table = [(c, date.fromisoformat(m + "-01"), o, "A", a and Decimal(a), None, p and Decimal(p), None, None, datetime(2025, 1, 1), None, "f") for c, m, o, a, p in rows]
    return spark.createDataFrame(table, SILVER)


def test_current_versions_equal_the_replay_and_any_time_can_be_read(spark, sf001):
    versions = jobs.silver_history(spark, sf001).cache()
    rebuilt = jobs.rebuild_silver_from_bronze(spark, sf001)
    columns = [c for c in rebuilt.columns if c not in ("loaded_at", "updated_at")]
    assert same(versions.where("valid_to is null").select(*columns), rebuilt.select(*columns))
    bronze = jobs.bronze(spark, sf001)
    middle = sorted(r[0] for r in bronze.select("loaded_at").distinct().collect())[4]
    then = refresh.replay_plan(bronze.where(F.col("loaded_at") <= F.lit(middle)), refresh.empty_silver(spark))
    assert same(history.as_of(versions, middle).select(*columns), then.select(*columns))


def test_restatements_match_a_plain_version(spark, sf001):
    until = datetime(2025, 11, 15, 2)
    plain = defaultdict(list)
    for v in jobs.silver_history(spark, sf001).where("ministry is not null").collect():
        for age in range(100):
            n = v["month"].year * 12 + v["month"].month + age
            cutoff = datetime(n // 12, n % 12 + 1, 1)
            if cutoff <= until and v["valid_from"] < cutoff and (v["valid_to"] is None or v["valid_to"] >= cutoff):
                plain[v["month"], v["ministry"], age].append((v["committed"], v["paid"]))
    total = lambda values: sum(known) if (known := [x for x in values if x is not None]) else None
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.restatement_triangle(spark, sf001, until).collect()}
    assert got == {k: (len(v), total(x[0] for x in v), total(x[1] for x in v)) for k, v in plain.items()} and got


def test_execution_to_date_with_missing_months_and_null_sums(spark):
    rows = [("1", "2023-12", "M", "500", "500"), ("1", "2024-02", "M", "100", "20"), ("2", "2024-02", "M", "100", None), ("1", "2024-05", "M", None, "80"),
            ("1", "2025-01", "M", "10", "1"), ("1", "2025-03", "M", "30", "9"), ("1", "2025-03", "M", "30", "9"), ("1", "2025-06", "M", "-70", "5"),
            ("1", "2025-02", "N", None, None), ("1", "2025-02", None, "1", "1")]
    got = {(r["month"].isoformat()[:7], r["ministry"]): tuple(None if x is None else str(x) for x in r[2:]) for r in pace.year_to_date_execution(silver(spark, rows)).collect()}
    assert got == {
        ("2023-12", "M"): ("500.00", None, "500.00", "100.00", None),
        ("2024-02", "M"): ("200.00", None, "20.00", "10.00", None),  # nothing by February of the year before
        ("2024-05", "M"): ("200.00", None, "100.00", "50.00", None),
        ("2025-01", "M"): ("10.00", None, "1.00", "10.00", None),
        ("2025-03", "M"): ("70.00", None, "19.00", "27.14", "10.00"),  # March 2024 has no rows, February has
        ("2025-06", "M"): ("0.00", None, "24.00", None, "50.00"),
        ("2025-02", "N"): (None, None, None, None, None),
    }


def test_projection_scales_by_earlier_years(spark):
    rows = [("1", "2024-03", "M", "100", "10"), ("1", "2024-12", "M", "300", "10"), ("1", "2025-02", "M", "50", "20"), ("1", "2025-11", "M", "999", "999"),
            ("1", "2025-02", "New", "5", "5"), ("1", "2024-02", "Old", "5", "5"), ("1", "2023-12", "Zero", "7", "7"), ("1", "2025-01", "Zero", "7", "7")]
    got = {r["ministry"]: tuple(r)[3:] for r in pace.year_end_projection(silver(spark, rows), date(2025, 11, 15)).collect()}
    assert got == {"M": (200.0, 40.0, 20.0), "New": (None, None, None), "Zero": (None, None, None)}


def test_agencies_count_for_their_current_ministry(spark):
    rows = [("1", "2024-03", "Old", "100", "10"), ("1", "2025-03", "New", "100", "30"), ("2", "2024-03", "Old", "50", "5"), ("", "2024-03", "Old", "7", None), ("3", "2024-03", None, "1", "1")]
    staged = spark.createDataFrame([("1", date(2025, 3, 1), "New", 2), ("1", date(2025, 4, 1), None, 3), ("1", date(2025, 9, 1), "Old", 1), ("", date(2025, 3, 1), "None", 9)],
                                   "agency_code string, month date, ministry string, loaded_at int")
    got = {(r["month"].year, r["ministry"]): tuple(r)[2:] for r in pace.comparable_series(silver(spark, rows), staged).collect()}
    assert got == {(2024, "New"): (100, 10, 10, 10), (2025, "New"): (100, 30, 30, None), (2024, "Old"): (57, 5, Decimal("8.77"), None)}


def test_every_load_balances(spark, sf001):
    rows = jobs.control_totals(spark, sf001).collect()
    assert all(r["rows_read"] == r["rows_current"] + r["rows_superseded"] + r["rows_rejected"] for r in rows)
    assert all(r["paid_read"] == r["paid_current"] + r["paid_superseded"] + r["paid_rejected"] for r in rows)
    assert sum(r["rows_read"] for r in rows) == jobs.bronze(spark, sf001).count()
    assert sum(r["rows_current"] for r in rows) == jobs.dedupe_staged_keys(spark, sf001).count()
    assert sum(r["rows_rejected"] for r in rows) == jobs.key_rejects(spark, sf001).count() > 0


def test_inflated_amounts_match_plain_medians(spark, sf001):
    kept = jobs.dedupe_staged_keys(spark, sf001).where("agency_code != ''")
    amounts = defaultdict(list)
    for r in kept.collect():
        for m in ("committed", "settled", "paid"):
            if r[m] is not None:
                amounts[r["agency_code"], m].append((r["month"], r[m]))
    plain = set()
    for (code, m), values in amounts.items():
        usual = median(abs(a) for _, a in values)
        if len(values) >= 6 and usual > 0:
            plain |= {(code, month, m, a, float(usual)) for month, a in values if abs(a) >= 3 * usual}
    assert {tuple(r)[:5] for r in diagnostics.inflated_amounts(kept, factor=3).collect()} == plain and plain
