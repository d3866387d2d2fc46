"""Small hand-checked cases for the reports."""

from datetime import date
from decimal import Decimal as D

import pytest

from fiscalspark.operators import reports
from fiscalspark.schemas import SILVER


def silver_rows(spark, rows):
    full = []
    for month, ministry, agency, committed, settled, paid, carryover in rows:
        full.append((agency, month, ministry, agency, None if committed is None else D(committed),
                     None if settled is None else D(settled), None if paid is None else D(paid),
                     None if carryover is None else D(carryover), None, None, None, None))
    return spark.createDataFrame(full, SILVER)


JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
BASE = [(JAN, "A", "A1", 100, 90, 80, 25), (JAN, "A", "A2", 200, 150, 120, 100), (FEB, "A", "A1", 100, 0, -20, 0),
        (JAN, "B", "B1", 400, 300, 180, 500), (JAN, "C", "C1", 0, 0, 0, 10), (JAN, "D", "D1", -100, 20, 20, -60)]


@pytest.fixture()
def base(spark):
    return silver_rows(spark, BASE)


def test_monthly_rollup(base):
    got = {(r["ministry"], r["month"]): (r["execution_pct"], r["carryover_to_paid_pct"])
           for r in reports.monthly_rollup(base).collect()}
    assert got == {("A", JAN): (D("66.67"), D("62.50")), ("A", FEB): (D("-20.00"), D("0")),
                   ("B", JAN): (D("45.00"), D("277.78")), ("C", JAN): (D("0"), D("0")),
                   ("D", JAN): (D("0"), D("-300.00"))}


def test_ministry_ranking(base):
    got = {r["ministry"]: (r["paid_rank"], r["share_pct"], r["execution_pct"])
           for r in reports.ministry_ranking(base).collect()}
    assert got == {"A": (1, D("45.00"), D("45.00")), "B": (1, D("45.00"), D("45.00")),
                   "D": (3, D("5.00"), D("-20.00"))}


def test_carryover_risk(base):
    got = {r["ministry"]: (r["carryover_pct"], r["risk_level"], r["debt_rank"])
           for r in reports.carryover_risk(base).collect()}
    assert got == {"B": (D("125.00"), "Risco Extremo", 1), "A": (D("41.67"), "Risco Alto", 2),
                   "C": (None, "Risco Baixo", 3)}


def test_critical_alerts(base):
    got = {r["agency"]: (r["carryover_pct"], r["negative_commitments"], r["severity_rank"], r["severity"])
           for r in reports.critical_alerts(base).collect()}
    assert got == {"B1": (D("125.00"), 0, 1, "🚨 CRÍTICO ABSOLUTO"), "D1": (D("60.00"), 1, 2, "🔴 ALERTA MÁXIMO"),
                   "A2": (D("50.00"), 0, 3, "🟠 ALERTA MODERADO")}


def test_execution_profile_grades_on_unrounded_mean(spark):
    rows = [(date(2025, m, 1), "E", "E1", 100, 100, p, 0) for m, p in zip(range(1, 7), ["80", "80", "80", "80", "80", "79.99"])]
    rows += [(date(2025, m, 1), "F", "F1", 0, 0, 10, 0) for m in range(1, 7)]
    rows += [(date(2025, m, 1), "G", "G1", 100, 100, 90, 0) for m in range(1, 6)]
    got = {r["ministry"]: (r["avg_execution_pct"], r["grade"], r["months"])
           for r in reports.execution_profile(silver_rows(spark, rows)).collect()}
    assert got == {"E": (D("80.00"), "Bom", 6), "F": (None, "Crítico", 6)}


def test_null_ministry_is_a_group_and_all_null_sums_are_null(spark):
    rows = [(JAN, None, "X1", None, None, 50, None), (JAN, None, "X2", None, None, 50, None)]
    out = reports.ministry_ranking(silver_rows(spark, rows)).collect()
    assert len(out) == 1 and out[0]["ministry"] is None and out[0]["total_committed"] is None
    assert out[0]["execution_pct"] is None and out[0]["share_pct"] == D("100.00")


def test_top_ministries_cutoff_and_ties(spark):
    from fiscalspark.schemas import GOLD

    def g(month, ministry, paid):
        return (month, ministry, None, None, None if paid is None else D(paid), None, None, None, None, 1, None, None)

    gold = spark.createDataFrame([g(date(2025, 8, 1), "Z", 999), g(date(2025, 9, 1), "B", 10),
                                  g(date(2025, 9, 1), "A", 10), g(date(2025, 10, 1), "C", None),
                                  g(date(2025, 11, 1), "D", 5)], GOLD)
    got = [(r["position"], r["ministry"], r["total_paid"]) for r in
           reports.top_ministries(gold, date(2025, 11, 15)).orderBy("position").collect()]
    assert got == [(1, "A", D("10.00")), (2, "B", D("10.00")), (3, "D", D("5.00")), (4, "C", None)]
