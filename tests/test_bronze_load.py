"""The Bronze load over delivery files that the tests write, and the chain that starts with it."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fiscalspark.plans import jobs, refresh
from fiscalspark.schemas import GOLD, LAYOUT_B_FIELDS
from fiscalspark.sources.tables import persist_compactly

HEADER = "\t".join(LAYOUT_B_FIELDS)


def record(code: str, paid: str) -> str:
    return "\t".join(["03/25", code, "Saúde", "Fundo", "100,00", "90,00", paid, "5,00", "1,00"])


def deliver(root: str, name: str, *records: str, at: int = 1_740_000_000, header: str = HEADER) -> None:
    os.makedirs(root, exist_ok=True)
    with open(f"{root}/{name}", "wb") as fh:
        fh.write("\n".join([header, *records]).encode("iso-8859-1"))
    os.utime(f"{root}/{name}", (at, at))


def test_a_small_cached_table_has_few_partitions(spark):
    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    counts = persist_compactly(spark.range(1000).groupBy((F.col("id") % 100).alias("n")).count())
    try:
        assert counts.count() == 100 and counts.rdd.getNumPartitions() == 1
    finally:
        counts.unpersist()
    assert spark.conf.get(name) == before


def test_the_chain_loads_landed_files_first_and_keeps_its_runs(spark, workdir):
    deliver(f"{workdir}/land", "a.tsv", record("1", "10,00"), record("2", "30,00"), "too\tfew")
    gold, statuses = refresh.run_chain(
        spark, None, refresh.empty_silver(spark), spark.createDataFrame([], GOLD), datetime(2025, 4, 1, 2), f"{workdir}/out",
        landing=f"{workdir}/land", bronze_path=f"{workdir}/bronze")
    assert [(r["ministry"], float(r["total_paid"]), r["agency_count"]) for r in gold.collect()] == [("Saúde", 40.0, 2)]
    assert [(s.step, s.rows_read, s.rejected) for s in statuses] == [("bronze", 3, 1), ("silver", 2, 0), ("gold", 2, 0)]
    runs = spark.read.parquet(f"{workdir}/out/runs").select("step", "status").collect()
    assert {tuple(r) for r in runs} == {("bronze", "SUCCESS"), ("silver", "SUCCESS"), ("gold", "SUCCESS")}


def test_a_failed_refresh_is_the_last_status(spark, sf001, monkeypatch):
    def fail(*args, **kwargs):
        raise ValueError("no space left")

    monkeypatch.setattr(refresh, "refresh_gold", fail)
    rows = jobs.merge_summary(spark, sf001).collect()
    assert [(r["step"], r["status"]) for r in rows] == [("silver", "SUCCESS"), ("gold", "ERROR")]


def test_a_second_refresh_changes_nothing(spark, sf001):
    assert tuple(jobs.replay_check(spark, sf001).first())[:3] == (0, 0, 0)


def test_published_reports_are_whole(spark, sf001):
    found = {r["report"]: r["row_count"] for r in jobs.publish_reports(spark, sf001).collect()}
    assert found == {name: getattr(jobs, name)(spark, sf001).count() for name in ("ministry_ranking", "carryover_risk", "execution_profile", "critical_alerts")}


def test_variant_records_keep_every_field(spark, sf001):
    rows = jobs.bronze(spark, sf001).limit(50)
    got = jobs.staging.to_variant_bronze(rows)
    column = next(f.name for f in got.schema if f.dataType.typeName() == "variant")
    paid = got.select(F.try_variant_get(column, "$.paid", "string").alias("v")).collect()
    assert sorted(r["v"] or "" for r in paid) == sorted(r["paid"] or "" for r in rows.collect())
