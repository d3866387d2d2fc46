"""Upsert cases, replay equivalence and idempotence."""

import random
from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from fiscalspark.operators.staging import dedupe_staged_keys
from fiscalspark.operators.upsert import apply_versions, detect_changes, split_result
from fiscalspark.plans import refresh
from fiscalspark.schemas import BRONZE_B, SILVER, SILVER_AMOUNTS, SILVER_KEY

RUN = datetime(2025, 11, 15, 2, 0)
OLD = datetime(2025, 1, 1)


def target_row(code, paid, ministry="M", agency="A", month="2025-01-01"):
    from datetime import date

    return (code, date.fromisoformat(month), ministry, agency, D("1.00"), D("1.00"),
            None if paid is None else D(paid), D("0.00"), D("0.00"), OLD, None, "old.tsv")


def bronze_row(code, paid, agency="A", loaded_at=RUN, period="01/25", source="new.tsv"):
    return ("01/25" if period is None else period, code, "M", agency, "1,00", "1,00", paid, "0,00", "0,00", source,
            "landing/" + source, 1, OLD, loaded_at)


def run_refresh(spark, target_rows, bronze_rows, workdir, null_safe=False):
    target = spark.createDataFrame(target_rows, SILVER)
    bronze = spark.createDataFrame(bronze_rows, BRONZE_B)
    out, status = refresh.refresh_silver(spark, bronze, target, RUN, f"{workdir}/silver", null_safe=null_safe)
    return {(r["agency_code"], r["paid"], r["agency"], r["loaded_at"], r["updated_at"]) for r in out.collect()}, status


def test_silver_upsert_cases(spark, workdir):
    target = [target_row("k1", "10"), target_row("k2", "10"), target_row("k3", None), target_row("k4", "10"),
              target_row("k5", "10")]
    bronze = [bronze_row("k0", "10,00"), bronze_row("k1", "11,00", agency="New"), bronze_row("k2", "10,00", agency="New"),
              bronze_row("k3", "0,00"), bronze_row("k4", "NULL"),
              bronze_row("k6", "1,00", loaded_at=datetime(2025, 11, 14)), bronze_row("k6", "2,00")]
    got, status = run_refresh(spark, target, bronze, workdir)
    assert got == {
        ("k0", D("10.00"), "A", RUN, RUN),
        ("k1", D("11.00"), "New", OLD, RUN),
        ("k2", D("10.00"), "A", OLD, None),
        ("k3", None, "A", OLD, None),
        ("k4", None, "A", OLD, RUN),
        ("k5", D("10.00"), "A", OLD, None),
        ("k6", D("2.00"), "A", RUN, RUN),
    }
    assert (status.inserted, status.updated, status.unchanged, status.duplicates) == (2, 2, 2, 1)


def test_null_safe_mode_updates_null_to_zero(spark, workdir):
    got, _ = run_refresh(spark, [target_row("k3", None)], [bronze_row("k3", "0,00")], workdir, null_safe=True)
    assert got == {("k3", D("0.00"), "A", OLD, RUN)}


def test_duplicate_target_keys_are_handled_row_by_row(spark, workdir):
    target = [target_row("k1", "10"), target_row("k1", "12")]
    got, status = run_refresh(spark, target, [bronze_row("k1", "12,00")], workdir)
    assert got == {("k1", D("12.00"), "A", OLD, RUN), ("k1", D("12.00"), "A", OLD, None)}
    assert status.updated == 1


def test_refresh_twice_changes_nothing(spark, workdir):
    target = [target_row("k1", "10"), target_row("k2", None)]
    bronze = spark.createDataFrame([bronze_row("k1", "11,00"), bronze_row("k9", "3,00"), bronze_row("k2", "0,00")],
                                   BRONZE_B)
    first, _ = refresh.refresh_silver(spark, bronze, spark.createDataFrame(target, SILVER), RUN, f"{workdir}/a")
    second, st = refresh.refresh_silver(spark, bronze, first, RUN, f"{workdir}/b")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert (st.inserted, st.updated) == (0, 0)


def test_incremental_write_touches_only_changed_months(spark, workdir):
    path = f"{workdir}/silver"
    target = spark.createDataFrame([target_row("k1", "10", month="2025-01-01"),
                                    target_row("k2", "10", month="2025-02-01")], SILVER)
    target.write.partitionBy("month").parquet(path)
    bronze = spark.createDataFrame([bronze_row("k1", "20,00"), bronze_row("k2", "10,00", period="02/25")], BRONZE_B)
    out, _ = refresh.refresh_silver(spark, bronze, spark.read.parquet(path), RUN, path)
    got = {(r["agency_code"], r["paid"], r["updated_at"]) for r in out.collect()}
    assert got == {("k1", D("20.00"), RUN), ("k2", D("10.00"), None)}


def test_detect_changes_labels(spark):
    target = spark.createDataFrame([target_row("k1", "10"), target_row("k3", None)], SILVER)
    source = spark.createDataFrame([target_row("k1", "10", agency="Renamed"), target_row("k2", "1"),
                                    target_row("k3", "0")], SILVER)
    got = {r["agency_code"]: r["change"] for r in detect_changes(target, source, SILVER_KEY, SILVER_AMOUNTS).collect()}
    assert got == {"k1": "unchanged", "k2": "insert", "k3": "unchanged"}
    strict = {r["agency_code"]: r["change"]
              for r in detect_changes(target, source, SILVER_KEY, SILVER_AMOUNTS, null_safe=True).collect()}
    assert strict["k3"] == "update"


def test_replay_equals_load_by_load_refreshes(spark, workdir):
    """The one-pass replay gives what applying each load as its own refresh gives."""
    rng = random.Random(7)
    loads = [datetime(2025, 1, d, 2) for d in range(1, 6)]
    values = ["1,00", "2,00", "0,00", "NULL", "1,00"]
    rows = []
    for code in [f"k{i}" for i in range(12)]:
        for ts in loads:
            if rng.random() < 0.6:
                rows.append(bronze_row(code, rng.choice(values), agency=rng.choice("AB"), loaded_at=ts,
                                       source=f"f{ts.day}.tsv"))
    start = [target_row("k0", "1"), target_row("k1", None), target_row("k1", "2"), target_row("k5", "0")]
    bronze = spark.createDataFrame(rows, BRONZE_B)
    for null_safe in (False, True):
        replayed = refresh.replay_plan(bronze, spark.createDataFrame(start, SILVER), null_safe=null_safe)
        current = spark.createDataFrame(start, SILVER)
        for i, ts in enumerate(loads):
            one = bronze.where(F.col("loaded_at") == F.lit(ts))
            current, _ = refresh.refresh_silver(spark, one, current, ts, f"{workdir}/step{null_safe}{i}",
                                                null_safe=null_safe)
        assert replayed.exceptAll(current).count() == 0 and current.exceptAll(replayed).count() == 0


def test_dedupe_picks_latest_then_file_then_payload(spark):
    from fiscalspark.operators.staging import stage_silver

    rows = [bronze_row("k1", "1,00", loaded_at=datetime(2025, 1, 1), source="z.tsv"),
            bronze_row("k1", "5,00", loaded_at=datetime(2025, 1, 2), source="a.tsv"),
            bronze_row("k1", "3,00", loaded_at=datetime(2025, 1, 2), source="b.tsv"),
            bronze_row("k1", "NULL", loaded_at=datetime(2025, 1, 2), source="b.tsv"),
            bronze_row("k1", "3,00", loaded_at=datetime(2025, 1, 2), source="b.tsv")]
    out = dedupe_staged_keys(stage_silver(spark.createDataFrame(rows, BRONZE_B))).collect()
    assert len(out) == 1 and out[0]["paid"] == D("3.00") and out[0]["source_file"] == "b.tsv" and out[0]["copies"] == 5
