"""Refreshes that go on from stored tables, against full ones over the same Bronze."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fiscalspark.plans import jobs, refresh
from fiscalspark.schemas import GOLD, SILVER
from fiscalspark.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def loads(spark, folder):
    bronze = jobs.bronze(spark, folder)
    return bronze, [r[0] for r in bronze.select("loaded_at").distinct().orderBy("loaded_at").collect()]


def test_a_late_load_does_not_override_newer_ones(spark, sf001, workdir):
    bronze, times = loads(spark, sf001)
    silver, gold = refresh.empty_silver(spark), spark.createDataFrame([], GOLD)
    without = bronze.where(F.col("loaded_at") != F.lit(times[3]))
    refresh.run_chain(spark, without, silver, gold, times[-1] + timedelta(days=1), workdir)
    refresh.run_chain(spark, bronze, silver, gold, times[-1] + timedelta(days=2), workdir)
    full, _ = refresh.refresh_silver(spark, bronze, silver, times[-1], f"{workdir}/full")
    columns = ["agency_code", "month", "paid", "committed", "settled", "carryover"]
    some = lambda df: df.select(*columns[:2], *[F.coalesce(c, F.lit(0)).alias(c) for c in columns[2:]])
    assert same(some(read_table(spark, f"{workdir}/silver", SILVER)), some(full))
