import os

import pytest
from pyspark.sql import functions as F

from fiscalspark.plans import jobs, refresh
from fiscalspark.sources.tables import publish


def test_chain_stops_at_failed_step_and_writes_no_gold(spark, sf001, workdir):
    bronze = jobs.bronze(spark, sf001)
    broken_silver = jobs.silver(spark, sf001).drop("month")
    with pytest.raises(refresh.RefreshFailed) as err:
        refresh.run_chain(spark, bronze, broken_silver, jobs.gold(spark, sf001), jobs.scheduled_run(spark, sf001),
                          workdir)
    statuses = err.value.statuses
    assert [s.step for s in statuses] == ["silver"] and statuses[0].status == "ERROR"
    assert not os.path.exists(os.path.join(workdir, "gold"))


def test_chain_statuses_and_rerun_changes_nothing(spark, sf001, workdir):
    run = jobs.scheduled_run(spark, sf001)
    bronze, silver, gold = jobs.bronze(spark, sf001), jobs.silver(spark, sf001), jobs.gold(spark, sf001)
    gold1, st1 = refresh.run_chain(spark, bronze, silver, gold, run, f"{workdir}/one")
    assert [(s.step, s.status) for s in st1] == [("silver", "SUCCESS"), ("gold", "SUCCESS")]
    silver1 = spark.read.parquet(f"{workdir}/one/silver")
    gold2, st2 = refresh.run_chain(spark, bronze, silver1, gold1, run, f"{workdir}/two")
    assert (st2[0].inserted, st2[0].updated, st2[1].inserted, st2[1].updated) == (0, 0, 0, 0)
    assert gold1.exceptAll(gold2).count() == 0 and gold2.exceptAll(gold1).count() == 0


def test_publish_as_table_or_view(spark, workdir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    table = publish(df, "report_t", mode="table", root=workdir)
    assert table.count() == 5
    replaced = publish(df.where("id < 2"), "report_t", mode="table", root=workdir)
    assert replaced.count() == 2
    view = publish(df, "report_v", mode="view")
    assert spark.table("report_v").count() == 5 and view.count() == 5
