"""One job per report, check and diagnostic over a folder of layer tables.

Each job takes (spark, data_dir), where data_dir holds the layer tables as
Parquet: landing_b and landing_a (Bronze, current and older layout),
landing_text (landed files line by line), landing_files (object-store
listings), silver_ledger, gold_ledger and check_rules.  Jobs that write
tables write them below a fresh folder under the session's checkpoint root.

The run time defaults to the daily scheduled run (02:00) that follows the
newest Bronze delivery, so every job over the same snapshot shares one clock.
"""

from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.operators import diagnostics, gold_reports, history, pace, quality, reports, staging
from fiscalspark.operators.upsert import detect_changes as label_changes
from fiscalspark.plans import refresh
from fiscalspark.plans.runs import RunLog, status_frame
from fiscalspark.plans.withdrawal import withdraw
from fiscalspark.schemas import GOLD, GOLD_MEASURES, SILVER, SILVER_AMOUNTS, SILVER_KEY, conform
from fiscalspark.session import new_work_dir
from fiscalspark.sources import delimited, landing
from fiscalspark.sources.tables import publish, read_table, write_table
from fiscalspark.sources.views import publish_view

# The Gold reports as Spark SQL, to be published as views.
VIEWS_DIR = Path(__file__).resolve().parent / "views"
SCHEDULE_HOUR = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bronze(spark, data_dir):
    """Current-layout Bronze; its text parsing is the heavy per-row work."""
    return table(spark, data_dir, "landing_b")


def bronze_a(spark, data_dir):
    return table(spark, data_dir, "landing_a")


def landing_lines(spark, data_dir):
    return table(spark, data_dir, "landing_text").select("file_path", "line_no", "line")


def silver(spark, data_dir):
    return conform(table(spark, data_dir, "silver_ledger"), SILVER)


def gold(spark, data_dir):
    return conform(table(spark, data_dir, "gold_ledger"), GOLD)


def scheduled_run(spark: SparkSession, data_dir: str) -> datetime:
    """The first daily 02:00 at or after the newest Bronze load."""
    newest = bronze(spark, data_dir).agg(F.max("loaded_at")).collect()[0][0]
    if newest is None:
        return datetime.combine(date.today(), time(SCHEDULE_HOUR))
    run = datetime.combine(newest.date(), time(SCHEDULE_HOUR))
    return run if run >= newest else run + timedelta(days=1)


# Staging of Bronze text.

def normalize_amounts(spark, data_dir):
    """Every Bronze row with its five amounts parsed from Brazilian format."""
    return staging.normalize_amounts(bronze(spark, data_dir))


def normalize_periods(spark, data_dir):
    """Each distinct period text with the month its numeric form gives."""
    return staging.period_lookup(bronze(spark, data_dir), "numeric")


def normalize_named_periods(spark, data_dir):
    """Each distinct period text with the month its Portuguese-name form gives."""
    return staging.period_lookup(bronze(spark, data_dir), "named")


def key_rejects(spark, data_dir):
    """Bronze rows that cannot be keyed, with the reason."""
    return staging.key_rejects(bronze(spark, data_dir))


def stage_silver(spark, data_dir):
    """Bronze rows typed for Silver, only rows with both keys."""
    return staging.stage_silver(bronze(spark, data_dir))


def dedupe_staged_keys(spark, data_dir):
    """One staged row per (agency_code, month), the latest delivered, with copies."""
    return staging.dedupe_staged_keys(staging.stage_silver(bronze(spark, data_dir)))


def bronze_parse_profile(spark, data_dir):
    """Per Bronze load: rows, key rejects, bad periods, bad and missing amounts."""
    return staging.bronze_parse_profile(bronze(spark, data_dir))


def bronze_superset(spark, data_dir):
    """Both Bronze layouts as one text table."""
    return staging.bronze_superset(bronze(spark, data_dir), bronze_a(spark, data_dir))


def stage_layout_a(spark, data_dir):
    """Older-layout Bronze rows typed: month, names and four amounts."""
    return staging.stage_layout_a(bronze_a(spark, data_dir))


def conform_bronze(spark, data_dir):
    """Bronze rows that fit the declared widths; overlong rows are quarantined
    with the first overlong column."""
    good, rejects = staging.conform_bronze(bronze(spark, data_dir))
    rejects.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'conform')}/quarantine")
    return good


def to_variant_bronze(spark, data_dir):
    """Each raw Bronze record as one variant object."""
    return staging.to_variant_bronze(bronze(spark, data_dir))


# Landed files.

def read_delimited(spark, data_dir):
    """Records with exactly nine fields, parsed from the landed lines."""
    good, _ = delimited.parse_records(landing_lines(spark, data_dir))
    return good


def split_malformed(spark, data_dir):
    """Landed records with other than nine fields, with their raw text."""
    _, bad = delimited.parse_records(landing_lines(spark, data_dir))
    return bad


def list_landing(spark, data_dir):
    """File versions seen in the object-store listings."""
    return landing.list_landing(table(spark, data_dir, "landing_files"))


def new_landing_files(spark, data_dir):
    """Listed data-file versions not yet in either Bronze layout."""
    return landing.new_landing_files(table(spark, data_dir, "landing_files"), bronze(spark, data_dir),
                                     table(spark, data_dir, "landing_a"))


def bronze_double_loads(spark, data_dir):
    """File versions appended to Bronze under more than one loaded_at."""
    return diagnostics.bronze_double_loads(bronze(spark, data_dir))


# Reports over Silver.

def monthly_rollup(spark, data_dir):
    """The Gold rollup of Silver per month and ministry."""
    return reports.monthly_rollup(silver(spark, data_dir))


def ministry_ranking(spark, data_dir):
    """Ministries ranked by amount paid, with share and execution rate."""
    return reports.ministry_ranking(silver(spark, data_dir))


def carryover_risk(spark, data_dir):
    """Positive carryover per ministry with risk band and debt rank."""
    return reports.carryover_risk(silver(spark, data_dir))


def monthly_execution(spark, data_dir):
    """Per ministry and month: four sums and three stage ratios."""
    return reports.monthly_execution(silver(spark, data_dir))


def execution_profile(spark, data_dir):
    """Mean, best and worst monthly execution per ministry, graded."""
    return reports.execution_profile(silver(spark, data_dir))


def critical_alerts(spark, data_dir):
    """Agency-months with carryover above a quarter of commitments."""
    return reports.critical_alerts(silver(spark, data_dir))


def year_to_date_execution(spark, data_dir):
    """Share of the year's commitments paid by each month, next to the year before."""
    return pace.year_to_date_execution(silver(spark, data_dir))


def year_end_projection(spark, data_dir, as_of: date | None = None):
    """Committed and paid by the year's end, from each ministry's pace in earlier years."""
    return pace.year_end_projection(silver(spark, data_dir), as_of or scheduled_run(spark, data_dir).date())


def comparable_series(spark, data_dir):
    """Monthly totals as if agencies had always belonged to their current ministry."""
    return pace.comparable_series(silver(spark, data_dir), staging.stage_silver(bronze(spark, data_dir)))


# Reports over Gold.

def monthly_ranking(spark, data_dir):
    """Ministries ranked by paid within each Gold month."""
    return gold_reports.monthly_ranking(gold(spark, data_dir))


def carryover_flags(spark, data_dir):
    """Gold ministry-months flagged by carryover over paid."""
    return gold_reports.carryover_flags(gold(spark, data_dir))


def efficiency_classes(spark, data_dir):
    """Gold ministry-months classed by execution."""
    return gold_reports.efficiency_classes(gold(spark, data_dir))


def fiscal_risk_alerts(spark, data_dir):
    """Low execution together with high carryover, with level and reason."""
    return gold_reports.fiscal_risk_alerts(gold(spark, data_dir))


def alerts_at_level(spark, data_dir, level: str = "CRITICO"):
    """One level of the fiscal-risk alerts, highest carryover ratio first."""
    return gold_reports.alerts_at_level(gold_reports.fiscal_risk_alerts(gold(spark, data_dir)), level)


def top_ministries(spark, data_dir, as_of: date | None = None):
    """The five largest payers over the trailing three months of Gold."""
    as_of = as_of or scheduled_run(spark, data_dir).date()
    return reports.top_ministries(gold(spark, data_dir), as_of)


def execution_trend(spark, data_dir):
    """Monthly execution rate per ministry in ministry and month order."""
    return reports.execution_trend(gold(spark, data_dir))


def load_audit(spark, data_dir):
    """Row count and newest load of Bronze, Silver and Gold."""
    return reports.load_audit({"bronze": bronze(spark, data_dir), "silver": silver(spark, data_dir),
                               "gold": gold(spark, data_dir)})


# Quality.

def check_not_null(spark, data_dir):
    """NULL count per Silver column."""
    return quality.check_not_null(silver(spark, data_dir))


def check_expression(spark, data_dir):
    """Negative amounts per Silver amount column."""
    return quality.check_expression(silver(spark, data_dir), SILVER_AMOUNTS, ">= 0")


def check_relationship(spark, data_dir):
    """Gold ministries that no Silver row carries."""
    out = quality.check_relationship(gold(spark, data_dir), "ministry", silver(spark, data_dir), "ministry")
    return out.select("ministry", F.col("child_rows").cast("bigint").alias("gold_rows"))


def check_freshness(spark, data_dir, as_of: datetime | None = None):
    """Age grade of the newest Silver load at the scheduled run."""
    as_of = as_of or scheduled_run(spark, data_dir)
    return quality.check_freshness(silver(spark, data_dir), "loaded_at", as_of)


def silver_duplicate_keys(spark, data_dir):
    """Silver keys held by more than one row."""
    return diagnostics.silver_duplicate_keys(silver(spark, data_dir))


def check_accepted_values(spark, data_dir):
    """Report labels outside their accepted lists."""
    g = gold(spark, data_dir)
    efficiency = ("ALTA", "MEDIA", "BAIXA", "SEM_DADOS")
    checks = [
        ("carryover_flags", "flag", gold_reports.carryover_flags(g), ("CRITICO", "NORMAL", "SEM_DADOS")),
        ("efficiency_classes", "efficiency_class", gold_reports.efficiency_classes(g), efficiency),
        ("fiscal_risk_alerts", "level", gold_reports.fiscal_risk_alerts(g), ("CRITICO", "ALTO", "MEDIO")),
        ("execution_profile", "grade", reports.execution_profile(silver(spark, data_dir)), efficiency),
    ]
    parts = [quality.check_accepted_values(df, col, values).select(
        F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), "failures") for rel, col, df, values in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_relations(g: DataFrame, s: DataFrame) -> dict:
    return {"silver": s, "monthly_ranking": gold_reports.monthly_ranking(g),
            "carryover_flags": gold_reports.carryover_flags(g),
            "efficiency_classes": gold_reports.efficiency_classes(g),
            "fiscal_risk_alerts": gold_reports.fiscal_risk_alerts(g)}


def quality_suite(spark, data_dir):
    """All rules of check_rules against Silver and the four Gold reports."""
    rules = table(spark, data_dir, "check_rules")
    return quality.run_checks(rules, gold_relations(gold(spark, data_dir), silver(spark, data_dir)))


# Diagnostics.

def restated_keys(spark, data_dir):
    """Agency-months delivered with different amounts across loads."""
    return diagnostics.restated_keys(staging.stage_silver(bronze(spark, data_dir)))


def agency_renames(spark, data_dir):
    """Agency codes delivered under more than one name."""
    return diagnostics.agency_renames(staging.stage_silver(bronze(spark, data_dir)))


def control_totals(spark, data_dir):
    """Per file and load: rows and paid money that are current, superseded or rejected."""
    return diagnostics.control_totals(bronze(spark, data_dir))


def inflated_amounts(spark, data_dir):
    """Amounts far above their agency's usual level."""
    return diagnostics.inflated_amounts(dedupe_staged_keys(spark, data_dir))


def gold_drift(spark, data_dir):
    """Gold rows missing, orphaned or stale against a full rollup of Silver."""
    return diagnostics.gold_drift(reports.monthly_rollup(silver(spark, data_dir)), gold(spark, data_dir))


def detect_changes(spark, data_dir):
    """Insert, update or unchanged per deduplicated Bronze key against Silver."""
    source = staging.dedupe_staged_keys(staging.stage_silver(bronze(spark, data_dir)))
    return label_changes(silver(spark, data_dir), source, SILVER_KEY, SILVER_AMOUNTS)


def detect_changes_null_safe(spark, data_dir):
    """As detect_changes, with NULL and zero told apart."""
    source = staging.dedupe_staged_keys(staging.stage_silver(bronze(spark, data_dir)))
    return label_changes(silver(spark, data_dir), source, SILVER_KEY, SILVER_AMOUNTS, null_safe=True)


# Refreshes: these write tables.

def silver_refresh(spark, data_dir, run_ts: datetime | None = None):
    """Bronze into the existing Silver; writes the new Silver and returns it."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "silver-refresh")
    out, status = refresh.refresh_silver(spark, bronze(spark, data_dir), silver(spark, data_dir), run_ts,
                                         f"{root}/silver", quarantine_path=f"{root}/quarantine/keys")
    RunLog(spark, root, run_ts).record([status])
    return out


def upsert_silver_null_safe(spark, data_dir, run_ts: datetime | None = None):
    """The Silver refresh with NULL and zero told apart."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "silver-strict")
    out, _ = refresh.refresh_silver(spark, bronze(spark, data_dir), silver(spark, data_dir), run_ts,
                                    f"{root}/silver", quarantine_path=f"{root}/quarantine/keys", null_safe=True)
    return out


def gold_refresh(spark, data_dir, run_ts: datetime | None = None):
    """Silver rolled up and upserted into the existing Gold; writes and returns it."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "gold-refresh")
    out, status = refresh.refresh_gold(spark, silver(spark, data_dir), gold(spark, data_dir), run_ts, f"{root}/gold")
    RunLog(spark, root, run_ts).record([status])
    return out


def upsert_gold_all_columns(spark, data_dir, run_ts: datetime | None = None):
    """The Gold refresh comparing every measure null-safely."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "gold-all")
    out, _ = refresh.refresh_gold(spark, silver(spark, data_dir), gold(spark, data_dir), run_ts, f"{root}/gold",
                                  compare=GOLD_MEASURES + ("agency_count",), null_safe=True)
    return out


def _daily(spark, data_dir, run_ts):
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "daily")
    return refresh.run_chain(spark, bronze(spark, data_dir), silver(spark, data_dir), gold(spark, data_dir),
                             run_ts, root)


def daily_refresh(spark, data_dir, run_ts: datetime | None = None):
    """Bronze to Silver to Gold in order; returns the new Gold."""
    new_gold, _ = _daily(spark, data_dir, run_ts)
    return new_gold


def merge_summary(spark, data_dir, run_ts: datetime | None = None):
    """The status rows of one daily refresh; a step that fails has status ERROR and is the last."""
    try:
        _, statuses = _daily(spark, data_dir, run_ts)
    except refresh.RefreshFailed as failed:
        statuses = failed.statuses
    return status_frame(spark, statuses)


def ranking_from_bronze(spark, data_dir, run_ts: datetime | None = None):
    """Ministry ranking over the Silver that the refresh writes from Bronze."""
    return reports.ministry_ranking(silver_refresh(spark, data_dir, run_ts))


def rebuild_silver_from_bronze(spark, data_dir):
    """Silver rebuilt by replaying every Bronze load in order into an empty
    table; written once the replay is complete."""
    rows = refresh.replay_plan(bronze(spark, data_dir), refresh.empty_silver(spark))
    path = f"{new_work_dir(spark, 'rebuild')}/silver"
    rows.write.partitionBy("month").parquet(path)
    return conform(spark.read.parquet(path), SILVER)


def silver_history(spark, data_dir):
    """Every version of each agency-month, with the time span in which it was current."""
    return refresh.silver_history(bronze(spark, data_dir))


def restatement_triangle(spark, data_dir, until: datetime | None = None):
    """Monthly totals per ministry as they stood at each age of the month."""
    return history.restatement_triangle(silver_history(spark, data_dir), until or scheduled_run(spark, data_dir))


def withdraw_file(spark, data_dir, file_path: str | None = None, run_ts: datetime | None = None):
    """Silver without a file, by default the last by name; Bronze, Silver and Gold are written."""
    b = bronze(spark, data_dir)
    file_path = file_path or b.agg(F.max("file_path")).first()[0]
    current = rebuild_silver_from_bronze(spark, data_dir)
    run_ts, root = run_ts or scheduled_run(spark, data_dir), new_work_dir(spark, "withdraw")
    rolled_up, _ = refresh.refresh_gold(spark, current, spark.createDataFrame([], GOLD), run_ts, f"{root}/gold-before")
    new_silver, _ = withdraw(spark, b, current, rolled_up, file_path, run_ts, root)
    return new_silver


def replay_check(spark, data_dir, run_ts: datetime | None = None):
    """Run the Silver refresh twice; the second run must change nothing."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "replay")
    b = bronze(spark, data_dir)
    first, _ = refresh.refresh_silver(spark, b, silver(spark, data_dir), run_ts, f"{root}/first")
    second, status = refresh.refresh_silver(spark, b, first, run_ts, f"{root}/second")
    check = quality.check_replay(first, second, SILVER_KEY)
    return check.select(F.col("changed_rows").cast("bigint"),
                        F.lit(status.inserted).cast("bigint").alias("inserted_second"),
                        F.lit(status.updated).cast("bigint").alias("updated_second"),
                        F.col("duplicate_keys").cast("bigint"))


def layout_a_refresh(spark, data_dir, run_ts: datetime | None = None):
    """Older-layout Bronze into Silver: each row takes the agency code that its
    (ministry, agency) names in Silver; rows naming no single code are
    quarantined.  Returns the new Silver."""
    run_ts = run_ts or scheduled_run(spark, data_dir)
    root = new_work_dir(spark, "layout-a")
    target = silver(spark, data_dir)
    coded, uncoded = refresh.stage_layout_a_for_silver(bronze_a(spark, data_dir), target)
    uncoded.write.mode("overwrite").parquet(f"{root}/quarantine/no_code")
    # This layout says nothing about carryover paid, so what Silver has stays.
    out, _ = refresh.refresh_silver(spark, coded, target, run_ts, f"{root}/silver",
                                    quarantine_path=f"{root}/quarantine/keys", absent=("carryover_paid",))
    return out


def publish_reports(spark, data_dir, mode: str = "table"):
    """Publish the four Silver reports whole; returns each report's row count."""
    s = silver(spark, data_dir)
    root = new_work_dir(spark, "reports")
    built = {"ministry_ranking": reports.ministry_ranking(s), "carryover_risk": reports.carryover_risk(s),
             "execution_profile": reports.execution_profile(s), "critical_alerts": reports.critical_alerts(s)}
    rows = []
    for name, df in built.items():
        seen = publish(df, name, mode=mode, root=root)
        rows.append((name, seen.count()))
    return spark.createDataFrame(rows, "report string, row_count bigint")


def publish_gold_views(spark, data_dir, run_ts: datetime | None = None):
    """Publish the four Gold reports as views, refresh Gold, and count what the views show before and after."""
    root = new_work_dir(spark, "views")
    path = f"{root}/gold"
    write_table(gold(spark, data_dir), path, partition_by=["month"])
    names = sorted(p.stem for p in VIEWS_DIR.glob("*.sql"))
    for name in names:
        publish_view(spark, root, name, (VIEWS_DIR / f"{name}.sql").read_text(), gold=path)
    before = {name: spark.table(name).count() for name in names}
    refresh.refresh_gold(spark, silver(spark, data_dir), read_table(spark, path, GOLD), run_ts or scheduled_run(spark, data_dir), path)
    return spark.createDataFrame([(name, before[name], spark.table(name).count()) for name in names],
                                 "report string, rows_before bigint, rows_after bigint")
