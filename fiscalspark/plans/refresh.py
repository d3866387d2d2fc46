"""The refresh chain: Bronze to Silver, Silver to Gold.

Each step builds its whole change set as one plan, evaluates the step's
counts before writing anything (so a failing parse or overflow stops the
step with nothing written), quarantines rejected rows, and then writes the
table.  Tables are Parquet partitioned by month.  A table that already exists
is rewritten only in the months that received an insert or an update
(dynamic partition overwrite).  The plan may read the very table it replaces:
Spark writes such months aside and replaces the old files only once every task
is done, so a task that is run again still finds them.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.operators.history import version_spans
from fiscalspark.operators.reports import monthly_rollup
from fiscalspark.operators.staging import classify_bronze, dedupe_staged_keys, split_staged, stage_silver
from fiscalspark.operators.upsert import INSERT, UNCHANGED, UPDATE, apply_versions, split_result
from fiscalspark.plans.runs import RunLog, StepStatus
from fiscalspark.schemas import BRONZE_B, GOLD, GOLD_KEY, GOLD_MEASURES, SILVER, SILVER_AMOUNTS, SILVER_KEY, conform
from fiscalspark.sources.bronze import load_bronze, read_bronze
from fiscalspark.sources.tables import persist_compactly, read_layer, read_table, table_exists, write_table

SILVER_WRITTEN = ("ministry", "agency") + SILVER_AMOUNTS + ("source_file",)
GOLD_WRITTEN = GOLD_MEASURES + ("agency_count",)
# Columns the Gold upsert compares by default: paid and committed totals only.
GOLD_DEFAULT_COMPARE = ("total_paid", "total_committed")

class RefreshFailed(RuntimeError):
    """A refresh step failed; `statuses` holds the rows recorded so far."""

    def __init__(self, message, statuses):
        super().__init__(message)
        self.statuses = statuses


def _change_counts(new_table: DataFrame, keys) -> tuple[dict, list]:
    """Source keys inserted, updated and unchanged, and the months of those
    inserted or updated, from apply_versions' flagged output, in one aggregate."""
    per_key = new_table.where(F.col("_src").isNotNull()).groupBy(*keys).agg(
        F.max(F.col("_insert").cast("int")).alias("_i"), F.max(F.col("_update").cast("int")).alias("_u"))
    row = per_key.agg(F.count(F.lit(1)).alias("s"), F.coalesce(F.sum("_i"), F.lit(0)).alias("i"),
                      F.coalesce(F.sum(F.when(F.col("_i") == 0, F.col("_u"))), F.lit(0)).alias("u"),
                      F.collect_set(F.when(F.greatest("_i", "_u") == 1, F.col("month"))).alias("months")).collect()[0]
    counts = {INSERT: int(row["i"]), UPDATE: int(row["u"]), UNCHANGED: int(row["s"]) - int(row["i"]) - int(row["u"])}
    return counts, row["months"]


def commit_table(spark: SparkSession, rows: DataFrame, changed_months: list, path: str) -> None:
    """Write a refreshed table.  A new path gets every row; an existing one is
    rewritten only in the months holding changed rows.  Rows are rebalanced on
    the month first: adaptive execution then packs small partitions into few
    files and splits large ones across tasks."""
    if not table_exists(spark, path):
        write_table(rows.hint("rebalance", "month"), path, partition_by=["month"])
    elif changed_months:
        write_table(in_months(rows, changed_months).hint("rebalance", "month"), path, partition_by=["month"], dynamic=True)


def silver_upsert_plan(staged: DataFrame, target: DataFrame, run_ts: datetime, null_safe: bool = False, absent=()):
    """(flagged new Silver, per-key labels, deduplicated source) for one
    refresh of `target` with all staged rows as one delivery.  Columns in
    `absent`, which the delivery lacks, are neither compared nor written."""
    source = dedupe_staged_keys(staged)
    versions = source.withColumn("_run_ts", F.lit(run_ts).cast("timestamp_ntz"))
    compare, written = ([c for c in names if c not in absent] for names in (SILVER_AMOUNTS, SILVER_WRITTEN))
    new_table, labels = apply_versions(conform(target, SILVER), versions, SILVER_KEY, compare, written,
                                       None, "_run_ts", null_safe=null_safe)
    return new_table, labels, source


def in_months(table: DataFrame, months) -> DataFrame:
    """The rows of some months; a table partitioned by month is read there only."""
    return table.where(F.col("month").isin(months) if months else F.lit(False))


def refresh_silver(spark: SparkSession, bronze: DataFrame, target: DataFrame | None, run_ts: datetime,
                   silver_path: str, quarantine_path: str | None = None, null_safe: bool = False, absent=(),
                   planned: Callable[[StepStatus], None] = lambda status: None):
    """Stage, deduplicate and upsert Bronze into Silver; write it; return
    (new Silver as read back, StepStatus).

    Without a target, the table at silver_path is updated; only the months that
    these Bronze rows name are read.  The flagged change set is cached: the
    counts are taken from it and handed to `planned` before anything is
    written, and the write reuses it.  Rejected rows replace those that an
    earlier run quarantined for the same load.
    """
    status = StepStatus("silver", run_ts)
    # Bronze is parsed once; the change set, the counts and the quarantine reuse it.
    classified = persist_compactly(classify_bronze(bronze))
    new_table = None
    try:
        staged, rejects = split_staged(classified)
        read = classified.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_reject").isNotNull()).alias("r"),
                              F.collect_set(F.when(F.col("_reject").isNull(), F.col("month"))).alias("months")).collect()[0]
        status.months = read["months"]  # months, however many rows
        if target is None:
            target = in_months(read_table(spark, silver_path, SILVER), status.months)
        new_table, _, _ = silver_upsert_plan(staged, target, run_ts, null_safe, absent)
        new_table = persist_compactly(new_table)
        counts, changed_months = _change_counts(new_table, SILVER_KEY)
        status.rows_read, status.rejected = int(read["n"]), int(read["r"])
        staged_keys = counts[INSERT] + counts[UPDATE] + counts[UNCHANGED]
        status.duplicates = status.rows_read - status.rejected - staged_keys
        status.inserted, status.updated, status.unchanged = counts[INSERT], counts[UPDATE], counts[UNCHANGED]
        planned(status)
        rows, _ = split_result(new_table)
        commit_table(spark, rows, changed_months, silver_path)
        # Only once the table is written, so that a failed run leaves no rejects behind.
        if quarantine_path and status.rejected:
            rejects = rejects.withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")).withColumn("load", F.date_format("loaded_at", "yyyyMMdd'T'HHmmss"))
            write_table(rejects.hint("rebalance", "load"), quarantine_path, partition_by=["load"], dynamic=True)
    finally:
        if new_table is not None:
            new_table.unpersist()
        classified.unpersist()
    status.finished_at = datetime.now()
    return read_table(spark, silver_path, SILVER), status


def gold_flagged_plan(silver: DataFrame, target: DataFrame, run_ts: datetime, compare=GOLD_DEFAULT_COMPARE,
                      null_safe: bool = False) -> DataFrame:
    """The flagged new Gold: Silver's monthly rollup upserted into target."""
    rollup = monthly_rollup(silver)
    source = rollup.select("month", "ministry", *[F.col(c).cast(GOLD[c].dataType).alias(c) for c in GOLD_WRITTEN])
    versions = source.withColumn("_run_ts", F.lit(run_ts).cast("timestamp_ntz"))
    new_table, _ = apply_versions(conform(target, GOLD), versions, GOLD_KEY, compare, GOLD_WRITTEN,
                                  None, "_run_ts", null_safe=null_safe)
    return new_table


def gold_upsert_plan(silver: DataFrame, target: DataFrame, run_ts: datetime, compare=GOLD_DEFAULT_COMPARE,
                     null_safe: bool = False):
    """(new Gold rows, changed rows) for one Gold refresh."""
    return split_result(gold_flagged_plan(silver, target, run_ts, compare, null_safe))


def refresh_gold(spark: SparkSession, silver: DataFrame, target: DataFrame, run_ts: datetime, gold_path: str,
                 compare=GOLD_DEFAULT_COMPARE, null_safe: bool = False, months=None,
                 planned: Callable[[StepStatus], None] = lambda status: None):
    """Roll Silver up per month and ministry and upsert it into Gold; write
    it; return (new Gold as read back, StepStatus).

    With `months`, only these are rolled up: all others are as an earlier
    refresh left them, so it would find them unchanged again.
    """
    status = StepStatus("gold", run_ts)
    part, old = (silver, target) if months is None else (in_months(silver, months), in_months(target, months))
    new_table = persist_compactly(gold_flagged_plan(part, old, run_ts, compare, null_safe))
    try:
        counts, changed_months = _change_counts(new_table, GOLD_KEY)
        stats = silver.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("month", "ministry").alias("pairs"),
                           F.count_if(F.col("month").isNull() | F.col("ministry").isNull()).alias("r")).collect()[0]
        status.rows_read, status.rejected, status.duplicates = int(stats["n"]), int(stats["r"]), 0
        status.inserted, status.updated = counts[INSERT], counts[UPDATE]
        status.unchanged = int(stats["pairs"]) - status.inserted - status.updated
        planned(status)
        rows, _ = split_result(new_table)
        commit_table(spark, rows, changed_months, gold_path)
    finally:
        new_table.unpersist()
    status.finished_at = datetime.now()
    return read_table(spark, gold_path, GOLD), status


def refresh_tables(spark: SparkSession, loads: DataFrame, silver: DataFrame, gold: DataFrame, run_ts: datetime, root: str,
                   log: RunLog, statuses: list, gold_compare=GOLD_DEFAULT_COMPARE) -> DataFrame:
    """Upsert Bronze loads into the Silver table under root, then Silver into
    Gold, and note both steps in `statuses`.  Returns the new Gold.

    Until a run under root has finished, the tables start from silver and gold.
    From then on only the months that the loads name are read and written.
    """
    first = not log.has_finished_runs()
    statuses.append(StepStatus("silver", run_ts))
    new_silver, statuses[-1] = refresh_silver(spark, loads, silver if first else None, run_ts, f"{root}/silver",
                                              quarantine_path=f"{root}/quarantine/keys", planned=log.plan)
    months = None if first else statuses[-1].months
    statuses.append(StepStatus("gold", run_ts))
    target = gold if first else read_layer(spark, root, "gold")
    new_gold, statuses[-1] = refresh_gold(spark, new_silver, target, run_ts, f"{root}/gold", compare=gold_compare, months=months, planned=log.plan)
    return new_gold


def recorded(log: RunLog, statuses: list, work: Callable[[], DataFrame], step: str = "silver") -> DataFrame:
    """Do the work of a run and keep its statuses in the table of runs.  When
    it fails, its last step has status ERROR and RefreshFailed is raised."""
    try:
        result = work()
    except Exception as exc:
        if not statuses:
            statuses.append(StepStatus(step, log.run_ts))
        statuses[-1].status, statuses[-1].error, statuses[-1].finished_at = "ERROR", str(exc), datetime.now()
        log.record(statuses)
        raise RefreshFailed(f"refresh stopped at step {statuses[-1].step}: {exc}", statuses) from exc
    log.record(statuses)
    return result


def run_chain(spark: SparkSession, bronze: DataFrame | None, silver: DataFrame, gold: DataFrame, run_ts: datetime,
              root: str, landing: str | None = None, bronze_path: str | None = None, gold_compare=GOLD_DEFAULT_COMPARE):
    """The daily chain under `root`: optionally load newly landed files into
    Bronze, then Silver, then Gold, stopping at the first failure.

    bronze is a Bronze kept elsewhere, or None; landed files are added to the
    one at bronze_path.  The first run under root starts from silver and gold.
    Later runs go on from the tables under root and parse Bronze only from the
    oldest load on that no finished run has applied.

    Returns (new Gold, statuses).  A failed step adds an ERROR status and
    raises RefreshFailed; later steps write nothing.  Repeating a finished run
    without new loads changes nothing and adds no status.
    """
    log, statuses = RunLog(spark, root, run_ts), []

    def work() -> DataFrame:
        rows = bronze
        if landing is not None:
            st = StepStatus("bronze", run_ts)
            statuses.append(st)
            loaded = load_bronze(spark, landing, bronze_path, run_ts, f"{root}/quarantine/records", earlier=bronze)
            st.rows_read, st.rejected = loaded["records"], loaded["rejected"]
            st.inserted, st.unchanged, st.updated, st.duplicates = loaded["appended"], loaded["skipped_files"], 0, 0
            log.plan(st)
            st.finished_at = datetime.now()
            landed = conform(read_bronze(spark, bronze_path).where("layout = 'b'"), BRONZE_B)
            rows = landed if bronze is None else conform(bronze, BRONZE_B).unionByName(landed)
        new = log.new_loads(rows)
        if not new and log.is_finished():
            statuses[:] = log.statuses()
            return read_layer(spark, root, "gold")
        if log.has_finished_runs():
            rows = rows.where(F.col("loaded_at") >= F.lit(min(new)).cast("timestamp_ntz") if new else F.lit(False))
        new_gold = refresh_tables(spark, rows, silver, gold, run_ts, root, log, statuses, gold_compare)
        log.apply(new)
        return new_gold

    return recorded(log, statuses, work, "silver" if landing is None else "bronze"), statuses


def load_versions_of_keys(bronze: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One staged row per agency, month and load; with keys, of these agency-months only."""
    staged = stage_silver(bronze)
    if keys is not None:
        staged = staged.join(keys, list(SILVER_KEY), "left_semi")
    return dedupe_staged_keys(staged, keys=SILVER_KEY + ("loaded_at",))


def replay_plan(bronze: DataFrame, target: DataFrame, null_safe: bool = False, keys: DataFrame | None = None) -> DataFrame:
    """Silver after applying every Bronze load, in loaded_at order, as its own
    refresh stamped with that loaded_at.  One declarative pass; see
    fiscalspark.operators.upsert.  With keys, only these are applied."""
    versions = load_versions_of_keys(bronze, keys).withColumn("_run_ts", F.col("loaded_at"))
    new_table, _ = apply_versions(conform(target, SILVER), versions, SILVER_KEY, SILVER_AMOUNTS, SILVER_WRITTEN,
                                  "loaded_at", "_run_ts", null_safe=null_safe)
    rows, _ = split_result(new_table)
    return rows


def silver_history(bronze: DataFrame) -> DataFrame:
    """Every version that replaying the Bronze loads gives each agency-month in
    Silver, with the span in which it was current."""
    spans = version_spans(load_versions_of_keys(bronze), SILVER_KEY, SILVER_AMOUNTS, "loaded_at")
    return spans.select(*SILVER_KEY, "version", "ministry", "agency", *SILVER_AMOUNTS, "source_file", "valid_from", "valid_to")


def empty_silver(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SILVER)


def layout_a_codes(silver: DataFrame) -> DataFrame:
    """Agency codes that older-layout rows can take: (ministry, agency) pairs
    that name exactly one code in Silver."""
    pairs = (silver.where(F.col("ministry").isNotNull() & F.col("agency").isNotNull())
             .select("ministry", "agency", "agency_code").distinct())
    return (pairs.groupBy("ministry", "agency")
            .agg(F.count(F.lit(1)).alias("_codes"), F.min("agency_code").alias("agency_code"))
            .where(F.col("_codes") == 1).drop("_codes"))


def stage_layout_a_for_silver(bronze_a: DataFrame, silver: DataFrame):
    """Older-layout rows in the current layout's text form, with the agency
    code looked up by (ministry, agency) name in Silver.  Returns (rows with a
    code, rows without one).  carryover_paid is absent in that layout."""
    from fiscalspark.functions import null_marker, trim_spaces

    named = bronze_a.withColumn("_m", trim_spaces(null_marker(F.col("ministry")))).withColumn(
        "_a", trim_spaces(null_marker(F.col("agency"))))
    codes = layout_a_codes(silver).withColumnRenamed("ministry", "_m").withColumnRenamed("agency", "_a")
    j = named.join(codes, ["_m", "_a"], "left")
    text = j.select("period", "agency_code", "ministry", "agency", "committed", "settled", "paid", "carryover",
                    F.lit(None).cast("string").alias("carryover_paid"), "source_file", "file_path", "file_size",
                    "file_modified_at", "loaded_at")
    return text.where(F.col("agency_code").isNotNull()), text.where(F.col("agency_code").isNull())
