"""Reports over Silver (agency and month) and over Gold (ministry and month).

Each report is a grouped aggregation whose measures are summed per group with
partial aggregation before the shuffle; percentages use the exact decimal
rules of fiscalspark.functions.ratios.  Ministries are few and ranked by a plain
window; agency-months are ranked by fiscalspark.operators.ranking, so that no
task gathers them all.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions import as_decimal, mean_rounded, pct, pct_if_positive
from fiscalspark.operators.ranking import rank_by

# Carryover risk bands over carryover as a percentage of commitments:
# (lower bound exclusive, label), checked from the top; the rest is the last label.
CARRYOVER_RISK_BANDS = ((50, "Risco Extremo"), (30, "Risco Alto"), (15, "Risco Médio"))
CARRYOVER_RISK_DEFAULT = "Risco Baixo"

# Execution grades over the mean monthly execution percentage:
# (lower bound inclusive, label); the rest, NULL included, is the last label.
EXECUTION_GRADES = ((80, "Excelente"), (60, "Bom"), (40, "Regular"), (20, "Ruim"))
EXECUTION_GRADE_DEFAULT = "Crítico"

# Alert severity and recommended action over carryover as a percentage of
# commitments: (lower bound exclusive, severity, action).
ALERT_LEVELS = (
    (100, "🚨 CRÍTICO ABSOLUTO", "Revisão urgente: restos maiores que empenhos"),
    (50, "🔴 ALERTA MÁXIMO", "Necessário plano de quitação imediato"),
    (25, "🟠 ALERTA MODERADO", "Acompanhamento semanal obrigatório"),
)
ALERT_DEFAULT = ("🟡 MONITORAMENTO", "Monitoramento mensal")


def _band(value, bands, default, inclusive=False):
    expr = None
    for bound, label in bands:
        cond = value >= bound if inclusive else value > bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def _sum(c, name=None):
    return as_decimal(F.sum(c)).alias(name or c)


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Gold rollup: per (month, ministry), five sums, the execution and
    carryover-to-paid percentages (0 when the denominator is not positive) and
    the number of distinct agency codes."""
    rows = silver.where(F.col("month").isNotNull() & F.col("ministry").isNotNull())
    g = rows.groupBy("month", "ministry").agg(
        _sum("committed", "total_committed"), _sum("settled", "total_settled"), _sum("paid", "total_paid"),
        _sum("carryover", "total_carryover"), _sum("carryover_paid", "total_carryover_paid"),
        F.count_distinct("agency_code").alias("agency_count"),
    )
    return g.select(
        "month", "ministry", "total_committed", "total_settled", "total_paid", "total_carryover",
        "total_carryover_paid",
        pct_if_positive(F.col("total_paid"), F.col("total_committed")).alias("execution_pct"),
        pct_if_positive(F.col("total_carryover"), F.col("total_paid")).alias("carryover_to_paid_pct"),
        F.col("agency_count").cast("bigint"),
    )


def ministry_ranking(silver: DataFrame) -> DataFrame:
    """Ministries with positive total paid, ranked by it, with their share of
    all positive payments (summed over rows with paid > 0) and execution rate."""
    g = silver.groupBy("ministry").agg(
        F.count_distinct("agency").alias("agency_count"),
        _sum("committed", "total_committed"), _sum("settled", "total_settled"), _sum("paid", "total_paid"),
        _sum("carryover", "total_carryover"),
        as_decimal(F.sum(F.when(F.col("paid") > 0, F.col("paid")))).alias("_positive_paid"),
    )
    # Both windows run over one row per ministry.
    g = g.withColumn("_grand", F.sum("_positive_paid").over(Window.partitionBy()))
    return g.where(F.col("total_paid") > 0).select(
        "ministry", F.col("agency_count").cast("bigint"), "total_committed", "total_settled", "total_paid",
        "total_carryover", pct(F.col("total_paid"), F.col("_grand")).alias("share_pct"),
        F.rank().over(Window.orderBy(F.col("total_paid").desc())).alias("paid_rank"),
        pct(F.col("total_paid"), F.col("total_committed")).alias("execution_pct"),
    )


def carryover_risk(silver: DataFrame, bands=CARRYOVER_RISK_BANDS, default=CARRYOVER_RISK_DEFAULT) -> DataFrame:
    """Per ministry, over rows with positive carryover only: carryover and
    committed totals, their percentage, first and last month, risk band and
    rank by carryover amount."""
    g = silver.where(F.col("carryover") > 0).groupBy("ministry").agg(
        F.count_distinct("agency").alias("agency_count"),
        _sum("carryover", "total_carryover"), _sum("committed", "total_committed"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
    )
    out = g.select(
        "ministry", F.col("agency_count").cast("bigint"), "total_carryover", "total_committed",
        pct(F.col("total_carryover"), F.col("total_committed")).alias("carryover_pct"),
        "first_month", "last_month",
    ).withColumn("risk_level", _band(F.col("carryover_pct"), bands, default))
    # The window runs over one row per ministry.
    return out.withColumn("debt_rank", F.rank().over(Window.orderBy(F.col("total_carryover").desc_nulls_last())))


def monthly_execution(silver: DataFrame) -> DataFrame:
    """Per (ministry, month): four sums and the execution (paid/committed),
    settlement (settled/committed) and payment (paid/settled) percentages."""
    g = silver.groupBy("ministry", "month").agg(
        _sum("committed"), _sum("settled"), _sum("paid"), _sum("carryover"))
    return g.select(
        "ministry", "month", "committed", "settled", "paid", "carryover",
        pct(F.col("paid"), F.col("committed")).alias("execution_pct"),
        pct(F.col("settled"), F.col("committed")).alias("settlement_pct"),
        pct(F.col("paid"), F.col("settled")).alias("payment_pct"),
    )


def execution_profile(silver: DataFrame, min_months: int = 6, grades=EXECUTION_GRADES,
                      default=EXECUTION_GRADE_DEFAULT) -> DataFrame:
    """Per ministry with at least `min_months` months: means of the monthly
    sums and of the rounded monthly ratios, best and worst month, and a grade
    taken from the unrounded mean execution."""
    monthly = monthly_execution(silver)
    g = monthly.groupBy("ministry").agg(
        F.count_distinct("month").alias("months"),
        mean_rounded(F.col("committed")).alias("avg_committed"),
        mean_rounded(F.col("paid")).alias("avg_paid"),
        mean_rounded(F.col("execution_pct")).alias("avg_execution_pct"),
        mean_rounded(F.col("payment_pct")).alias("avg_payment_pct"),
        F.max("execution_pct").cast("decimal(38,2)").alias("best_execution_pct"),
        F.min("execution_pct").cast("decimal(38,2)").alias("worst_execution_pct"),
        as_decimal(F.sum(as_decimal(F.col("execution_pct"), 38, 2)), 38, 2).alias("_exec_sum"),
        F.count("execution_pct").alias("_exec_n"),
    )
    # Exact comparison of the unrounded mean with each bound: sum >= bound * n.
    grade = None
    for bound, label in grades:
        cond = (F.col("_exec_n") > 0) & (F.col("_exec_sum") >= F.col("_exec_n") * F.lit(bound))
        grade = F.when(cond, F.lit(label)) if grade is None else grade.when(cond, F.lit(label))
    grade = grade.otherwise(F.lit(default))
    return g.where(F.col("months") >= min_months).select(
        "ministry", F.col("months").cast("bigint"), "avg_committed", "avg_paid", "avg_execution_pct",
        "avg_payment_pct", "best_execution_pct", "worst_execution_pct", grade.alias("grade"))


def critical_alerts(silver: DataFrame, threshold: float = 25, levels=ALERT_LEVELS,
                    default=ALERT_DEFAULT) -> DataFrame:
    """Per (ministry, agency, month): carryover as a percentage of commitments
    when above `threshold` and commitments are not zero, with the count of
    negative commitments, severity, action and rank by percentage."""
    g = silver.groupBy("ministry", "agency", "month").agg(
        _sum("committed"), _sum("carryover"),
        F.count_if(F.col("committed") < 0).alias("negative_commitments"),
    )
    g = g.withColumn("carryover_pct", pct(F.col("carryover"), F.col("committed")))
    alerts = g.where((F.col("carryover_pct") > threshold) & (F.col("committed") != 0))
    severity = action = None
    for bound, sev, act in levels:
        cond = F.col("carryover_pct") > bound
        severity = F.when(cond, F.lit(sev)) if severity is None else severity.when(cond, F.lit(sev))
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    alerts = alerts.select(
        "ministry", "agency", "month", "committed", "carryover", "carryover_pct",
        F.col("negative_commitments").cast("bigint"),
        severity.otherwise(F.lit(default[0])).alias("severity"),
        action.otherwise(F.lit(default[1])).alias("action"),
    )
    alerts = rank_by(alerts, "carryover_pct", "severity_rank")
    return alerts.select("ministry", "agency", "month", "committed", "carryover", "carryover_pct",
                         "negative_commitments", "severity", "action", "severity_rank")


def top_ministries(gold: DataFrame, as_of, months: int = 3, n: int = 5) -> DataFrame:
    """The `n` largest payers over Gold months on or after as_of minus
    `months` calendar months, with no upper bound; ties by ministry."""
    cutoff = F.add_months(F.lit(as_of).cast("date"), -months)
    totals = (gold.where(F.col("month") >= cutoff).groupBy("ministry")
              .agg(as_decimal(F.sum("total_paid")).alias("total_paid")))
    order = [F.col("total_paid").desc_nulls_last(), F.col("ministry").asc_nulls_last()]
    top = totals.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "ministry", "total_paid")


def execution_trend(gold: DataFrame) -> DataFrame:
    """Monthly execution rate per ministry, by ministry then month."""
    return gold.select("month", "ministry", "execution_pct").orderBy("ministry", "month")


def load_audit(layers: dict) -> DataFrame:
    """One row per named layer: all rows and the latest loaded_at."""
    parts = [df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("row_count"),
                    F.max("loaded_at").alias("last_loaded_at")) for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
