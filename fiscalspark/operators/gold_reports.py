"""Ministry-month reports over Gold: monthly paid ranking, carryover flags,
efficiency classes and fiscal-risk alerts.  Each is one projection of Gold
(the ranking adds a window partitioned by month), so they read only the
columns they show."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Carryover flag labels.
FLAG_CRITICAL, FLAG_NORMAL, NO_DATA = "CRITICO", "NORMAL", "SEM_DADOS"
# Efficiency classes: (lower bound inclusive, label) from the top; below the last is BAIXA.
EFFICIENCY_CLASSES = ((80, "ALTA"), (50, "MEDIA"))
EFFICIENCY_LOW = "BAIXA"
# Fiscal-risk levels over carryover as a percentage of paid: (lower bound exclusive, label).
RISK_LEVELS = ((100, "CRITICO"), (50, "ALTO"))
RISK_DEFAULT = "MEDIO"


def monthly_ranking(gold: DataFrame) -> DataFrame:
    """Rank ministries by total paid within each month; NULL totals rank last."""
    w = Window.partitionBy("month").orderBy(F.col("total_paid").desc_nulls_last())
    return gold.select("ministry", "month", "total_paid", "total_committed", "execution_pct",
                       F.rank().over(w).cast("int").alias("paid_rank"))


def carryover_flag(total_paid, ratio, threshold=30):
    return (F.when(total_paid.isNull() | (total_paid <= 0) | ratio.isNull(), F.lit(NO_DATA))
            .when(ratio > threshold, F.lit(FLAG_CRITICAL)).otherwise(F.lit(FLAG_NORMAL)))


def efficiency_class(total_committed, ratio, classes=EFFICIENCY_CLASSES):
    expr = F.when(total_committed.isNull() | (total_committed <= 0) | ratio.isNull(), F.lit(NO_DATA))
    for bound, label in classes:
        expr = expr.when(ratio >= bound, F.lit(label))
    return expr.otherwise(F.lit(EFFICIENCY_LOW))


def carryover_flags(gold: DataFrame, threshold: float = 30) -> DataFrame:
    """Flag each ministry-month: CRITICO when carryover exceeds `threshold`
    percent of paid, NORMAL otherwise, SEM_DADOS without a usable ratio."""
    return gold.select("ministry", "month", "total_carryover", "total_carryover_paid", "carryover_to_paid_pct",
                       carryover_flag(F.col("total_paid"), F.col("carryover_to_paid_pct"), threshold).alias("flag"))


def efficiency_classes(gold: DataFrame) -> DataFrame:
    """Class each ministry-month's execution as ALTA, MEDIA, BAIXA or SEM_DADOS."""
    return gold.select("ministry", "month", "total_committed", "total_settled", "total_paid", "execution_pct",
                       efficiency_class(F.col("total_committed"), F.col("execution_pct")).alias("efficiency_class"))


def fiscal_risk_alerts(gold: DataFrame, threshold: float = 30) -> DataFrame:
    """Ministry-months that are BAIXA in execution and CRITICO in carryover,
    with a level from the carryover-to-paid percentage and a reason."""
    low = efficiency_class(F.col("total_committed"), F.col("execution_pct")) == F.lit(EFFICIENCY_LOW)
    critical = carryover_flag(F.col("total_paid"), F.col("carryover_to_paid_pct"), threshold) == F.lit(FLAG_CRITICAL)
    level = None
    for bound, label in RISK_LEVELS:
        cond = F.col("carryover_to_paid_pct") > bound
        level = F.when(cond, F.lit(label)) if level is None else level.when(cond, F.lit(label))
    level = level.otherwise(F.lit(RISK_DEFAULT))
    reason = F.format_string("Execução de %s%% com restos a pagar de %s%% do valor pago",
                             F.col("execution_pct").cast("string"), F.col("carryover_to_paid_pct").cast("string"))
    return gold.where(low & critical).select("ministry", "month", "execution_pct", "carryover_to_paid_pct",
                                             reason.alias("reason"), level.alias("level"))


def alerts_at_level(alerts: DataFrame, level: str = "CRITICO") -> DataFrame:
    """One level of the fiscal-risk alerts, highest carryover ratio first."""
    return (alerts.where(F.col("level") == F.lit(level))
            .orderBy(F.col("carryover_to_paid_pct").desc_nulls_last(), "month", "ministry"))
