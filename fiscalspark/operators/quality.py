"""Data-quality rules as Spark jobs.

All row rules over one relation are evaluated as columns of a single
aggregate (one scan), and each relationship rule is one anti join against the
distinct parent values.  Rules only report; they never remove rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_counts(row_df: DataFrame, names, value_name: str) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias(value_name))
                                for n in names]))
    return row_df.select(stack.alias("r")).select("r.column_name",
                                                  F.col(f"r.{value_name}").cast("bigint").alias(value_name))


def check_not_null(df: DataFrame, cols=None) -> DataFrame:
    """One row per column: how many rows hold NULL there."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return _unpivot_counts(counts, cols, "null_count")


def check_expression(df: DataFrame, cols, predicate: str = ">= 0") -> DataFrame:
    """One row per column: non-null values that fail `<column> <predicate>`.
    The predicate is a SQL comparison such as '>= 0'."""
    cols = list(cols)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & ~F.expr(f"`{c}` {predicate}")).alias(c)
                      for c in cols])
    return _unpivot_counts(counts, cols, "failures")


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Count of non-null values of `col` outside `values`, compared exactly."""
    c = F.col(col)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(*values)).cast("bigint").alias("failures"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-null child values missing from the parent's non-null
    values, with how many child rows carry each."""
    kids = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return kids.join(parents, col, "left_anti")


def check_freshness(df: DataFrame, ts_col: str, as_of: datetime, warn_hours: int = 25,
                    error_hours: int = 49) -> DataFrame:
    """Age of the newest `ts_col` against as_of: pass up to warn_hours, warn
    up to error_hours, error beyond or when the table is empty."""
    newest = F.max(ts_col)
    out = df.agg(newest.alias("newest_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("newest_loaded_at"), F.lit(as_of).cast("timestamp_ntz"))
    out = out.withColumn("age_seconds", age.cast("bigint"))
    status = (F.when(F.col("age_seconds").isNull(), F.lit("error"))
              .when(F.col("age_seconds") <= warn_hours * 3600, F.lit("pass"))
              .when(F.col("age_seconds") <= error_hours * 3600, F.lit("warn"))
              .otherwise(F.lit("error")))
    return out.select("newest_loaded_at", "age_seconds", status.alias("status"))


def check_replay(before: DataFrame, after: DataFrame, keys) -> DataFrame:
    """Rows of either side missing from the other (as multisets) and keys of
    `after` held by more than one row."""
    changed = before.exceptAll(after).unionByName(after.exceptAll(before))
    dup = after.groupBy(*keys).count().where(F.col("count") > 1)
    return changed.agg(F.count(F.lit(1)).alias("changed_rows")).crossJoin(
        dup.agg(F.count(F.lit(1)).alias("duplicate_keys")))


def _rule_failures(relation: DataFrame, rules, relations) -> DataFrame:
    """Evaluate the row rules of one relation in a single aggregate; returns
    (rule_id, failures) rows."""
    exprs = []
    ids = []
    for r in rules:
        c = F.col(f"`{r['column_name']}`")
        kind = r["rule_kind"]
        if kind == "not_null":
            e = F.count_if(c.isNull())
        elif kind == "expression":
            e = F.count_if(c.isNotNull() & ~F.expr(f"`{r['column_name']}` {r['argument']}"))
        elif kind == "accepted_values":
            values = [v.strip() for v in r["argument"].split(",")]
            e = F.count_if(c.isNotNull() & ~c.isin(*values))
        else:
            continue
        ids.append(r["rule_id"])
        exprs.append(e.cast("bigint").alias(f"r{r['rule_id']}"))
    if not exprs:
        return None
    agg = relation.agg(*exprs)
    stack = F.explode(F.array(*[F.struct(F.lit(i).cast("bigint").alias("rule_id"),
                                         F.col(f"r{i}").alias("failures")) for i in ids]))
    return agg.select(stack.alias("x")).select("x.rule_id", "x.failures")


def _relationship_failures(relation: DataFrame, rule, relations) -> DataFrame:
    parent_name, field = rule["argument"].split(".", 1)
    col = rule["column_name"]
    missing = check_relationship(relation, col, relations[parent_name], field)
    return missing.agg(F.lit(rule["rule_id"]).cast("bigint").alias("rule_id"),
                       F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures"))


def run_checks(rules: DataFrame, relations: dict) -> DataFrame:
    """Evaluate every rule of the rule table against the named relations and
    return one row per rule: rule_id, relation, column_name, rule_kind,
    failures and passed.  The rule table is configuration (a few dozen rows),
    so it is read on the driver to build the plan."""
    spec = [r.asDict() for r in rules.select("rule_id", "relation", "column_name", "rule_kind", "argument")
            .collect()]
    parts = []
    for name in sorted({r["relation"] for r in spec}):
        rel_rules = [r for r in spec if r["relation"] == name]
        relation = relations[name]
        row_part = _rule_failures(relation, rel_rules, relations)
        if row_part is not None:
            parts.append(row_part)
        for r in rel_rules:
            if r["rule_kind"] == "relationship":
                parts.append(_relationship_failures(relation, r, relations))
    unknown = [r for r in spec if r["rule_kind"] not in ("not_null", "expression", "accepted_values",
                                                         "relationship")]
    if unknown:
        raise ValueError(f"unknown rule kinds: {sorted({r['rule_kind'] for r in unknown})}")
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    meta = rules.select("rule_id", "relation", "column_name", "rule_kind")
    return (meta.join(failures, "rule_id", "left")
            .select("rule_id", "relation", "column_name", "rule_kind", F.col("failures").cast("bigint"),
                    (F.col("failures") == 0).alias("passed")))
