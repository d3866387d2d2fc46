"""Run a query's reference SQL in DuckDB over the same Parquet tables and
compare results as multisets of rows."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "fiscalspark" / "plans" / "sql"
TABLES = ("landing_b", "landing_a", "landing_text", "landing_files", "silver_ledger", "gold_ledger", "check_rules")


def sql_names():
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(name: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql((SQL_DIR / f"{name}.sql").read_text())
    cols = rel.columns
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, name: str, data_dir: str):
    """(ok, message).  Columns are matched by name, in the SQL's order."""
    cols, expected = run_sql(name, data_dir)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, b = as_bag(got), as_bag(expected)
    if a == b:
        return True, f"{len(got)} rows"
    extra, missing = a - b, b - a
    return False, (f"{name}: {sum(extra.values())} unexpected rows, {sum(missing.values())} missing; "
                   f"unexpected e.g. {list(extra)[:2]}; missing e.g. {list(missing)[:2]}")
