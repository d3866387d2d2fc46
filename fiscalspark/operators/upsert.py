"""Keyed upserts without a transactional table format.

`apply_versions` applies, per key, an ordered series of source versions to a
target table whose keys may repeat (each target row is handled alone):

* a key no target row has is inserted from its first version;
* a version replaces the stored row when any compared column differs from it
  (NULL read as 0 by default, or null-safely in strict mode);
* target rows whose key has no version are kept; nothing is deleted.

Applying loads one after another is equivalent to a single declarative pass:
once the first version of a key has been applied or skipped, the stored
compared columns equal that version's (under the comparison in use), so every
later version is applied exactly when it differs from the version before it.
That is a `lag` over the key's versions, ordered by load.  Versions are first
reduced to one per key and load by a partial aggregation, so the window
partitions hold at most one row per load even when a key is hot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"


def _cmp(c: Column, null_safe: bool) -> Column:
    return c if null_safe else F.coalesce(c, F.lit(0))


def differs(left: dict, right: dict, compare, null_safe: bool = False) -> Column:
    """True when any compared column differs; by default NULL reads as 0."""
    out = None
    for c in compare:
        e = ~_cmp(left[c], null_safe).eqNullSafe(_cmp(right[c], null_safe))
        out = e if out is None else (out | e)
    return out


def apply_versions(target: DataFrame, versions: DataFrame, keys, compare, written, seq_col: str | None,
                   ts_col: str, null_safe: bool = False):
    """Apply ordered source versions to target.

    versions holds at most one row per (keys, seq_col) with the `written`
    columns and `ts_col`, the run time stamped on inserts and updates.
    With seq_col None the source already holds one version per key (a single
    refresh) and no ordering step is needed.
    Returns (new_table, labels): the new table in target's column order, with
    the flags _insert, _update and _src, and one row per source key with
    `change` (insert, update or unchanged).
    """
    keys, written, compare = list(keys), list(written), list(compare)
    vcols = written + [ts_col]
    if seq_col is None:
        first = F.struct(F.lit(1).alias("_pos"), *[F.col(c) for c in vcols])
        struct_type = versions.select(first.alias("s")).schema["s"].dataType
        per_key = versions.select(*keys, first.alias("_first"), F.lit(None).cast(struct_type).alias("_last"),
                                  F.lit(True).alias("_src"))
    else:
        w = Window.partitionBy(*keys).orderBy(seq_col)
        v = versions.withColumn("_pos", F.row_number().over(w))
        prev = {c: F.lag(F.col(c)).over(w) for c in compare}
        cur = {c: F.col(c) for c in compare}
        v = v.withColumn("_changed", (F.col("_pos") > 1) & differs(prev, cur, compare, null_safe))
        payload = F.struct(F.col("_pos"), *[F.col(c) for c in vcols])
        per_key = v.groupBy(*keys).agg(
            F.min(payload).alias("_first"),
            F.max(F.when(F.col("_changed"), payload)).alias("_last"),
        ).withColumn("_src", F.lit(True))

    t = target.withColumn("_tgt", F.lit(True))
    j = t.join(per_key, keys, "full_outer")
    first = {c: F.col("_first")[c] for c in vcols}
    last = {c: F.col("_last")[c] for c in vcols}
    old = {c: F.col(c) for c in target.columns}
    first_differs = differs(old, first, compare, null_safe)
    is_insert = F.col("_tgt").isNull()
    is_update = F.col("_tgt").isNotNull() & F.col("_src").isNotNull() & (
        F.col("_last").isNotNull() | first_differs)
    # The version a changed row ends up with: the last applied one.
    has_last = F.col("_last").isNotNull()
    final = {c: F.when(has_last, F.col("_last")[c]).otherwise(F.col("_first")[c]) for c in vcols}
    final_ts = final[ts_col]
    j = j.withColumn("_insert", is_insert).withColumn("_update", F.coalesce(is_update, F.lit(False)))

    out_cols = []
    for c in target.columns:
        if c in written:
            e = F.when(F.col("_insert") | F.col("_update"), final[c]).otherwise(old[c])
        elif c == "loaded_at":
            e = F.when(F.col("_insert"), F.col("_first")[ts_col]).otherwise(old[c])
        elif c == "updated_at":
            e = F.when(F.col("_insert") | F.col("_update"), final_ts).otherwise(old[c])
        elif c in keys:
            e = F.col(c)
        else:
            e = F.when(F.col("_insert"), F.lit(None)).otherwise(old[c])
        out_cols.append(e.cast(target.schema[c].dataType).alias(c))
    new_table = j.select(*out_cols, F.col("_insert"), F.col("_update"), F.col("_src"))

    labels = (j.where(F.col("_src").isNotNull()).groupBy(*keys).agg(
        F.max(F.col("_insert").cast("int")).alias("_i"), F.max(F.col("_update").cast("int")).alias("_u"))
        .select(*keys, F.when(F.col("_i") == 1, F.lit(INSERT)).when(F.col("_u") == 1, F.lit(UPDATE))
                .otherwise(F.lit(UNCHANGED)).alias("change")))
    return new_table, labels


def split_result(new_table: DataFrame):
    """(table rows, rows changed by the upsert) of apply_versions' output."""
    flags = ["_insert", "_update", "_src"]
    rows = new_table.drop(*flags)
    changed = new_table.where(F.col("_insert") | F.col("_update")).drop(*flags)
    return rows, changed


def detect_changes(target: DataFrame, source: DataFrame, keys, compare, null_safe: bool = False) -> DataFrame:
    """Label each source key (source keys are unique) insert, update or
    unchanged against target.  Only the compared columns matter."""
    keys, compare = list(keys), list(compare)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in compare], F.lit(True).alias("_tgt"))
    s = source.select(*keys, *compare)
    j = s.join(t, keys, "left")
    d = differs({c: F.col(f"_t_{c}") for c in compare}, {c: F.col(c) for c in compare}, compare, null_safe)
    g = j.groupBy(*keys).agg(F.max(F.col("_tgt").cast("int")).alias("_t"), F.max(d.cast("int")).alias("_d"))
    return g.select(*keys, F.when(F.col("_t").isNull(), F.lit(INSERT)).when(F.col("_d") == 1, F.lit(UPDATE))
                    .otherwise(F.lit(UNCHANGED)).alias("change"))
