"""Drop lines that many documents share, keeping each in one document.

Hashes of the lines are dealt out by range, with document and position as
further sort columns, so a line that a third of the documents hold spreads over
many tasks.  Each task streams its sorted rows, keeps the first document of
every hash and reports the other lines; these become one compressed keep
bitmap per document, and no text is moved to find them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalspark.llm.common import WORDS, second_hashes, slices, span_hashes, utf8
from fiscalspark.session import checkpoint_root


def _lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2):
        data, limits = utf8(batch.column(2))
        breaks = np.flatnonzero(data == 10)
        # A line begins at each text's start and after each line feed.
        starts = np.concatenate([limits[:-1], breaks + 1])
        owner = np.concatenate([np.arange(batch.num_rows), np.searchsorted(limits, breaks, "right") - 1])
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        last = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
        ends = np.where(last, limits[owner + 1], np.append(starts[1:], 0) - 1)
        first_of_text = np.searchsorted(owner, owner)
        position = np.arange(len(owner)) - first_of_text
        # Strip blanks at both ends, then count the characters that are left.
        solid = np.flatnonzero(WORDS[data])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
        full = a <= b
        a, b = solid[a[full]], solid[b[full]] + 1
        owner, position = owner[full], position[full]
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        size = letters[b] - letters[a]
        long = size >= min_chars
        rows = pa.array(owner[long])
        # Lines are equal if their hashes, their lengths and their second hashes are.
        check = size[long].astype(np.int64) << 31 | second_hashes(data, a[long], b[long]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(data, a[long], b[long]).view(np.int64)), pa.array(check),
             batch.column(0).take(rows), batch.column(1).take(rows), pa.array(position[long].astype(np.int32))],
            names=["line", "check", "doc", "text_key", "position"])


def _judged(rows: pa.Table, min_docs: int, edges: dict[tuple[int, int], tuple[int, int]]) -> pa.Table:
    """The rows to drop, of whole groups of equal lines or of groups listed in edges."""
    line, check, doc = (rows[c].to_numpy() for c in ("line", "check", "doc_key"))
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (check[1:] != check[:-1])
    other = new.copy()
    other[1:] |= doc[1:] != doc[:-1]
    heads = np.flatnonzero(new)
    group, seen = np.cumsum(new) - 1, np.cumsum(other)
    nth = seen - seen[heads][group]
    last = np.append(heads[1:], len(line)) - 1
    drop = (nth[last][group] + 1 >= min_docs) & (nth > 0)
    for i in np.flatnonzero(np.isin(line[heads], [k[0] for k in edges])):
        if found := edges.get((int(line[heads[i]]), int(check[heads[i]]))):
            own = slice(heads[i], last[i] + 1)
            drop[own] = (found[0] >= min_docs) & (doc[own] != found[1])
    return rows.filter(pa.array(drop)).select(["doc", "text_key", "position"])


def _dropped(batches: Iterator[pa.RecordBatch], min_docs: int,
             edges: dict[tuple[int, int], tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by line, then by descending document.  edges tells, for lines that may
    continue in another task, in how many documents they are and which of these comes first."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        line, check = rows["line"].to_numpy(), rows["check"].to_numpy()
        cut = rows.num_rows
        if (int(line[-1]), int(check[-1])) not in edges:  # the next batch may bring more of this line
            before = np.flatnonzero((line != line[-1]) | (check != check[-1]))
            cut = int(before[-1]) + 1 if len(before) else 0
        if cut:
            yield from _judged(rows.slice(0, cut), min_docs, edges).to_batches()
        rest = rows.slice(cut)
    if rest:
        yield from _judged(rest, min_docs, edges).to_batches()


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(gone: np.ndarray) -> bytes:
        keep = np.ones((max(gone) // 8 + 1) * 8, bool)
        keep[gone] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


@F.pandas_udf(T.StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def kept(t: str, bits: bytes | None) -> str:
        if bits is None:
            return t
        flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        lines = t.split("\n")
        return "\n".join([x for x, k in zip(lines, flags) if k] + lines[len(flags):])

    return pd.Series([kept(t, b) for t, b in zip(text, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                 min_docs: int = 3) -> DataFrame:
    """One row per document that loses lines: doc, text_key (a hash of its text), n_dropped and
    keep, a zlib-compressed bitmap of its lines up to the last one dropped; later lines stay.

    Lines are compared without blanks at their ends and without regard to the case of A-Z.  A line
    of at least min_chars characters found in at least min_docs documents stays only in the
    document with the largest id.  Null texts have one empty line; a null id counts as one document,
    smaller than all others; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).select(
        "doc", F.xxhash64("text").alias("text_key"), "text")
    kind = rows.schema["doc"].dataType.simpleString()
    lines = rows.mapInArrow(lambda batches: _lines(batches, min_chars),
                            f"line long, check long, doc {kind}, text_key long, position int")
    order = ["line", "check", F.desc("doc"), "position"]
    checkpoint_root(spark)  # sets the shared folder
    ranged = lines.withColumn("doc_key", F.xxhash64("doc")).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # Only the first and last line of a task can continue in another one: two rows per task.
    key = F.struct("line", "check")
    ends = ranged.groupBy(F.spark_partition_id()).agg(F.min(key).alias("a"), F.max(key).alias("b"))
    ends = ends.select(F.explode(F.array("a", "b")).alias("k")).select("k.*").distinct()
    known = (ranged.join(F.broadcast(ends), ["line", "check"]).groupBy("line", "check", "doc_key").agg(F.max("doc").alias("doc"))
             .groupBy("line", "check").agg(F.count("*").alias("docs"), F.max_by("doc_key", F.struct(F.col("doc").isNotNull(), "doc")).alias("top")))
    edges = {(r["line"], r["check"]): (r["docs"], r["top"]) for r in known.collect()}
    gone = ranged.mapInArrow(lambda batches: _dropped(batches, min_docs, edges), f"doc {kind}, text_key long, position int")
    gone = gone.groupBy("doc", "text_key").agg(F.collect_set("position").alias("dropped"))
    return gone.select("doc", "text_key", F.size("dropped").cast("long").alias("n_dropped"), _bitmap("dropped").alias("keep"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """Every row of docs as the struct `row`, with `kept_text`, `n_lines` (before) and `n_dropped`.

    See keep_bitmaps for which lines go.  Null texts come back empty.
    """
    whole = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("key"),
                        F.coalesce(F.col(text), F.lit("")).alias("body"))
    gone = keep_bitmaps(docs, doc_id, text, min_chars, min_docs)
    whole = whole.join(gone, F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("text_key")), "left")
    n_lines = F.length("body") - F.length(F.replace("body", F.lit("\n"), F.lit(""))) + 1
    return whole.select("row", _kept_text("body", "keep").alias("kept_text"), n_lines.cast("long").alias("n_lines"),
                        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
