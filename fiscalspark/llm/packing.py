"""Pack tokenized documents into sequences of a fixed length.

Only the number of pieces of each length decides a best-fit-decreasing packing,
so the plan is made from a histogram with one entry per length.  It says which
ranks within a length go to which sequences; every piece then finds its own
place, wherever it lies.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscalspark.llm.common import stored

#: How byte-level BPE vocabularies of this kind split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Runs of blanks that tiktoken's search for words could run out of stack on.
LONG_BLANK = 100_000
_LONG_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers JSON file, with its added tokens.

    tiktoken gives the same ids as tokenizers in a fifth of the time.  It needs merges in the order
    of the ids and added tokens that match anywhere as they are, which is checked.
    """
    with open(path, encoding="utf-8") as f:
        whole = json.load(f)
    model, added = whole["model"], whole.get("added_tokens") or []
    if odd := [t["content"] for t in added if t.get("single_word") or t.get("lstrip") or t.get("rstrip")]:
        raise ValueError(f"{path}: added tokens that depend on the text around them: {odd}")
    vocab = model["vocab"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    if any(vocab[m.replace(" ", "")] != 256 + i for i, m in enumerate(merges)):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    # Printable bytes stand for themselves, the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if i < 256 + len(merges)}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary as tokenizers reads it: slower, but at ease with any text."""
    return Tokenizer.from_file(path)


def encoded(text: str, vocabulary: str) -> list[int]:
    """The token ids of a text, without an end."""
    if len(text) >= LONG_BLANK and _LONG_BLANK.search(text):
        return load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids
    encoding = load_encoding(vocabulary)
    added = encoding.special_tokens_set
    return encoding.encode(text, allowed_special=added) if any(t in text for t in added) else encoding.encode_ordinary(text)


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows, piece, start, size, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(1).slice(at, 500)):
                own = [*encoded(text.as_py() or "", vocabulary), end_id]
                data = np.array(own, "<u4").tobytes()
                first = (len(own) - 1) % length + 1
                limits = [0, *range(first, len(own) + 1, length)]
                for k, (a, b) in enumerate(zip(limits, limits[1:])):
                    rows.append(at + i)
                    piece.append(k)
                    start.append(a)
                    size.append(b - a)
                    ids.append(data[4 * a: 4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])


def tokenized_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024,
                     end_id: int = 2) -> DataFrame:
    """Token ids of every document, closed by end_id and cut into pieces of at most length tokens.

    Columns doc_id, piece (from 0), start, length and ids (unsigned 32-bit little-endian).  Only the
    first piece of a document can be shorter than length.  A null or empty text has just its end.
    vocabulary is the path of a tokenizers JSON file that every executor can open.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        lambda batches: _pieces(batches, vocabulary, length, end_id), f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenBins:
    """Runs of equal open bins by the room they have left; a segment tree finds the tightest fit."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        i = room + self.width
        self.some[i] = bool(self.runs[room])
        while i > 1:
            i //= 2
            self.some[i] = self.some[2 * i] or self.some[2 * i + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least need that some open bin has."""
        i = need + self.width
        if not self.some[i]:
            while i > 1 and (i & 1 or not self.some[i + 1]):  # up to a left child whose neighbour has some
                i //= 2
            if i <= 1:
                return None
            i += 1
        while i < self.width:
            i = 2 * i if self.some[2 * i] else 2 * i + 1
        return i - self.width


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for counts[length] pieces of each length.

    Rows (length, rank, bin, per_bin, offset): pieces of that length from that rank on go to
    consecutive bins from bin on, per_bin to each, the first of them at offset.  Pieces of one length
    fill the tightest bin until it is too small, as one-by-one placement does.
    """
    bins, plan, opened = OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = bins.tightest(length)
            if room is None:
                room = capacity
                first, n = opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = bins.take(room)
            per = room // length
            full = min(n, left // per)
            plan.append((length, rank, first, per, capacity - room))
            bins.put(room - per * length, first, full)
            rank, left, first, n = rank + full * per, left - full * per, first + full, n - full
            if n and left:  # what is left goes to one more bin
                bins.put(room - left * length, first, 1)
                left, first, n = 0, first + 1, n - 1
            bins.put(room, first, n)
    return np.array(plan, np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, length: str = "length", capacity: int = 1024) -> DataFrame:
    """Give every row of pieces a sequence_id and its offset there, in as few sequences as best-fit
    decreasing over all rows needs; no sequence is longer than capacity.

    Rows whose length is null, below 1 or above capacity get nulls.  A column of pieces called
    sequence_id or offset is replaced.
    """
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col(length).cast("long").alias("size"),
                                F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("nth")), "pieces")
    fits = F.col("size").between(1, capacity)
    totals = rows.filter(fits).groupBy("size", "task").count()
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("size", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # At most one row per possible length reaches the driver.
    plan = best_fit_plan({r["size"]: r["n"] for r in totals.groupBy("size").agg(F.sum("count").alias("n")).collect()}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(), rank.to_numpy()
        own = np.searchsorted(keys, (size << 44) + rank, "right") - 1
        _, first, bins, per, offset = plan[own].T
        return pd.DataFrame({"sequence_id": bins + (rank - first) // per, "offset": offset + (rank - first) % per * size})

    own = Window.partitionBy("size", "task").orderBy("nth")
    ranked = rows.filter(fits).withColumn("rank", F.row_number().over(own) - 1).join(before, ["size", "task"])
    names = [F.col(f"row.`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    placed = ranked.select("row", place("size", F.col("rank") + F.col("before")).alias("at"))
    odd = rows.filter(~F.coalesce(fits, F.lit(False))).select("row", F.lit(None).cast("struct<sequence_id: bigint, offset: bigint>").alias("at"))
    return placed.unionByName(odd).select(*names, "at.*")
