"""Group documents whose five-word shingles overlap by 0.8 or more, counted as bags.

Signatures follow BagMinHash: every shingle draws points from Poisson processes,
one for each doubling of its count, and each place of the signature keeps the
earliest point that falls on it.  Places agree with the probability of the
weighted Jaccard similarity.  Equal texts are one node.  Nodes that share a band
are compared with the central node of that band; only where a band still holds
several groups are these compared with each other, in blocks.  Every link is
verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.common import hashed_words, mixed, sieve, slices, stored
from fiscalspark.llm.components import components

BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS
#: How far below the threshold an estimate may lie: over three standard deviations of PLACES places.
MARGIN = 0.13
BLOCK = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = mixed(np.arange(1, PLACES + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of size words, sorted; shorter texts are one shingle."""
    n = max(1, len(words) - size + 1) if len(words) else 0
    run = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        run = mixed(run * np.uint64(3) + words[k: k + n])
    run.sort()
    return run


def signature(bag: np.ndarray) -> np.ndarray:
    """PLACES 32-bit numbers for a sorted, non-empty bag of shingle hashes."""
    heads = np.flatnonzero(np.append(True, bag[1:] != bag[:-1]))
    items, counts = bag[heads], np.diff(np.append(heads, len(bag)))
    # Level 0 covers weights from 0 to 1, level n from 2**(n-1) to 2**n.
    seeds, low, width, top = [items], [np.zeros(len(items))], [np.ones(len(items))], [counts]
    at = 1
    while at < counts.max():
        own = counts > at
        seeds.append(mixed(items[own] + np.uint64(at * int(_STEP) % 2**64)))
        low.append(np.full(own.sum(), float(at)))
        width.append(np.full(own.sum(), float(at)))
        top.append(counts[own])
        at *= 2
    seeds, low, width, top = map(np.concatenate, (seeds, low, width, top))
    until = PLACES * (np.log(PLACES) + 4) / len(bag)
    while True:
        times, points = [], []
        live, time, n = np.arange(len(seeds)), np.zeros(len(seeds)), int(until) + 1
        drawn = 0
        while len(live):
            draws = mixed(seeds[live, None] + np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64) * _STEP)
            waits = -np.log(((draws >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width[live, None]
            when = time[live, None] + np.cumsum(waits, axis=1)
            row, column = np.nonzero(when < until)
            point = mixed(draws[row, column] + np.uint64(1))
            weight = low[live[row]] + width[live[row]] * ((point >> np.uint64(32)).astype(float) * 2.0**-32)
            inside = weight < top[live[row]]
            times.append(when[row, column][inside])
            points.append(point[inside])
            time[live] = when[:, -1]
            live = live[when[:, -1] < until]
            drawn += n
        times, points = np.concatenate(times), np.concatenate(points)
        order = np.argsort(-times)
        points = mixed(points[order])
        place = (points >> np.uint64(32)) % np.uint64(PLACES)
        found = np.full(PLACES, -1, np.int64)
        found[place] = (points & np.uint64(0xFFFFFFFF)).astype(np.int64)  # the earliest is written last
        if (found >= 0).all():
            return found.astype(np.uint32)
        until *= 2


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        words, at = hashed_words(batch.column(1))
        keys, marks = [], []
        for a, b in zip(at, at[1:]):
            if a == b:
                keys.append([])
                marks.append(b"")
                continue
            own = signature(shingles(words[a:b], size))
            bands = mixed((own.reshape(BANDS, ROWS).astype(np.uint64) * _ODD).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            keys.append(bands.view(np.int64))
            marks.append(own.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())], names=["node", "bands", "signature"])


def _bag(words: np.ndarray, size: int) -> np.ndarray:
    """The shingles with repeats told apart, so that bags compare as sets."""
    runs = shingles(words, size)
    heads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, int)
    nth = np.arange(len(runs)) - np.repeat(heads, np.diff(np.append(heads, len(runs))))
    return mixed(runs + nth.astype(np.uint64) * _STEP)


def _overlap(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    if min(len(a), len(b)) < least * max(len(a), len(b)) - 1e-9:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= least * (len(a) + len(b) - common) - 1e-9


def _verified(batches: Iterator[pa.RecordBatch], size: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(slices(batches, 2), 3):
        (left, at), (right, to) = hashed_words(batch.column(2)), hashed_words(batch.column(3))
        keep, known, last = np.zeros(batch.num_rows, bool), None, None
        node = batch.column(1).to_numpy()
        for i in range(batch.num_rows):
            if node[i] != last:  # rows of one node often follow each other
                known, last = _bag(right[to[i]: to[i + 1]], size), node[i]
            keep[i] = _overlap(_bag(left[at[i]: at[i + 1]], size), known, least)
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], names=["a", "b"])


def _links_between(members: pd.DataFrame, size: int, least: float) -> pd.DataFrame:
    """Links from the strays of one block to members of other groups, one for each two groups that touch.

    Two texts that share several bands are compared in the first of these only.
    """
    marks = np.frombuffer(b"".join(members["signature"]), np.uint32).reshape(-1, PLACES)
    node, stray, text = members["node"].to_numpy(), members["stray"].to_numpy(), members["text"].to_numpy()
    group, others, bags, found = members["root"].to_numpy().copy(), np.flatnonzero(~stray), {}, []
    place = members["place"].iloc[0]

    def bag(i: int) -> np.ndarray:
        if node[i] not in bags:
            bags[node[i]] = _bag(hashed_words(pa.array([text[i]], pa.large_string()))[0], size)
        return bags[node[i]]

    for i in np.flatnonzero(stray):
        apart = others[group[others] != group[i]]
        same = marks[apart] == marks[i]
        alike = same.mean(axis=1)
        near = np.flatnonzero(alike >= least - MARGIN)
        near = near[same[near].reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == place]
        for j in apart[near[np.argsort(-alike[near], kind="stable")]]:
            if group[i] != group[j] and _overlap(bag(i), bag(j), least):
                found.append((node[i], node[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, least: float = 0.8) -> DataFrame:
    """One row per row of docs: doc_id, group_id (the smallest doc_id of its group) and group_size.

    Texts are compared by words without regard to the case of A-Z; null texts count as empty, and texts
    without any word equal only each other when they are the same.  Groups are closed: a document is in
    one group with everything that it is linked to.  A group of null ids only has a null group_id.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).select(F.xxhash64("text").alias("node"), "text")
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("node"))
    signed = texts.mapInArrow(lambda b: _signed(b, size), "node long, bands array<long>, signature binary")
    nodes = stored(signed.groupBy("node").agg(F.first("bands").alias("bands"), F.first("signature").alias("signature")), "signatures")

    def texts_of(some: DataFrame) -> DataFrame:
        """The text of each of these nodes.  Only texts that pass the sieve are shuffled."""
        some = stored(some.distinct(), "nodes")
        return texts.filter(sieve(some)("node")).join(some, "node").groupBy("node").agg(F.first("text").alias("text"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts overlap enough."""
        pairs = stored(pairs, "pairs")
        whole = stored(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node"))), "texts")
        left = pairs.join(whole.toDF("a", "left"), "a")
        return left.join(whole.toDF("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(
            lambda b: _verified(b, size, least), "a long, b long")

    # The centre of a band is its member that meets most others in all bands: an original, say, among its edited copies.
    rows = nodes.select("node", F.posexplode("bands").alias("place", "band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    meets = F.sum("n").over(Window.partitionBy("node"))  # of at most BANDS rows
    members = stored(rows.join(shared, "band").select("band", "place", "node", meets.alias("meets")), "members")
    centres = members.groupBy("band").agg(F.max_by("node", F.struct("meets", "node")).alias("centre"))
    pairs = members.join(centres, "band").filter("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    links = stored(linked(pairs.distinct()), "links")
    roots = components(links)

    # Bands that still hold several groups: all members outside the largest one are compared with all
    # others, block by block.  Of bands with the same members the first is enough.
    grouped = stored(members.join(roots, "node", "left").select("band", "place", "node", F.coalesce("root", "node").alias("root")), "grouped")
    mark = F.sum(F.xxhash64("node", F.lit(1)).cast("decimal(38,0)"))
    bands = grouped.groupBy("band", "place", "root").agg(F.count("*").alias("n"), mark.alias("mark")).groupBy("band", "place").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("mark").alias("mark"), F.count("*").alias("groups"))
    bands = bands.filter("groups > 1 and n > 2").groupBy("n", "mark").agg(F.min(F.struct("place", "band", "main", "most")).alias("x")).select("n", "x.*")
    count = lambda n: F.ceil(n / BLOCK).cast("int")
    rest = grouped.drop("place").join(bands.select("band", "place", "main", count(F.col("n")).alias("blocks"), count(F.col("n") - F.col("most")).alias("sets")), "band")
    own = lambda n: F.pmod(F.xxhash64("node", F.lit(2)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    plain = rest.select("band", "place", "node", "root", F.lit(False).alias("stray"), own("blocks").alias("i"), every("sets").alias("j"))
    strays = rest.filter("root <> main").select("band", "place", "node", "root", F.lit(True).alias("stray"), every("blocks").alias("i"), own("sets").alias("j"))
    used = stored(texts_of(rest.select("node")).join(nodes.select("node", "signature"), "node"), "texts")
    more = plain.union(strays).join(used, "node").groupBy("band", "i", "j").applyInPandas(lambda m: _links_between(m, size, least), "a long, b long")
    more = stored(more.distinct(), "links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    # The smallest id of each group, first per text, then per group.
    per_text = ids.groupBy("node").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "low", "n")
    per_text = stored(per_text, "groups")
    groups = per_text.groupBy("root").agg(F.min("low").alias("group_id"), F.sum("n").alias("group_size"))
    return ids.join(per_text.select("node", "root").join(groups, "root").drop("root"), "node").select("doc_id", "group_id", "group_size")
