"""Find benchmark passages in documents, also reworded ones.

The benchmark's passages are TF-IDF vectors.  A randomised singular value
decomposition, summed up across tasks, gives the axes of a latent space in which
windows of the documents are compared with all passages by cosine.  For windows
that come near a passage, the longest common subsequence of words decides; a
reworded passage must also hold the passage's answer and a fair share of its
weight, for which rare words count most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.llm.common import LETTERS, hashed_words, slices

#: Words of a window and between the starts of windows; how far around it a passage is looked for.
WINDOW, STEP, AROUND = 64, 32, 64
#: Longer passages are looked for by pieces of at most so many words.
PIECE = 64
#: Axes of the latent space, and further ones that make the decomposition sure.
AXES, SPARE = 192, 16
#: Windows with at least this cosine to a piece of a passage are looked at.
NEAR = 0.45
#: The most words that a benchmark may hold, since it is sent to every task.
MOST_WORDS = 20_000_000


@dataclass
class Passages:
    """A benchmark's passages: words and answers as term numbers, the terms' weights and their places in
    the latent space, and the directions there of the passages' pieces, with the passage and size of each."""

    ids: list
    texts: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray
    idf: np.ndarray
    places: np.ndarray | None = None
    directions: np.ndarray | None = None
    owners: np.ndarray | None = None
    sizes: np.ndarray | None = None
    held: tuple[np.ndarray, np.ndarray] | None = None  # each piece times the number of terms, plus a term; and its count

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The term number of every word, -1 for words that the benchmark lacks, and the texts' limits."""
        words, at = hashed_words(texts, LETTERS)
        if not len(self.terms):
            return np.full(len(words), -1), at
        near = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[near] == words, near, -1), at

    def pieces(self) -> list[tuple[int, np.ndarray]]:
        """The passage and the words of every piece."""
        return [(i, piece) for i, t in enumerate(self.texts) if len(t) for piece in np.array_split(t, -(-len(t) // PIECE))]

    def candidates(self, terms: np.ndarray, at: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int]]:
        """Text, start of a window, passage and length of the piece, wherever a window comes nearer to a piece than
        the windows beside it and there are words enough around it for the share `least` of the piece."""
        span, many = WINDOW // STEP, 1 << 14
        for text in range(len(at) - 1 if len(self.sizes) else 0):
            whole = terms[at[text]: at[text + 1]]
            known = np.flatnonzero(whole >= 0)
            for first in range(0, len(whole), many):
                here = known[slice(*np.searchsorted(known, (first, first + many + WINDOW)))]
                if not len(here):
                    continue
                step = (here - first) // STEP
                heads = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
                sums = np.zeros((step[-1] + 1 + span, self.places.shape[1]), np.float32)
                sums[step[heads] + 1] = np.add.reduceat(self.places[whole[here]], heads, axis=0)
                sums = np.cumsum(sums, axis=0)
                windows = (sums[span:] - sums[:-span])[: many // STEP]
                near = windows @ self.directions.T / np.maximum(np.sqrt((windows ** 2).sum(axis=1)), 1e-3)[:, None]
                beside = np.pad(near, ((1, 1), (0, 0)), constant_values=-1)
                window, piece = np.nonzero((near >= NEAR) & (near >= beside[:-2]) & (near >= beside[2:]))
                for a in range(0, len(window), 4096):
                    start, own = first + window[a: a + 4096] * STEP, piece[a: a + 4096]
                    place = start[:, None] + np.arange(-AROUND, WINDOW + AROUND)
                    around = np.sort(np.where((place >= 0) & (place < len(whole)), whole[np.clip(place, 0, len(whole) - 1)], -1), axis=1)
                    row, column = np.nonzero((around >= 0) & (np.diff(around, axis=1, prepend=-2) != 0))
                    sought = own[row] * len(self.terms) + around[row, column]
                    found = np.minimum(np.searchsorted(self.held[0], sought), len(self.held[0]) - 1)
                    words = np.bincount(row, np.where(self.held[0][found] == sought, self.held[1][found], 0), len(own))
                    for i in np.flatnonzero(words >= least * self.sizes[own]).tolist():
                        yield text, int(at[text] + start[i]), int(self.owners[own[i]]), int(self.sizes[own[i]])


def latent_axes(spark: SparkSession, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> np.ndarray:
    """The main axes (terms, axes) of sparse vectors, given by their terms and weights, by randomised SVD.

    Tasks multiply their vectors with a matrix that has few columns; only the sums, of fixed size, come back.
    """
    if not vectors:
        return np.zeros((terms, 1), np.float32)
    width = min(AXES + SPARE, len(vectors), terms)
    rows = spark.createDataFrame(pd.DataFrame({"terms": [t.tolist() for t, _ in vectors], "weights": [w.tolist() for _, w in vectors]}),
                                 "terms array<long>, weights array<double>").repartition(min(len(vectors), spark.sparkContext.defaultParallelism))

    def product(by: np.ndarray) -> np.ndarray:
        """The sum over all vectors v of v (v . by)."""
        shared = spark.sparkContext.broadcast(by)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(by.shape)
            for batch in batches:
                for t, w in zip(batch.column(0), batch.column(1)):
                    t, w = t.values.to_numpy(), w.values.to_numpy()
                    total[t] += w[:, None] * (w @ shared.value[t])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["term", "sums"])

        found = rows.mapInArrow(summed, "term long, sums array<double>").toArrow()
        result = np.zeros(by.shape)
        if found.num_rows:
            np.add.at(result, found["term"].to_numpy(), np.stack(found["sums"].to_numpy()))
        return result

    axes = np.random.default_rng(1).standard_normal((terms, width))
    for _ in range(3):
        axes, _ = np.linalg.qr(product(axes))
    values, turn = np.linalg.eigh(axes.T @ product(axes))
    return axes @ turn[:, np.argsort(-values)[:AXES]]


def fit_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", answer: str | None = None,
                 answer_words: int = 4) -> Passages:
    """The benchmark's passages, with words weighed by how few of docs hold them.

    Without an answer column, the last answer_words words of a passage are its answer.  Every word has
    some weight.  Null or empty passages are left out.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text"), (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"))
    items = items.filter("trim(text) <> ''")
    if (size := items.agg(F.sum(F.length("text") / 4)).first()[0] or 0) > MOST_WORDS:
        raise ValueError(f"a benchmark of about {size:.0f} words is too large; split it")
    items = items.orderBy("id", "text").toArrow().to_pandas()
    words, at = hashed_words(pa.array(items["text"], pa.large_string()), LETTERS)
    told, to = hashed_words(pa.array(items["answer"], pa.large_string()), LETTERS)
    terms = np.unique(np.concatenate([words, told]))
    own, told = np.searchsorted(terms, words), np.searchsorted(terms, told)
    texts = [own[a:b] for a, b in zip(at, at[1:])]
    answers = [told[a:b] if b > a else t[-answer_words:] for a, b, t in zip(to, to[1:], texts)]
    found = Passages(list(items["id"]), texts, answers, terms, np.ones(len(terms)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(terms), np.int64), 0
        for batch in slices(batches, 0):
            numbers, at = found.numbers(batch.column(0))
            text = np.repeat(np.arange(batch.num_rows), np.diff(at))
            pairs = np.unique(text[numbers >= 0] * len(terms) + numbers[numbers >= 0])
            total += np.bincount(pairs % max(len(terms), 1), minlength=len(terms))
            n += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], names=["term", "n"])

    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = dict(rows.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    found.idf = np.log((1 + df.get(-1, 0)) / (1 + np.array([df.get(i, 0) for i in range(len(terms))], float))) + 1
    pieces = found.pieces()
    vectors = []
    for _, piece in pieces:
        own, n = np.unique(piece, return_counts=True)
        weights = n * found.idf[own]
        vectors.append((own, weights / np.sqrt(weights @ weights)))
    axes = latent_axes(docs.sparkSession, vectors, len(terms))
    found.places = (found.idf[:, None] * axes).astype(np.float32)
    directions = np.array([w @ axes[t] for t, w in vectors]).reshape(-1, axes.shape[1])
    found.directions = (directions / np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    if pieces:
        found.held = np.unique(np.concatenate([i * len(terms) + piece for i, (_, piece) in enumerate(pieces)]), return_counts=True)
    found.owners, found.sizes = np.array([i for i, _ in pieces], int), np.array([len(p) for _, p in pieces], int)
    return found


def common_words(passage: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit per word of the passage."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = row = (1 << len(passage)) - 1
    for w in text.tolist():
        if mine := row & places.get(w, 0):
            row = (row + mine | row - mine) & every
    return len(passage) - row.bit_count()


def leaks(passages: Passages, text: str = "text", near: float = 0.35, same: float = 0.75, reworded: float = 0.5) -> Column:
    """For each text an array of item_id and overlap, the share of the passage's words found in order.

    The words must lie within a stretch three times as long as the passage.  A passage counts from an
    overlap of same on, or from reworded on if its whole answer follows in the same order and the words
    found have at least the share near of its squared weight.  Null and empty texts have no leaks.
    """
    def overlap(item: int, near_by: np.ndarray) -> float:
        passage, answer = passages.texts[item], passages.answers[item]
        best, n = 0.0, len(passage)
        if common_words(passage, near_by) < reworded * n:
            return best
        for a in range(0, max(len(near_by) - 2 * n, 1), n):
            part = near_by[a: a + 3 * n]
            share = common_words(passage, part) / n
            if share <= best or share < reworded:
                continue
            if share < same:
                weight = passages.idf[passage] ** 2
                if common_words(answer, part) < len(answer) or weight[np.isin(passage, part)].sum() < near * weight.sum():
                    continue
            best = share
        return best

    @F.pandas_udf("array<struct<item: int, overlap: double>>")
    def find(texts: pd.Series) -> pd.Series:
        result: list[list] = [[] for _ in range(len(texts))]
        done = 0
        for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])], 0):
            terms, at = passages.numbers(batch.column(0))
            best: dict[tuple[int, int], float] = {}
            for own, start, item, size in passages.candidates(terms, at, reworded):
                if best.get((own, item), 0) == 1:
                    continue
                room = AROUND + 2 * (len(passages.texts[item]) - size)
                share = overlap(item, terms[max(at[own], start - room): min(at[own + 1], start + WINDOW + room)])
                if share > best.get((own, item), 0):
                    best[own, item] = share
            for (own, item), share in sorted(best.items()):
                result[done + own].append({"item": item, "overlap": share})
            done += batch.num_rows
        return pd.Series(result, dtype=object)

    return find(F.coalesce(F.col(text), F.lit("")))
