"""Score texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the words, and beginnings of words,
that set labelled texts apart.  An inverted index with the largest weight of
every block of examples finds the exact nearest ones by cosine: blocks come in
order of their upper bound, until none can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import LETTERS, slices, span_hashes, utf8, word_spans

#: Besides whole words, their first so many bytes are terms too, since endings vary.
HEADS = (4, 5)
BLOCK = 64
#: Bytes of text whose terms are looked at together; their hashes take some 25 times as much memory.
SLICE = 1 << 20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and the number of the text that each is in."""
    data, limits = utf8(texts)
    starts, ends, at = word_spans(data, limits, LETTERS)
    hashes = span_hashes(data, starts, ends, HEADS)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    full = hashes != 0
    return hashes[full], np.broadcast_to(owner, hashes.shape)[full]


class Vocabulary:
    """The selected terms; most others are told apart by one look into a small table."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms & np.uint64(0xFFFFF)] = True

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and count, for the selected terms in each text."""
        hashes, owner = _terms(texts)
        near = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        hashes, owner = hashes[near], owner[near]
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        real = self.terms[at] == hashes
        pairs, n = np.unique(owner[real] * len(self.terms) + at[real], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), n


@dataclass
class ExampleIndex:
    """Postings of unit vectors by term, with the largest weight per term and block of vectors.

    Examples with the same vector are stored once, with their number and how many of them have label 1.
    """

    vocabulary: Vocabulary
    idf: np.ndarray
    sizes: np.ndarray
    ones: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    limits: np.ndarray
    largest: np.ndarray
    prior: float
    neighbours: int

    @classmethod
    def build(cls, vocabulary: Vocabulary, idf: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
              prior: float, neighbours: int) -> ExampleIndex:
        units = [unit(idf, t, n) for t, n in vectors]
        known: dict[bytes, int] = {}
        same = np.array([known.setdefault(np.asarray(t).tobytes() + u.round(12).tobytes(), len(known)) for (t, _), u in zip(vectors, units)], int)
        first = np.unique(same, return_index=True)[1]
        sizes, ones = np.bincount(same, minlength=len(first)), np.bincount(same, labels, len(first))
        vectors, units = [vectors[i] for i in first], [units[i] for i in first]
        # Examples with the same strongest terms share blocks, which makes the bounds tight.
        order = np.array(sorted(range(len(units)), key=lambda i: tuple(vectors[i][0][np.argsort(-units[i], kind="stable")[:4]])), int)
        blocks = -(-len(units) // BLOCK)
        rows = np.repeat(np.arange(len(units)), [len(units[i]) for i in order])
        terms = np.concatenate([vectors[i][0] for i in order]) if units else np.zeros(0, np.int64)
        weights = np.concatenate([units[i] for i in order]) if units else np.zeros(0)
        by = np.argsort(terms, kind="stable")
        rows, terms, weights = rows[by], terms[by], weights[by]
        largest = np.zeros((len(idf), blocks))
        np.maximum.at(largest, (terms, rows // BLOCK), weights)
        cuts = np.searchsorted(terms, np.arange(len(idf) + 1))
        postings = [(rows[a:b], weights[a:b]) for a, b in zip(cuts, cuts[1:])]
        limits = np.array([np.searchsorted(r, np.arange(blocks + 1) * BLOCK) for r, _ in postings]).reshape(len(idf), blocks + 1)
        return cls(vocabulary, idf, sizes[order], ones[order], postings, limits, largest, prior, neighbours)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of the nearest examples by cosine and their cosines, with all that are as near as the last."""
        bounds = weights @ self.largest[terms]
        rows, scores, worst = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or bounds[block] < worst - 1e-12:
                break
            found = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                a, b = self.limits[t, block: block + 2]
                own, values = self.postings[t]
                found[own[a:b] - block * BLOCK] += w * values[a:b]
            some = np.flatnonzero(found > max(worst - 1e-12, 0))
            if not len(some):
                continue
            rows, scores = np.append(rows, some + block * BLOCK), np.append(scores, found[some])
            best = np.lexsort((rows, -scores.round(12)))
            rows, scores = rows[best], scores[best]
            last = np.searchsorted(np.cumsum(self.sizes[rows]), self.neighbours)
            if last < len(rows):
                worst = scores[last]
                near = scores >= worst - 1e-12
                rows, scores = rows[near], scores[near]
        return rows, scores

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, int]:
        """The share of label 1 among the neighbours, weighted by cosine, and how many there are.

        Examples that are equally near as the last neighbour share the places left, so all of them count.
        One neighbour's weight of the share among examples without any term is mixed in.
        """
        rows, near = self.nearest(terms, unit(self.idf, terms, counts))
        if not len(rows):
            return self.prior, 0
        sizes, tied = self.sizes[rows], near <= near.min() + 1e-12
        nearer = sizes[~tied].sum()
        places = min(self.neighbours - nearer, sizes[tied].sum())
        near = near * np.where(tied, places / sizes[tied].sum(), 1)
        return float((near @ self.ones[rows] + self.prior) / (near @ sizes + 1)), int(nearer + places)


def unit(idf: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


def _telling_terms(examples: DataFrame, min_gain: float, min_ratio: float, max_terms: int) -> np.ndarray:
    """Terms much more frequent in examples with label 1, the most telling max_terms of them.

    A term's gain is the logarithm of how much likelier its examples are if it is telling than if it isn't, so
    the fewer examples have a term, the rarer it must be in the others.
    """
    def counted(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE):
            hashes, owner = _terms(batch.column(0))
            if known is not None:
                own = np.isin(hashes, known)
                hashes, owner = hashes[own], owner[own]
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])) if len(hashes) else np.zeros(0, bool)
            terms, n = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    # Repeated texts would make every word of theirs look telling, so each text counts once.
    examples = examples.dropDuplicates(["text"])
    ones, others = examples.filter("label = 1").select("text"), examples.filter("label = 0").select("text")
    n1, n0 = ones.count(), others.count()
    seen = ones.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    known = np.sort(seen["term"].to_numpy(np.int64).view(np.uint64))
    rest = others.mapInArrow(lambda b: counted(b, known), "term long, n long").groupBy("term").agg(F.sum("n").alias("m")).toArrow().to_pandas()
    both = seen.merge(rest, "left", on="term").fillna({"m": 0})
    a, b = both["n"].to_numpy(float), both["m"].to_numpy(float)
    ratio = (a + 0.5) / (n1 + 1) / ((b + 0.5) / (n0 + 1))
    gain = a * np.log(ratio)
    best = np.argsort(-gain, kind="stable")[:max_terms]
    return both["term"].to_numpy(np.int64).view(np.uint64)[best[(ratio[best] >= min_ratio) & (gain[best] >= min_gain)]]


def fit_index(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
              max_examples: int = 20_000, max_terms: int = 10_000, min_gain: float = 8.0, min_ratio: float = 8.0,
              neighbours: int = 15) -> ExampleIndex:
    """An index of labelled documents.

    labels has doc_id and a label of 0 or 1; other labels are left out.  At most max_examples labelled
    rows are used, those with the smallest hashes of their ids.  Document frequencies cover all of docs.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select("text", "label").persist()  # bounded by max_examples
    vocabulary = Vocabulary(_telling_terms(examples, min_gain, min_ratio, max_terms))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary.terms), np.int64), 0
        for batch in slices(batches, 0, SLICE):
            total += np.bincount(vocabulary.counts(batch.column(0))[1], minlength=len(total))
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(total), -1)), pa.array(np.append(total[total > 0], n))], names=["term", "n"])

    found = dict(texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    df = np.array([found.get(i, 0) for i in range(len(vocabulary.terms))], float)
    idf = np.log((1 + found.get(-1, 0)) / (1 + df)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE):
            owner, term, n = vocabulary.counts(batch.column(0))
            cuts = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(cuts, pa.array(term)), pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int64)))],
                                             names=["label", "terms", "counts"])

    rows = examples.mapInArrow(vectors, "label int, terms array<long>, counts array<long>").toArrow().to_pandas()
    examples.unpersist()
    full = rows["terms"].map(len).to_numpy(int) > 0 if len(rows) else np.zeros(0, bool)
    plain = rows["label"].to_numpy(float)[~full]
    rows = rows[full].assign(key=lambda x: [(*t, *n) for t, n in zip(x["terms"], x["counts"])]).sort_values(["key", "label"], kind="stable")
    return ExampleIndex.build(vocabulary, idf, list(zip(rows["terms"].map(np.asarray), rows["counts"].map(np.asarray))), rows["label"].to_numpy(float),
                              float((plain.sum() + 0.5) / (len(plain) + 1)) if len(plain) else 0.5, neighbours)


def scored(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """Every row of docs as the struct `row`, with score (0 to 1, higher: label 1 is likelier) and
    n_neighbours.  Texts without any term of the index, among them null and empty ones, get the share
    of label 1 among such examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by max_examples and max_terms

    @F.pandas_udf("score double, n_neighbours int")
    def score(texts):
        import pandas as pd

        own, known = shared.value, {}
        result = np.tile([own.prior, 0.0], (len(texts), 1))
        whole = pa.array(texts, pa.large_string())
        at = 0
        for part in slices([pa.RecordBatch.from_arrays([whole], names=["text"])], 0, SLICE):
            owner, term, n = own.vocabulary.counts(part.column(0))
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                t, c = term[cuts[i]: cuts[i + 1]], n[cuts[i]: cuts[i + 1]]
                key = t.tobytes() + c.tobytes()
                if key not in known:
                    known[key] = own.score(t, c)
                result[at + i] = known[key]
            at += part.num_rows
        return pd.DataFrame({"score": result[:, 0], "n_neighbours": result[:, 1].astype(int)})

    return docs.select(F.struct("*").alias("row"), score(F.coalesce(F.col(text), F.lit(""))).alias("found")).select("row", "found.*")
