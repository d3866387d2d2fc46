"""A hidden Markov language model: exact log-likelihoods of whole texts.

All words but the rarest are symbols with emissions of their own; the others fall
into classes by their last letters, and within a class a word is as likely as its
share of the class.  Baum-Welch counts are summed over all training text in every
pass.  The passes start from a model of some whole texts, chosen by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import CODES, WORDS, mixed, slices, span_hashes, stored, utf8, word_spans

END = np.int64(0)
FORMS = 64
#: Tokens in one stretch of the training text; stretches are worked on side by side.
STRETCH = 64
#: How many occurrences the states of a word's form are worth.
SHARED = 3


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and class of every token, with one END after each text, and where each text begins."""
    data, limits = utf8(texts)
    starts, ends, at = word_spans(data, limits, WORDS)
    words = span_hashes(data, starts, ends).view(np.int64)
    before = np.where(ends - starts > 1, CODES[data[ends - 2]] if len(ends) else 0, np.uint64(0)) if len(ends) else np.zeros(0, np.uint64)
    forms = (mixed(CODES[data[ends - 1]] * np.uint64(3) + before) % np.uint64(FORMS)).astype(np.int32) if len(ends) else np.zeros(0, np.int32)
    return np.insert(words, at[1:], END), np.insert(forms, at[1:], -1), at + np.arange(len(at))


def word_counts(texts: DataFrame) -> DataFrame:
    """word (a hash; 0 for the end of a text), form and n for the texts in the only column."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, 16 << 20):
            words, forms, _ = _tokens(batch.column(0))
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(forms[first]), pa.array(n)], names=["word", "form", "n"])

    return texts.mapInArrow(counted, "word long, form int, n long").groupBy("word").agg(F.max("form").alias("form"), F.sum("n").alias("n"))


@dataclass
class Model:
    start: np.ndarray  # by state
    moves: np.ndarray  # from state, to state
    emits: np.ndarray  # symbol, state

    @classmethod
    def guess(cls, frequency: np.ndarray, states: int) -> Model:
        draw = np.random.default_rng(7)
        emits = frequency[:, None] * draw.uniform(0.5, 1.5, (len(frequency), states))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))

    def counts(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected moves (with the starts as an extra first row), the symbols found and their emissions.

        The first symbol only tells what the others follow: an end, where a text starts.  Stretches are worked
        on side by side.  Each begins in the states' usual shares with the last symbol of the one before, so
        that every move is counted once.
        """
        states = len(self.start)
        n = -(-(len(symbols) - 1) // (STRETCH - 1))
        at = np.arange(n) * (STRETCH - 1) + np.arange(STRETCH)[:, None]
        live = at < len(symbols)
        rows = symbols[np.minimum(at, len(symbols) - 1)]
        likely, ended = self.emits[rows], rows == END
        forward, before = np.empty((STRETCH, n, states)), np.broadcast_to(np.linalg.matrix_power(self.moves, 64)[0], (n, states))
        for t in range(STRETCH):
            now = before * likely[t]
            forward[t] = now = now / now.sum(axis=1, keepdims=True)
            before = np.where(ended[t, :, None], self.start, now @ self.moves)
        moves, later = np.zeros((states + 1, states)), np.ones((n, states))
        share = np.empty_like(forward)
        for t in range(STRETCH - 1, 0, -1):
            own = forward[t] * later
            share[t] = own / own.sum(axis=1, keepdims=True)
            first, inner = live[t] & ended[t - 1], live[t] & ~ended[t - 1]
            moves[0] += share[t][first].sum(axis=0)
            ahead = likely[t] * later
            back = ahead @ self.moves.T
            scale = (forward[t - 1] * back).sum(axis=1, keepdims=True)
            moves[1:] += self.moves * (np.where(inner[:, None], forward[t - 1] / scale, 0).T @ ahead)
            later = np.where(inner[:, None], back / back.sum(axis=1, keepdims=True), 1.0)
        used, place = np.unique(rows[1:][live[1:]], return_inverse=True)
        share = share[1:][live[1:]]
        return moves, used, np.column_stack([np.bincount(place, share[:, s], len(used)) for s in range(states)])

    def total_counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected moves and emissions in whole texts one after another."""
        moves, emits = np.zeros((len(self.start) + 1, len(self.start))), np.zeros_like(self.emits)
        texts = np.append(END, texts)
        for i in range(1, len(texts), 1 << 17):
            m, used, e = self.counts(texts[i - 1: i + (1 << 17)])
            moves += m
            emits[used] += e
        return moves, emits

    def updated(self, moves: np.ndarray, emits: np.ndarray, prior: np.ndarray, forms: np.ndarray) -> Model:
        """The model that these expected counts make likeliest, kept from fitting rare symbols too closely.

        prior is added to each symbol's count.  A symbol's states are mixed with those of its form, as if it
        had been seen SHARED more times.
        """
        alike = np.zeros((forms.max() + 1, emits.shape[1]))
        np.add.at(alike, forms, emits + prior[:, None])
        alike /= alike.sum(axis=1, keepdims=True)
        total = emits.sum(axis=1)
        emits = (emits + SHARED * alike[forms]) * ((total + prior) / (total + SHARED))[:, None]
        moves = moves + 0.1
        return Model(moves[0] / moves[0].sum(), moves[1:] / moves[1:].sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The likelihood of each sequence of symbols by the scaled forward recursion, all texts side by side."""
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        size, flat = size[order], np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, np.uint32)
        first = np.cumsum(size) - size
        total, before = np.zeros(len(texts)), np.broadcast_to(self.start, (len(texts), len(self.start)))
        live = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")  # how many texts are longer than t
        for t, n in enumerate(live):
            now = before[:n] * self.emits[flat[first[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            before = (now / scale[:, None]) @ self.moves
        result = np.empty(len(texts))
        result[order] = total
        return result


def scored(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", states: int = 10, passes: int = 3,
           head: int = 1 << 20, sample: int = 300) -> DataFrame:
    """Per row of docs: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from rows for which held_out is false.  Scores are log10 probabilities of the text
    and its end: base_score by word frequencies with 0.5 added, score by the hidden Markov model.  Null
    texts are empty.  head bounds the words with emissions of their own, which are sent to every task: those that
    make up at least 1/head of the training text.  The first guess is fitted to sample whole texts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(word_counts(rows.filter("not held_out").select("text")), "words")
    by_form = {r["form"]: (r["n"], r["v"]) for r in counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    train, kinds = sum(n for n, _ in by_form.values()), sum(v for _, v in by_form.values())
    common = counts.filter((F.col("n") >= max(1, train / head)) & (F.col("word") != 0)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    # Symbols: the end, these words, then one for each class with all its other words.
    rest = np.array([by_form.get(f, (0, 0)) for f in range(FORMS)], float)
    np.subtract.at(rest, common["form"].to_numpy(int), np.column_stack([common["n"], np.ones(len(common))]))
    frequency = np.concatenate([[by_form.get(-1, (0, 0))[0]], common["n"], rest[:, 0]]) + 0.5
    frequency /= frequency.sum()
    forms = np.concatenate([[FORMS], common["form"].to_numpy(int), np.arange(FORMS)])
    symbol = np.arange(1, len(common) + 1)
    order = np.argsort(common["word"].to_numpy())
    table = spark.sparkContext.broadcast((common["word"].to_numpy()[order], symbol[order], common["n"].to_numpy(float)[order], len(common)))
    ends = float(by_form.get(-1, (0, 0))[0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, symbol, n, first = table.value
        for batch in slices(batches, 2):
            tokens, forms, at = _tokens(batch.column(2))
            near = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            known = words[near] == tokens if len(words) else np.zeros(len(tokens), bool)
            known &= tokens != END
            found = np.where(known, symbol[near], -1) if len(words) else np.full(len(tokens), -1)
            found = np.where(tokens == END, 0, np.where(found < 0, 1 + first + forms, found))
            logs = np.log10(np.where(known, n[near], 0) + 0.5) if len(words) else np.zeros(len(tokens))
            logs = np.where(tokens == END, np.log10(ends + 0.5), np.where(known, logs, 0))
            single = np.concatenate([[0], np.cumsum(np.where(found > first, logs, 0))])
            logs, known = np.concatenate([[0], np.cumsum(logs)]), known | (tokens == END) & (ends > 0)
            tail = ~known & (tokens != END)
            cuts = np.concatenate([[0], np.cumsum(tail)])[at]
            known = np.concatenate([[0], np.cumsum(known)])
            codes = found.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.diff(at)), pa.array(np.diff(known[at])), pa.array(np.diff(logs[at])), pa.array(np.diff(single[at])),
                 pa.array([codes[4 * a: 4 * b] for a, b in zip(at, at[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(tokens[tail]))],
                names=["doc_id", "held_out", "n_tokens", "n_head", "head_log", "class_log", "symbols", "tail"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.mapInArrow(read, f"doc_id {kind}, held_out boolean, n_tokens long, n_head long, head_log double, class_log double, symbols binary, tail array<long>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "symbols")

    learn = texts.filter("not held_out").select("symbols")
    model = Model.guess(frequency, states)
    some = texts.filter("not held_out").orderBy(F.xxhash64("doc_id", "row")).limit(sample).select("symbols").collect()
    first = np.concatenate([np.frombuffer(r["symbols"], "<u4") for r in some]) if some else []
    for _ in range(25 if some else 0):
        model = model.updated(*model.total_counts(first), frequency * 100, forms)
    for _ in range(passes if some else 0):
        model = model.updated(*_all_counts(learn, model), np.full(len(frequency), 0.5), forms)

    # Rare words are looked up by a join; together they are less than the common ones.
    tail = texts.select("row", F.explode("tail").alias("word")).join(counts.select("word", "n"), "word", "left")
    tail = tail.groupBy("row").agg(F.count("n").alias("n_tail"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("tail_log"))
    within = np.log10(rest[:, 0] + 0.5 * (rest[:, 1] + 1))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = len(frequency) - FORMS
        for batch in batches:
            codes = [np.frombuffer(x.as_py(), "<u4") for x in batch.column("symbols")]
            extra = [within[c[c >= offset] - offset].sum() for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.log10(codes) - np.array(extra))], names=[*batch.schema.names[:-1], "log"])

    found = texts.select("row", "doc_id", "held_out", "n_tokens", "n_head", "head_log", "class_log", "symbols").mapInArrow(
        likelihoods, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_head long, head_log double, class_log double, log double")
    more = F.coalesce("tail_log", F.lit(0.0))
    return found.join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"), F.lit(train).cast("long").alias("train_tokens"),
        (F.col("head_log") + more - F.col("n_tokens") * float(np.log10(train + 0.5 * (kinds + 1)))).alias("base_score"),
        (F.col("log") + F.col("class_log") + more).alias("score"))


def _all_counts(learn: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The expected counts over all texts: summed in each task, then by symbol."""
    states = len(model.start)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, emits = np.zeros((states + 1, states)), np.zeros_like(model.emits)
        for batch in batches:
            m, e = model.total_counts(np.frombuffer(b"".join(x.as_py() for x in batch.column(0)), "<u4"))
            moves += m
            emits += e
        both = np.concatenate([moves, emits])
        used = np.flatnonzero(both.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(both[used, s]) for s in range(states))], names=["line", *(f"s{s}" for s in range(states))])

    columns = [f"s{s}" for s in range(states)]
    found = learn.mapInArrow(expected, "line long, " + ", ".join(f"{c} double" for c in columns)).groupBy("line").agg(*(F.sum(c).alias(c) for c in columns)).toArrow().to_pandas()
    both = np.zeros((states + 1 + len(model.emits), states))
    both[found["line"].to_numpy(int)] = found[columns].to_numpy()
    return both[: states + 1], both[states + 1:]
