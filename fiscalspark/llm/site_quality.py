"""Quality of documents from their text and from the sites that they come from.

A classifier turns every text into evidence.  Sites' posteriors pool that
evidence over all their documents: a host shrinks toward the whole corpus and a
path toward its host, the more so the fewer documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import hashed_words, slices, stored, utf8

#: Groups of bytes whose shares describe a text: each ASCII mark, capitals, small letters, digits, blanks, the rest.
GROUP = np.array([33 if b < 33 else 34 if chr(b).isdigit() else 35 if 65 <= b <= 90 else 36 if 97 <= b <= 122 else 37 if b > 126
                  else sum(not chr(c).isalnum() for c in range(33, b)) for b in range(256)])
FEATURES = 42


def features(texts: pa.Array) -> np.ndarray:
    """FEATURES numbers for each text: square roots of its byte groups' shares, then its length, its
    words' mean length and its shares of distinct words and distinct neighbours."""
    data, limits = utf8(texts)
    n, size = len(texts), np.maximum(np.diff(limits), 1)
    text = np.repeat(np.arange(n), np.diff(limits))
    shares = np.bincount(text * 38 + GROUP[data], minlength=n * 38).reshape(n, 38) / size[:, None]
    words, at = hashed_words(texts)
    count = np.maximum(np.diff(at), 1)
    owner = np.repeat(np.arange(n), np.diff(at))

    def distinct(hashes: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, owner))
        new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)) if len(order) else np.zeros(0, bool)
        return np.bincount(owner[order][new], minlength=n) / count

    following = words * np.uint64(3) + np.append(words[1:], np.zeros(min(1, len(words)), np.uint64))
    return np.column_stack([np.sqrt(shares), np.log1p(count), size / count / 10, distinct(words), distinct(following)])


def fit_classifier(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, max_examples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Mean and spread of the features, weights with the constant last, and the examples' share of label 1.
    At most max_examples labelled rows are used, those with the smallest hashes of their ids."""
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(max_examples))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0))), pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(chosen, "id")
    rows = rows.select("text", "label").mapInArrow(read, "x array<double>, label int").toArrow().to_pandas()
    if not len(rows):
        return np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), 0.5
    x, y = np.stack(rows["x"]), rows["label"].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    weights = np.zeros(FEATURES + 1)
    for _ in range(15):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), x.T @ (y - p) - weights)
    return mean, spread, weights, float(np.clip(y.mean(), 0.01, 0.99))


def scored(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang",
           label: str = "quality", max_examples: int = 20_000) -> DataFrame:
    """Per row of docs: doc_id, text_score, path_score (the posterior of its path without itself) and score.

    All are probabilities of label 1.  Null hosts, and null paths of a host, are sites of their own; null
    texts are empty.  Without usable labels every score is 0.5.
    """
    mean, spread, weights, usual = fit_classifier(docs, labels, doc_id, text, label, max_examples)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            odds = np.clip((features(batch.column(0)) - mean) / spread @ weights[:-1] + weights[-1], -15, 15)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(1 / (1 + np.exp(-odds)))], names=[*batch.schema.names[1:], "p"])

    kinds = ", ".join(f"{name} {docs.schema[column].dataType.simpleString()}" for name, column in (("doc_id", doc_id), ("host", host), ("path", path)))
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(path).alias("path"))
    rows = stored(rows.mapInArrow(judged, f"{kinds}, p double").withColumn("site", F.xxhash64("host")).withColumn("part", F.xxhash64("host", F.lit(0), "path")), "evidence")
    paths = rows.groupBy("site", "part").agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    hosts = paths.groupBy("site").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))

    def prior(groups: DataFrame, n: str, good: str) -> tuple[float, float]:
        """The overall mean, and how many documents' worth of trust it has: little where sites differ much."""
        total, ok = groups.agg(F.sum(n), F.sum(good)).first()
        if not total:
            return 0.5, 1.0
        m = ok / total
        apart, sites = groups.agg(F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - m, 2)), F.count("*")).first()
        between = max(apart - sites * m * (1 - m), 0) / total
        return m, min(max(m * (1 - m) / between - 1 if between else 1e4, 1.0), 1e4)

    m, trust = prior(hosts, "host_n", "host_good")
    _, path_trust = prior(paths, "n", "good")
    sites = paths.join(hosts, "site").withColumn("host_mean", (F.col("host_good") + trust * m) / (F.col("host_n") + trust)).select("part", "n", "good", "host_mean")
    own = (F.col("good") - F.col("p") + path_trust * F.col("host_mean")) / (F.col("n") - 1 + path_trust)
    logit = lambda c: F.log(c / (1 - c))
    inside = lambda c: F.least(F.greatest(c, F.lit(0.001)), F.lit(0.999))
    # The text's evidence is its odds against the examples' usual ones; the site gives the prior odds.
    odds = logit(F.col("p")) - float(np.log(usual / (1 - usual))) + logit(F.col("path_score"))
    return rows.join(sites, "part").withColumn("path_score", inside(own)).select("doc_id", F.col("p").alias("text_score"), "path_score", (1 / (1 + F.exp(-odds))).alias("score"))
