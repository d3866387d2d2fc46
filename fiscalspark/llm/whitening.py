"""Whiten embeddings: project them on their principal components, scaled to unit variance.

Entries become integers.  Each task shifts the integers of a dimension to start at
0 and packs every bit of theirs, across rows, into 64-bit words.  The number of ones
that two such planes share, weighted by the values of their bits, sums up to the exact
product of two dimensions.  The products are centred as integers, so the covariance
that is decomposed has no rounding error of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import stored

#: Entries are taken in steps of 1 / SCALE and moved by OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Integers beyond this size can't be counted.
LARGEST = 2.0**60
_EXACT = pa.decimal128(38, 0)


def integer_rows(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors: the length, the positions of the usable vectors and their entries as integers."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    starts = np.cumsum(lengths) - lengths
    usable = lengths > 0
    usable[np.repeat(np.arange(len(lengths)), lengths)[~(np.abs(entries) < LARGEST)]] = False
    for length in np.unique(lengths[usable]):
        rows = np.flatnonzero(usable & (lengths == length))
        yield int(length), rows, entries[starts[rows][:, None] + np.arange(length)].astype(np.int64) + OFFSET


def products(x: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns of x, and of a last column of ones, as Python integers."""
    n, low = len(x), x.min(axis=0)
    shifted = np.column_stack([x - low, np.ones(n, np.int64)])
    planes, column, value = [], [], []
    for bit in range(int(shifted.max()).bit_length()):
        ones = (shifted >> bit & 1).astype(np.uint8)
        used = np.flatnonzero(ones.any(axis=0))
        words = np.packbits(ones[:, used].T, axis=1)
        planes.append(np.pad(words, ((0, 0), (0, -words.shape[1] % 8))).view(np.uint64))
        column.append(used)
        value += [1 << bit] * len(used)
    planes, column, value = np.concatenate(planes), np.concatenate(column), np.array(value, object)
    if max(value) ** 2 * n * len(value) < 2**62:
        value = value.astype(np.int64)
    found = np.zeros((shifted.shape[1],) * 2, value.dtype)
    for plane, own, weight in zip(planes, column, value):
        np.add.at(found[own], column, np.bitwise_count(planes & plane).sum(axis=1).astype(value.dtype) * weight * value)
    found, low = found.astype(object), np.append(low, 0).astype(object)
    sums = found[-1]
    found = found + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return found


def _scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, _, x in integer_rows(batch.column(0)):
            total[length] = total.get(length, 0) + products(x)
    for length, found in total.items():
        a, b = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), length, np.int32)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
             pa.array([Decimal(int(v)) for v in found[a, b]], _EXACT)], names=["length", "a", "b", "product"])


def principal_axes(sums: list[int], crossed: list[list[int]], n: int, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit eigenvectors as columns, their eigenvalues from the largest down, and the trace of the covariance.

    Axes along which the vectors don't vary are left out.
    """
    covariance = np.array([[(n * c - a * b) / n**2 for c, b in zip(row, sums)] for row, a in zip(crossed, sums)])
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > 1e-12 * max(1e-300, float(np.trace(covariance)))]
    return axes[:, order], values[order], float(np.trace(covariance))


def whitened(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained and identity_error.

    Vectors that are null or empty, that hold a null, infinite or huge entry, or whose length isn't the commonest one
    (the smaller of two equally common), are dropped; n is the number of the others.  deviation is the exact sum over
    dimensions of (n x - S)^2 for integers x with sums S.  whitened is the centred vector on the component, over the
    component's standard deviation.  explained is the component's share of the variance, and identity_error how far the
    covariance of the whitened columns is from the identity.  Without any variance there are no rows.
    """
    kind = vectors.schema[vec_id].dataType.simpleString()
    found = vectors.select(vector).mapInArrow(_scattered, "length int, a int, b int, product decimal(38,0)")
    found = stored(found.groupBy("length", "a", "b").agg(F.sum("product").alias("product")), "products")
    best = found.filter("a = length and b = length").orderBy(F.desc("product"), "length").first()
    length, n = (best["length"], int(best["product"])) if best else (0, 0)
    table = np.zeros((length + 1, length + 1), object)
    for row in found.filter(F.col("length") == length).collect():  # one number for each two dimensions
        table[row["a"], row["b"]] = table[row["b"], row["a"]] = int(row["product"])
    sums = table[:length, length].tolist()
    axes, values, trace = principal_axes(sums, table[:length, :length].tolist(), n, components) if n else (np.zeros((0, 0)), np.zeros(0), 0.0)
    scaled = axes / np.sqrt(values)
    # S = n * centre + rest, so that the products below stay small.
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, rows, x in integer_rows(batch.column(1)):
                if own != length:
                    continue
                z = x - centre
                exact = z.astype(object) if np.abs(z).max() * float(max(n, np.abs(z).max())) * length > 2**62 else z
                spread = (exact * exact).sum(axis=1).astype(object) * n**2 - 2 * n * (exact * rest).sum(axis=1).astype(object) + sum(int(r) ** 2 for r in rest)
                on_axes = (z - rest / n) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([Decimal(int(s)) for s in spread], _EXACT), pa.array(on_axes.tolist(), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"])

    rows = stored(vectors.select(vec_id, vector).mapInArrow(projected, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    spread = rows.agg(F.count("*"), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(spread, pairs)), default=0.0)
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
