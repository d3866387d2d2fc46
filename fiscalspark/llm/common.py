"""Helpers shared by the corpus operators: tables kept in the shared folder
and hashing of the words or lines of whole Arrow batches."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import new_work_dir

#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
#: Bytes hashed at a time, so that the work arrays stay in the processor's cache.
CHUNK = 1 << 17


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of df, written once below the shared checkpoint folder and read
    back.  Later steps neither repeat the work nor depend on lost executors."""
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sieve(hashes: DataFrame, bits: int = 28) -> Callable[[Column], Column]:
    """A test for 64-bit hashes that all values of hashes' only column pass, and few others.

    It is a table of 2**bits bits, whatever the number of hashes, that every task reads.  The more of them
    are set the more others pass, so use it ahead of an exact join to spare most rows the shuffle.
    """
    part = min(bits, 19)
    places = hashes.select(F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits).alias("at")).distinct()

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(1 << part, bool)
        found[rows["at"].to_numpy() & ((1 << part) - 1)] = True
        return pd.DataFrame({"part": [rows["at"].iloc[0] >> part], "bits": [zlib.compress(np.packbits(found).tobytes(), 1)]})

    parts = places.groupBy(F.shiftright("at", part)).applyInPandas(marked, "part long, bits binary").collect()
    table = hashes.sparkSession.sparkContext.broadcast({r["part"]: bytes(r["bits"]) for r in parts})
    opened: list[np.ndarray] = []

    @F.pandas_udf("boolean")
    def passes(hashed: pd.Series) -> pd.Series:
        if not opened:
            whole = np.zeros((1 << (bits - part), (1 << part) // 8), np.uint8)
            for i, packed in table.value.items():
                whole[i] = np.frombuffer(zlib.decompress(packed), np.uint8)
            opened.append(whole.ravel())
        at = hashed.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - bits)
        return pd.Series((opened[0][at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool))

    return passes


def held_out(doc_id: str, remainder: int) -> Column:
    """Whether a document belongs to the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == remainder, F.lit(False))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array and the n + 1 limits between them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, limits, data = texts.buffers()
    size = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(limits, size)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64) if limits and limits.size else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256)
_FOLD[65:91] += 32
#: A 64-bit number for each byte; A to Z count as a to z.
CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))[_FOLD]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK, 1 << (n - 1).bit_length()) if n else CHUNK
    if size not in _powers:
        up, down = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        found = np.cumprod(up), np.cumprod(down)
        if size > CHUNK:
            return found
        _powers[size] = found
    return _powers[size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, heads: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each byte span, with A-Z taken as a-z.  The spans ascend and don't overlap.

    With heads, one more row for each of these lengths, with the hashes of the spans' first bytes;
    it is 0 where a span is no longer than that.
    """
    out = np.zeros((1 + len(heads), len(starts)), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + CHUNK, "right")))
        piece = data[first: ends[j - 1]]
        up, down = _power(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(CODES[piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        base, back = sums[a], down[a]
        out[0, i:j] = mixed((sums[b] - base) * back)
        for k, head in enumerate(heads, 1):
            own = np.flatnonzero(b - a > head)
            out[k, i + own] = mixed((sums[a[own] + head] - base[own]) * back[own] + np.uint64(k))
        i = j
    return out if heads else out[0]


_PRIME = np.uint64((1 << 31) - 1)
_SMALL_BASE = 1_103_515_245
_SMALL_CODES = (_FOLD + 1).astype(np.uint64)


def _prime_powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n and beyond, modulo _PRIME."""
    found = np.ones(1, np.uint64)
    while len(found) <= n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(_PRIME))) % _PRIME])
    return found


_prime_tables = [_prime_powers(b, CHUNK) for b in (_SMALL_BASE, pow(_SMALL_BASE, -1, int(_PRIME)))]


def second_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 31-bit hash of each byte span, for spans as in span_hashes.

    It is taken modulo a prime.  Some regular texts, which differ, have the same hash modulo any power of two,
    so the two together tell apart what span_hashes alone does not.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + CHUNK, "right")))
        piece = data[first: ends[j - 1]]
        up, down = _prime_tables
        if len(piece) > CHUNK:
            up, down = (_prime_powers(int(table[1]), len(piece)) for table in _prime_tables)
        terms = _SMALL_CODES[piece] * up[: len(piece)]
        if len(piece) > CHUNK:  # the sum of fewer terms fits into 64 bits as it is
            terms %= _PRIME
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) % _PRIME * down[a] % _PRIME
        i = j
    return out


def word_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Which bytes belong to words: all but blanks, or all letters, digits and characters beyond ASCII.
WORDS = word_table(BLANKS.encode())
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, limits: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 positions in these lists where each text's words begin."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(limits), np.int64)
    inside = table[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = limits[(limits > 0) & (limits < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, limits)


def hashed_words(texts: pa.Array, table: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, and where each text's words begin."""
    data, limits = utf8(texts)
    starts, ends, at = word_spans(data, limits, table)
    return span_hashes(data, starts, ends), at


def slices(batches: Iterator[pa.RecordBatch], text: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts in one hold about size bytes, or are a single text."""
    for batch in batches:
        _, limits = utf8(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(limits, limits[i] + size, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
