"""Find credentials in texts and tell copied examples from live ones.

A value that many owners publish is an example from a manual; one that a single
owner has is probably in use.  Candidates' hashes are counted over the whole
corpus by distinct owner and distinct repository.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Long tokens of letters and digits, as services issue them.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_=-]{20,}")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every candidate, in order of start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    base = sorted(found)
    for m in OPAQUE.finditer(text):
        value = m[0]
        if (sum(c.isdigit() for c in value) >= 3 and any(c.islower() for c in value) and any(c.isupper() for c in value)
                and not any(a < m.end() and m.start() < b for a, _, b, _ in base)):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
    for batch in batches:
        found = []
        for text in batch.column(0):
            own = candidates(text.as_py() or "")
            found.append([{"start": a, "kind": k, "end": b, "value": int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)}
                          for a, k, b, v in own])
        yield pa.RecordBatch.from_arrays([pa.array(found, kind), *batch.columns[1:]], names=["found", *batch.schema.names[1:]])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str | None = None, max_owners: int = 1) -> DataFrame:
    """Per row of docs its doc_id and secrets, an array in order of start.

    Each secret has start, kind (a position in KINDS), end (exclusive, in characters), value (a hash),
    owners and repositories (how many distinct ones hold the value anywhere in docs) and live, which
    is true where at most max_owners do.  Without a repository column every document counts as one.
    Null texts have no secrets; a null owner or repository counts as one more of its kind.
    """
    columns = [F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(owner)).alias("owner"),
               F.xxhash64(F.col(repository or doc_id)).alias("repository")]
    kind = docs.schema[doc_id].dataType.simpleString()
    scanned = docs.select(columns).mapInArrow(
        _scan, f"found array<struct<start: bigint, kind: int, end: bigint, value: bigint>>, doc_id {kind}, owner long, repository long")
    rows = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    hits = rows.filter(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("hit"))
    hits = hits.withColumn("value", F.col("hit.value"))
    spread = hits.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    judged = hits.join(spread, "value").select("row", F.struct("hit.*", "owners", "repositories", (F.col("owners") <= max_owners).alias("live")).alias("secret"))
    secrets = judged.groupBy("row").agg(F.sort_array(F.collect_list("secret")).alias("secrets"))
    return rows.select("row", "doc_id").join(secrets, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """kind:start:end of each secret, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
