"""Write web pages to WARC archives and read archives back in parallel.

Archives are read as text that is split at every mark of a version line, so large
files are shared out, and a mark inside a payload splits it too.  Each task
therefore notes where every candidate record says that its successor starts.
Pointer jumping along these links, from the start of each file, tells the real
records; what lies between them is put back into their payloads.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalspark.llm.common import stored

VERSION = "WARC/1.1\r\n"
#: Where archives are split when read; the number that follows and its line end stay with the record.
SPLIT = "WARC/1."
BREAK = "\r\n\r\n"
_LENGTH = re.compile(rb"(?i)(?:^|\r\n)content-length:[ \t]*(\d+)")


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 100) -> None:
    """Write one record per row of pages into new archives below path.

    Of the rows with equal payloads of at least min_bytes bytes, that with the smallest page_id becomes
    a response and the others revisits that refer to it.  Null payloads are empty; rows without a
    page_id are always responses; rows that repeat the smallest page_id are all responses.
    """
    one_line = lambda c: F.regexp_replace(c.cast("string"), "[\\r\\n]+", " ")
    rows = pages.select(F.col(page_id).alias("id"), one_line(F.col(url)).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    copies = rows.filter((F.octet_length("payload") >= min_bytes) & F.col("id").isNotNull()).select("id", "digest")
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("digest", "first")
    # Only the revisits are joined to the payloads.
    revisits = stored(copies.join(firsts, "digest").filter("id <> first").select("id", "digest", "first").distinct(), "revisits")
    rows = rows.join(revisits, ["id", "digest"], "left")
    again, size = F.col("first").isNotNull(), F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BREAK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(one_line(c), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        "\r\n", F.concat(F.lit(VERSION + "WARC-Type: "), F.when(again, "revisit").otherwise("response")), F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(head, F.lit(BREAK), block)).write.option("lineSep", BREAK).text(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, start of the split, place within the split and bytes of every stretch between version lines."""
    own, at = None, 0
    for batch in batches:
        for path, start, data in zip(*(c.to_pylist() for c in batch.columns)):
            if own != (path, start):
                own, at = (path, start), 0
            yield path, start, at, data
            at += len(data) + len(SPLIT)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: its size, and for each candidate its place, its successor's place and the place
    at which the chain from it leaves the split; -1 where there is none."""
    def row(split: tuple[str, int], at: list[int], after: list[int], size: int) -> pa.RecordBatch:
        leaves: dict[int, int] = {}
        for a, b in zip(reversed(at), reversed(after)):
            leaves[a] = b if b >= size or b < 0 else leaves.get(b, -1)
        values = [[split[0]], [split[1]], [size], [at], [after], [[leaves[a] for a in at]]]
        long = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.string(), pa.int64(), pa.int64(), long, long, long))],
                                          names=["file", "start", "size", "at", "after", "leaves"])

    split, places, after, size = None, [], [], 0
    for file, start, at, data in _parts(batches):
        if split != (file, start):
            if split:
                yield row(split, places, after, size)
            split, places, after = (file, start), [], []
        head = data.find(BREAK.encode())
        length = _LENGTH.search(data, 0, head) if head >= 0 else None
        places.append(at)
        after.append(at + head + len(BREAK) + int(length[1]) + len(BREAK) + len(SPLIT) if length else -1)
        size = at + len(data) + len(SPLIT)
    if split:
        yield row(split, places, after, size)


def _foreign(at: list[int], after: list[int], entry: int | None) -> list[tuple[int, int | None, int | None]]:
    """The places in a split that aren't whole records, each with its record's place and end; None for one before.

    A record without a length ends where it begins, so nothing belongs to it.
    """
    start = len(at) if entry is None else bisect_left(at, entry)
    found = [(a, None, None) for a in at[:start]]
    i = start
    while i < len(at):
        owner, until = at[i], after[i] if after[i] >= 0 else at[i]
        end = bisect_left(at, after[i]) if after[i] >= 0 else len(at)
        # Whole, if the next stretch is the successor.  The last one of a split may go on in the next.
        if end != i + 1 or i + 1 == len(at):
            found += [(a, owner, until) for a in at[i:end]]
        i = max(end, i + 1)
    return found


def _texts(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between version lines, with their file and the start of their split."""
    return spark.read.option("lineSep", SPLIT).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))


def _stretches(text: DataFrame) -> DataFrame:
    """The stretches that aren't whole records by themselves: file, start of the split, place in the split (at) and in
    the file (place), and the place of the record that they belong to (owner), null if no record reaches them."""
    long = "array<long>"
    splits = text.mapInArrow(_links, f"file string, start long, size long, at {long}, after {long}, leaves {long}")
    splits = stored(splits, "splits")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))

    # Links between splits.  Only places at which some chain enters a split matter.
    links = splits.select("file", "base", F.explode(F.arrays_zip("at", "leaves")).alias("x")).filter("x.leaves >= 0").select(
        "file", (F.col("base") + F.col("x.at")).alias("a"), (F.col("base") + F.col("x.leaves")).alias("b"))
    first = splits.select("file").distinct().select("file", F.lit(len(SPLIT)).cast("long").alias("a"))
    entries = links.select("file", F.col("b").alias("a")).union(first).distinct()
    jumps = stored(links.join(entries, ["file", "a"]), "jumps")
    reached = first
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range((most - 1).bit_length() if most else 0):
        reached = stored(reached.union(reached.join(jumps, ["file", "a"]).select("file", "b")).distinct(), "reached")
        jumps = stored(jumps.join(jumps.select("file", F.col("a").alias("b"), F.col("b").alias("c")), ["file", "b"]).select("file", "a", F.col("c").alias("b")), "jumps")

    # Stretches that aren't whole records by themselves, with the place of the record they belong to.
    inside = (F.col("r.a") >= F.col("s.base")) & (F.col("r.a") < F.col("s.base") + F.col("s.size"))
    entered = splits.alias("s").join(reached.alias("r"), (F.col("s.file") == F.col("r.file")) & inside, "left").groupBy("s.file", "s.start").agg(
        F.min("r.a").alias("entry"), F.first("s.base").alias("base"), F.first("s.at").alias("at"), F.first("s.after").alias("after"))

    @F.udf("array<struct<at: bigint, owner: bigint, until: bigint>>")
    def foreign(at, after, entry):
        return _foreign(at, after, entry)

    odd = entered.select("file", "start", "base", F.explode(foreign("at", "after", F.col("entry") - F.col("base"))).alias("x"))
    earlier = Window.partitionBy("file").orderBy("start", "x.at").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("x.owner").isNotNull(), F.struct((F.col("base") + F.col("x.owner")).alias("place"), (F.col("base") + F.col("x.until")).alias("until")))
    odd = odd.select("file", "start", F.col("x.at").alias("at"), (F.col("base") + F.col("x.at")).alias("place"), F.last(own, ignorenulls=True).over(earlier).alias("own"))
    return odd.select("file", "start", "at", "place", F.when(F.col("place") < F.col("own.until"), F.col("own.place")).alias("owner"))


def unreachable(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive below path that read_warc can't read to its end: file, first_byte, from which on something
    is left out, and version_lines, how many of these lie in what is left out.  Sound archives have no row."""
    lost = _stretches(_texts(spark, path)).filter("owner is null and place > 0")  # place 0 comes before the first version line
    return lost.groupBy("file").agg((F.min("place") - len(SPLIT)).alias("first_byte"), F.count("*").alias("version_lines"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives (WARC/1.0 or 1.1) below path: record_id, record_type, refers_to, url,
    payload_digest, payload_bytes (of the full payload, as its HTTP header says) and payload (binary).

    Records are followed from the start of each file.  A record without a length, and what follows it in its
    file, can't be told apart and is left out; unreachable() lists such files.  Payloads may hold any bytes,
    version lines among them.
    """
    text = _texts(spark, path)
    odd = stored(_stretches(text), "stretches")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for part in _parts(batches):
            rows.append(part)
            size += len(part[3])
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["file", "start", "at", "value"])
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["file", "start", "at", "value"])

    every = text.mapInArrow(placed, "file string, start long, at long, value binary")
    whole = every.join(odd, ["file", "start", "at"], "left_anti").select("value")
    parts = every.join(odd, ["file", "start", "at"]).filter("owner is not null").groupBy("file", "owner").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("parts")).filter(F.col("parts")[0]["place"] == F.col("owner"))
    joined = F.aggregate(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.col("parts")[0]["value"],
                         lambda all_, p: F.concat(all_, F.lit(SPLIT.encode()), p["value"]))
    return _records(whole.union(parts.select(joined.alias("value"))))


def _records(stretches: DataFrame) -> DataFrame:
    rows = stretches.select("value", F.substring_index(F.col("value").cast("string"), BREAK, 1).alias("head"))
    field = lambda name, c="head": F.nullif(F.regexp_extract(c, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    after = lambda c: F.octet_length(c) + len(BREAK) + 1
    rest = lambda c, start, size: F.substr(c, start.cast("int"), size.cast("int"))
    rows = rows.select("head", rest(F.col("value"), after("head"), field("Content-Length")).alias("block"))
    rows = rows.select("head", "block", F.substring_index(F.col("block").cast("string"), BREAK, 1).alias("http"))
    name = lambda c: F.nullif(F.regexp_extract(c, "<(?:urn:page:)?(.*)>", 1), F.lit(""))
    return rows.select(name(field("WARC-Record-ID")).alias("record_id"), field("WARC-Type").alias("record_type"), name(field("WARC-Refers-To")).alias("refers_to"),
                       field("WARC-Target-URI").alias("url"), F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
                       field("Content-Length", "http").cast("long").alias("payload_bytes"), rest(F.col("block"), after("http"), F.octet_length("block")).alias("payload"))
