"""Find documents with equal texts and keep one row of each.

Every task inserts its whole texts into a Patricia trie whose terminal nodes hold
the owner of a text and the number of its copies, so a text leaves a task once,
however often it occurs there.  These texts are dealt out by length and SHA-256
and merged in further tries.  Keys begin with the hash, so the texts below one
branch of the root arrive together: a trie that grows too large hands on whole
subtrees and frees them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import slices, stored

#: Bytes that a trie may hold before it hands on subtrees, and what a node costs besides its label.
HELD, NODE = 64 << 20, 300
#: A text with more than this share of the rows is common; there are fewer than 1,000 of them.
COMMON = 1000


def shared_length(label: bytes, key: bytes, at: int) -> int:
    """How many bytes label and key[at:] have in common at their start."""
    if key.startswith(label, at):
        return len(label)
    same, apart = 0, min(len(label), len(key) - at) + 1
    while apart - same > 1:
        middle = (same + apart) // 2
        if key.startswith(label[same:middle], at + same):
            same = middle
        else:
            apart = middle
    return same


class Trie:
    """A compressed radix trie from byte strings to their largest owner and number of copies.

    A node is a list of its label, its children by their first byte, the owner and the copies;
    copies are 0 where no key ends.
    """

    def __init__(self) -> None:
        self.children: dict[int, list] = {}
        self.held = 0

    def insert(self, key: bytes, owner: tuple, copies: int) -> None:
        """Add a key, which isn't empty."""
        children, at = self.children, 0
        while True:
            node = children.get(key[at])
            if node is None:
                children[key[at]] = [key[at:], {}, owner, copies]
                self.held += len(key) - at + NODE
                return
            label = node[0]
            same = shared_length(label, key, at)
            if same < len(label):
                upper = [label[:same], {label[same]: node}, None, 0]
                node[0] = label[same:]
                children[key[at]] = node = upper
                self.held += NODE
            at += same
            if at == len(key):
                node[2] = max(node[2], owner) if node[3] else owner
                node[3] += copies
                return
            children = node[1]

    def spill(self, keep: int) -> Iterator[tuple[bytes, tuple, int]]:
        """Take whole subtrees out until at most keep bytes are held; yields their keys, owners and copies."""
        while self.children and self.held > keep:
            todo = [(b"", self.children.popitem()[1])]
            while todo:
                start, (label, children, owner, copies) = todo.pop()
                self.held -= len(label) + NODE
                key = start + label if start else label
                if copies:
                    yield key, owner, copies
                todo += [(key, child) for child in children.values()]


def _texts(found: Iterator[tuple[bytes, tuple, int]], names: list[str], kinds: list[pa.DataType], whole: bool) -> Iterator[pa.RecordBatch]:
    """Rows of id, row, digest, copies and, if whole, the text."""
    while rows := list(islice(found, 64)):
        columns = [[o[1] for _, o, _ in rows], [o[2] for _, o, _ in rows], [k[:32] for k, _, _ in rows], [n for _, _, n in rows]]
        if whole:
            columns.append([k[32:] for k, _, _ in rows])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)


def _inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, without a text, and one row per different text of the task."""
    names, trie, row, kinds = ["id", "row", "digest", "copies", "text"], Trie(), TaskContext.get().partitionId() << 33, None
    for batch in slices(batches, 1):
        kinds = [batch.column(0).type, pa.int64(), pa.binary(), pa.int64(), pa.binary()]
        digests, first = [], row
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = text.lower()  # of bytes, so that only A-Z change
            digests.append(sha256(text).digest())
            trie.insert(digests[-1] + text, (own is not None, own, row), 1)
            row += 1
        columns = [batch.column(0), pa.array(range(first, row), pa.int64()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(digests), k) for k in kinds[3:]], names=names)
        if trie.held > HELD:
            yield from _texts(trie.spill(HELD // 2), names, kinds, True)
    if kinds:
        yield from _texts(trie.spill(0), names, kinds, True)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text of rows sorted by digest."""
    names, trie, last, kinds = ["keep_id", "keep_row", "digest", "group_size"], Trie(), None, None

    def apart(found: Iterator[tuple[bytes, tuple, int]]) -> Iterator[tuple[bytes, tuple, int]]:
        before = None
        for key, owner, copies in found:
            if key[:32] == before:
                raise ValueError(f"two different texts have the SHA-256 {before.hex()}")
            before = key[:32]
            yield key, owner, copies

    for batch in batches:
        kinds = [batch.column(0).type, pa.int64(), pa.binary(), pa.int64()]
        for own, row, digest, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
            if trie.held > HELD and digest != last:
                yield from _texts(apart(trie.spill(0)), names, kinds, False)
            trie.insert(digest + text, (own is not None, own, row), copies)
            last = digest
    if kinds:
        yield from _texts(apart(trie.spill(0)), names, kinds, False)


def equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept and digest.

    Texts are equal when their bytes are, with A-Z taken as a-z; a null text counts as empty.  keep_id is the
    largest doc_id of the rows with that text, null if all are null; group_size is their number.  Exactly one
    row of each group is kept, one with that id, also where rows repeat an id.  digest is the text's SHA-256.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(_inserted, f"id {kind}, row long, digest binary, copies long, text binary"), "texts")
    dealt = found.filter("copies is not null").withColumn("size", F.length("text")).repartition("size", "digest").sortWithinPartitions("digest")
    owners = stored(dealt.drop("size").mapInArrow(_merged, f"keep_id {kind}, keep_row long, digest binary, group_size long"), "owners")

    # Rows of common texts meet their owner where they are; the others are joined by hash.
    rows = found.filter("copies is null").select(F.col("id").alias("doc_id"), "row", "digest")
    total = owners.agg(F.sum("group_size")).first()[0] or 0
    common = owners.filter(F.col("group_size") * COMMON > total)
    near = rows.join(F.broadcast(common), "digest")
    far = rows.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(owners, "digest")
    return near.unionByName(far).select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
