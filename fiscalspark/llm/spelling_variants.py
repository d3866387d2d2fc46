"""Group the spelling variants of a corpus' words.

Words are near when one inserted, deleted or replaced letter turns one into the
other.  One edit leaves the first or the last half of a word as it was, so words
meet in groups with an equal half.  Within these, an index holds one bitset over
the group's words for every position and letter.  For each word, recurrences over
its letters keep the set of words without an error so far and the sets with one
error, 64 words at a time; no pair of words is ever written out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import slices, stored

LETTERS = regex.compile("[A-Za-zÀ-ÿ]+")
#: Words of one group that are indexed at once; larger groups are cut into blocks, each compared with all others.
BLOCK = 8192
#: Words indexed together, and 64-word rows compared together.
CHUNK, ROWS = 1 << 16, 1 << 19


def lower(text: str) -> str:
    """A-Z as a-z; other letters stay."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0, 16 << 20):
        counts: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(LETTERS.findall(lower(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The words of all texts (word) with their number of occurrences (n).

    Words are runs of Latin letters with A-Z lower-cased.  Null texts have none.
    """
    words = docs.select(text).filter(F.col(text).isNotNull()).mapInArrow(_counted, "word string, n long")
    return words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _codes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings, and the n + 1 limits between them."""
    letters = np.frombuffer("".join(strings.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return letters, np.concatenate([[0], np.cumsum(pc.utf8_length(strings).to_numpy())])


def near_sets(group: np.ndarray, rest: pa.Array, longer: np.ndarray, last_half: np.ndarray, indexed: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the words that ask: their positions, how many near words their group holds, and the position of the first of these.

    Each word is given by its group (ascending numbers), the part of it that the group doesn't share and whether it
    is the longer kind of the group's two lengths.  Two words of the longer kind are left to another group, and of
    groups that share the last half, so are words that also share the first.
    """
    letters, at = _codes(rest)
    size = np.diff(at)
    # Each group's indexed words fill the bits of 64-bit words of their own.
    listed = np.flatnonzero(indexed)
    place = np.arange(len(listed)) - np.searchsorted(group[listed], group[listed])
    members = np.bincount(group[listed], minlength=group[-1] + 1)
    words = -(-members // 64)
    base = np.cumsum(words) - words
    slot, bit = base[group[listed]] + place // 64, np.uint64(1) << (place % 64).astype(np.uint64)
    owner = np.zeros((words.sum(), 64), np.int64)
    owner[slot, place % 64] = listed
    short, long = np.zeros(words.sum(), np.uint64), np.zeros(words.sum(), np.uint64)
    np.bitwise_or.at(short, slot[~longer[listed]], bit[~longer[listed]])
    np.bitwise_or.at(long, slot[longer[listed]], bit[longer[listed]])
    home, itself = np.full(len(group), -1, np.int64), np.zeros(len(group), np.uint64)
    home[listed], itself[listed] = slot, bit

    # The index: for a 64-bit word, position and letter, the words that have that letter there.
    alphabet, code = np.unique(letters, return_inverse=True)
    width = int(size.max(initial=0)) + 2
    count = np.repeat(np.arange(len(listed)), size[listed])
    position = np.arange(len(count)) - np.repeat(np.cumsum(size[listed]) - size[listed], size[listed])
    entry = (slot[count] * width + position + 1) * len(alphabet) + code[at[listed][count] + position]
    order = np.argsort(entry, kind="stable")
    entry = entry[order]
    heads = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])) if len(entry) else np.zeros(0, np.int64)
    bits = np.bitwise_or.reduceat(bit[count][order], heads) if len(heads) else np.zeros(0, np.uint64)
    entry, bits = np.append(entry[heads], np.iinfo(np.int64).max), np.append(bits, np.uint64(0))

    def having(block: np.ndarray, position: np.ndarray, letter: np.ndarray) -> np.ndarray:
        wanted = (block * width + position + 1) * len(alphabet) + letter
        found = np.searchsorted(entry, wanted)
        return np.where(entry[found] == wanted, bits[found], np.uint64(0))

    asking = np.flatnonzero(asks & (members[group] > 0))
    near, first = np.zeros(len(group), np.int64), np.full(len(group), len(group), np.int64)
    bounds = np.concatenate([[0], np.cumsum(words[group[asking]])])
    start = 0
    while start < len(asking):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + ROWS, "right")) - 1)
        some = asking[start:stop]
        query = np.repeat(some, words[group[some]])
        block = base[group[query]] + np.arange(len(query)) - np.repeat(bounds[start:stop] - bounds[start], words[group[some]])
        # No error yet; one letter replaced; one letter more or less; that same letter being the first.
        same = np.where(longer[query], short[block], short[block] | long[block]) & ~np.where(home[query] == block, itself[query], np.uint64(0))
        other, shifted, edge = np.zeros_like(same), np.zeros_like(same), same.copy()
        i = 0
        while len(query):
            done = size[query] == i
            if done.any():
                q, b = query[done], block[done]
                more = longer[q]
                hit = np.where(more, shifted[done] & short[b], (other[done] & short[b]) | ((shifted[done] | same[done]) & long[b]))
                hit &= ~np.where(last_half[q], edge[done] & np.where(more, short[b], long[b]), np.uint64(0))
                some_hit = np.flatnonzero(hit)
                q, b, hit = q[some_hit], b[some_hit], hit[some_hit]
                np.add.at(near, q, np.bitwise_count(hit).astype(np.int64))
                lowest = np.bitwise_count((hit & (~hit + np.uint64(1))) - np.uint64(1)).astype(np.int64)
                np.minimum.at(first, q, owner[b, lowest])
            live = ~done & ((same | other | shifted) != 0)
            query, block, same, other, shifted, edge = (x[live] for x in (query, block, same, other, shifted, edge))
            if not len(query):
                break
            letter, more = code[at[query] + i], longer[query]
            here = having(block, np.full(len(query), i), letter)
            beside = having(block, np.where(more, i - 1, i + 1), letter)
            # A longer word skips its own letter, a shorter one skips a letter of the others.
            shifted = np.where(more, (shifted & beside) | same, (shifted | same) & beside)
            edge = np.where(more & (i == 0), edge, edge & beside)
            other = (other & here) | (same & ~here)
            same = same & here
            i += 1
        start = stop
    return asking, near[asking], first[asking]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within groups; rows are sorted by group, then from the most frequent word down."""
    waiting: list[pa.RecordBatch] = []

    def found(rows: pa.Table) -> pa.RecordBatch:
        column = {name: rows[name].combine_chunks() for name in rows.column_names}
        key = column["group"]
        group = np.concatenate([[0], np.cumsum(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flags = [column[name].to_numpy(zero_copy_only=False) for name in ("longer", "last_half", "indexed", "asks")]
        asking, near, first = near_sets(group, column["rest"], *flags)
        some = near > 0
        word, n = column["word"], column["n"]
        return pa.RecordBatch.from_arrays(
            [word.take(pa.array(asking[some])), pa.array(near[some]), word.take(pa.array(first[some])), n.take(pa.array(first[some]))],
            names=["word", "n_near", "form", "form_n"])

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CHUNK:
            rows = pa.Table.from_batches(waiting)
            # The last group may go on in the next batch.
            whole = pc.index(rows["group"], rows["group"][-1]).as_py()
            if whole:
                yield found(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: word, n_near, and the most frequent of these as best (n negated, then word)."""
    halves = []
    for longer in (False, True):
        # Groups of words of `short` letters and of one letter more.
        short = F.length("word") - int(longer)
        half = F.floor(short / 2).cast("int")
        for last in (False, True):
            shared = F.substring("word", F.length("word") - (short - half) + 1, short - half) if last else F.substring("word", F.lit(1), half)
            rest = F.reverse(F.substring("word", F.lit(1), F.length("word") - (short - half))) if last else F.substring("word", half + 1, F.length("word") - half)
            halves.append(F.struct(F.concat(F.lit("<>"[last]), short.cast("string"), F.lit(":"), shared).alias("group"), rest.alias("rest"),
                                   F.lit(longer).alias("longer"), F.lit(last).alias("last_half")))
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("half")).select("half.*", "word", "n")
    large = rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).filter("parts > 1")
    rows = rows.join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    # Of a group in parts, each part is the index once for every part that asks.
    roles = F.expr("""concat(
        transform(sequence(0, parts - 1), x -> struct(x as a, part as b, true as indexed, x = part as asks)),
        transform(filter(sequence(0, parts - 1), x -> x != part), x -> struct(part as a, x as b, false as indexed, true as asks)))""")
    rows = rows.withColumn("role", F.explode(roles)).select(
        F.concat_ws(",", "group", "role.a", "role.b").alias("group"), "rest", "longer", "last_half", "role.indexed", "role.asks", "word", "n")
    sorted_rows = rows.repartition("group").sortWithinPartitions("group", F.desc("n"), "word")
    found = sorted_rows.mapInArrow(_compared, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best"))


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per row of words (word, n), which are distinct: word, form, root, n, n_near and form_n.

    n_near counts the word's near words.  The form is the most frequent of these, the first in code-point order of
    equally frequent ones, if it is at least ratio times as frequent as the word; else it is null.  The root is
    reached by going from form to form, and is the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best.word"))
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best.alias("form"), F.when(best.isNotNull(), -F.col("best.n")).alias("form_n"))
    found = stored(found, "forms")
    # Every step leads to a word ratio times as frequent, so a few rounds that double the way reach all roots.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
