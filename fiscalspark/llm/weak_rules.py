"""Quality of texts from rules that vote or abstain.

Expectation-maximisation over the counts of all vote patterns estimates how often
each rule votes against good texts and against several kinds of bad ones, and a
text is kept if it is probably good.  Rows pass through SQL functions only.
"""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.common import BLANKS, stored

_GAP = "[ \\t-\\r]+"


def _missing(text: str, pattern: str) -> Column:
    """How many characters of text match pattern."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n_words, word_chars, n_symbols, n_lines and n_dup_lines (lines with a
    word, and those of them equal to an earlier one), n_repeat_words (words within runs of three that
    the text holds more than once), n_capitals, n_marks (exclamation marks) and n_stops."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.btrim("text", F.lit(BLANKS)).alias("body"))
    rows = rows.select(
        "doc_id", F.when(F.col("body") == "", F.array().cast("array<string>")).otherwise(F.split("body", _GAP)).alias("words"),
        (F.length("body") - _missing("body", _GAP)).alias("word_chars"), _missing("body", "[#*$%&|<>]+").alias("n_symbols"),
        _missing("body", "\\p{Lu}+").alias("n_capitals"), _missing("body", "!+").alias("n_marks"), _missing("body", "[.?]+").alias("n_stops"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    plain = ["doc_id", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_stops"]
    n = F.size("words")
    runs = F.slice(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.greatest(n, F.lit(1))).alias("b"), F.slice("words", 3, F.greatest(n, F.lit(1))).alias("c")),
                   1, F.greatest(n - 2, F.lit(0)))
    rows = rows.select(*plain, n.cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.transform(runs, lambda r, i: F.struct(F.xxhash64(r["a"], r["b"], r["c"]).alias("h"), i.alias("i"))).alias("runs"))
    # Sorted by hash, equal runs are neighbours; their places, sorted, tell how many words they cover.
    rows = rows.withColumn("runs", F.when(F.size(F.array_distinct(F.col("runs.h"))) < F.size("runs"), F.sort_array("runs")).otherwise(F.slice("runs", 1, 0)))
    pairs = F.filter(F.arrays_zip(F.col("runs").alias("x"), F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))).alias("y")), lambda p: p["x"]["h"] == p["y"]["h"])
    rows = rows.withColumn("pairs", pairs).withColumn("places", F.sort_array(F.array_union(F.col("pairs.x.i"), F.col("pairs.y.i"))))
    steps = F.zip_with("places", F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))), lambda a, b: F.least(b - a, F.lit(3)))
    return rows.select(*plain, "n_words", "n_lines", "n_dup_lines", F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, 0 for bad, null to abstain."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def rule(value: Column, good: Column | bool, bad: Column | bool, speaks: Column | None = None) -> Column:
        vote = F.when(bad, 0).when(good, 1)
        return vote if speaks is None else F.when(speaks, vote)

    symbols, repeats, capitals, marks, stops, length = (
        F.col("n_symbols") / words, F.col("n_repeat_words") / words, F.col("n_capitals") / letters, F.col("n_marks") / words,
        F.col("n_stops") / words, F.col("word_chars") / words)
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    return {
        "symbols": rule(symbols, symbols < 0.02, symbols > 0.1),
        "repeats": rule(repeats, repeats < 0.1, repeats > 0.3),
        "capitals": rule(capitals, capitals < 0.15, capitals > 0.4),
        "marks": rule(marks, marks < 0.05, marks > 0.25),
        "lines": rule(lines, lines < 0.1, lines > 0.5, F.col("n_lines") > 2),
        "sentences": rule(stops, stops > 0.01, stops <= 0.002, F.col("n_words") >= 50),
        "word_length": rule(length, length.between(3.5, 9), (length < 2.5) | (length > 14)),
    }


def fit_kinds(patterns: list[tuple[dict[str, int | None], int]], rules: list[str], rounds: int) -> tuple[list[float], list[dict[str, float]]]:
    """The share of every kind of text, and how often each rule votes against it, from the counts of vote patterns.

    The first kind is good: rules seldom vote against it, at first.  The others are bad, one for each rule.
    """
    shares = [0.8, *[0.2 / len(rules)] * len(rules)]
    against = start = [dict.fromkeys(rules, 0.001), *[{k: 0.9 if k == own else 0.1 for k in rules} for own in rules]]
    for _ in range(rounds if patterns else 0):
        size, no, spoken = [1.0] * len(shares), [dict.fromkeys(rules, 0.0) for _ in shares], [dict.fromkeys(rules, 0.0) for _ in shares]
        for votes_of, n in patterns:
            said = {k: v for k, v in votes_of.items() if v is not None}
            fits = [share * prod(1 - rates[k] if v else rates[k] for k, v in said.items()) for share, rates in zip(shares, against)]
            for kind, fit in enumerate(fits):
                part = n * fit / sum(fits)
                size[kind] += part
                for k, v in said.items():
                    spoken[kind][k] += part
                    no[kind][k] += part * (1 - v)
        shares = [x / sum(size) for x in size]
        # A bad text may break any rule, so for bad kinds the first rates weigh a tenth of the votes.
        weight = [{k: 1 + (0.1 * spoken[kind][k] if kind else 0) for k in rules} for kind in range(len(shares))]
        against = [{k: (no[i][k] + weight[i][k] * first[k]) / (spoken[i][k] + weight[i][k]) for k in rules} for i, first in enumerate(start)]
    return shares, against


def quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
            rounds: int = 12) -> DataFrame:
    """The measures of every row of docs, with base_failed, the posterior probability `good` and kept.

    base_failed holds for fewer than min_words words or a larger share of repeated words than
    max_repeat_percent.  Such rows are never kept; others are if good is at least 0.5.  Texts are bad in
    different ways: besides the good ones there is one kind of bad texts for each rule, which that rule
    mostly tells, and each kind has its own rates of votes.  Null and empty texts have no words, so they fail.
    """
    rules = votes()
    found = stored(measures(docs, doc_id, text), "measures")
    found = found.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    # At most three votes for each rule make a pattern, so there are few patterns, whatever the corpus.
    patterns = found.select(*(v.alias(k) for k, v in rules.items())).groupBy(*rules).agg(F.count("*").alias("n"))
    counts = [({k: r[k] for k in rules}, r["n"]) for r in patterns.collect()]
    shares, against = fit_kinds(counts, list(rules), rounds)
    logs = [sum((F.when(vote == 1, log(1 - rates[k])).when(vote == 0, log(rates[k])).otherwise(0.0) for k, vote in rules.items()), F.lit(log(share)))
            for share, rates in zip(shares, against)]
    good = 1 / sum((F.exp(other - logs[0]) for other in logs[1:]), F.lit(1.0))
    return found.withColumn("good", good).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))
