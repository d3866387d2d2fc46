"""The language model's counts, site priors, rare insults and archives of other programs, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalspark.llm import decontamination, hidden_markov, site_quality, toxicity, warc

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "nt rs ll mp st rk nd sh".split()]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("sizes", [[3], [0, 200, 1, 63, 62, 500]])
def test_every_start_and_move_is_counted_once(sizes):
    model = hidden_markov.Model.guess(np.full(9, 1 / 9), 3)
    texts = np.concatenate([np.append(np.arange(n) % 8 + 1, 0) for n in sizes])
    moves, emits = model.total_counts(texts)
    assert moves[0].sum() == pytest.approx(len(sizes)) and moves[1:].sum() == pytest.approx(sum(sizes))
    assert emits.sum(axis=1) == pytest.approx(np.bincount(texts, minlength=9))


def test_word_frequencies_match_plain_counts_and_states_add_to_them(spark):
    # Two kinds of sentences, whose words follow each other; the model can learn the kind, frequencies can't.
    draw, texts = random.Random(3), {}
    for i in range(400):
        kind = WORDS[:40] if i % 2 else WORDS[40:]
        texts[i] = " ".join(draw.choice(kind) for _ in range(30))
    texts |= {900: None, 901: "", 902: "unknown\x0bWords  BANT", 903: "bant " * 30_000, 904: texts[4]}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r["doc_id"]: r for r in hidden_markov.scored(docs, F.col("doc_id") % 5 == 1, states=4).collect()}
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [0] for i, t in texts.items()}
    train = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total = train.total()
    for i, t in tokens.items():
        base = sum(math.log10((train[w] + 0.5) / (total + 0.5 * (len(train) + 1))) for w in t)
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (i % 5 == 1, len(t), sum(w in train for w in t), total)
        assert got[i]["base_score"] == pytest.approx(base)
    held = [got[i] for i in range(400) if i % 5 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 5 * len(held)


def test_a_site_decides_where_texts_say_the_same(spark):
    # Hosts a and b differ in most of their texts; each also has one of the other kind's.
    rows = [(i, prose(i, 50).upper() if (i % 2 == 0) != (i in (60, 61)) else prose(i, 50), "ab"[i % 2], "p") for i in range(62)] + [(70, prose(70, 50), "new", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.filter("doc_id < 40").selectExpr("doc_id", "doc_id % 2 as quality")
    got = {r["doc_id"]: r for r in site_quality.scored(docs, labels).collect()}
    assert got[60]["text_score"] > 0.5 and got[60]["score"] < got[59]["score"] and got[61]["score"] > got[58]["score"]
    assert got[0]["path_score"] < 0.3 < got[70]["path_score"] < got[1]["path_score"]  # a new site lies between them


def test_an_insult_of_few_examples_is_found(spark):
    # "vilefoul" stands for an insult; it is made up for the test.
    rows = [(i, prose(i, 40) + " vilefoul" * (i % 20 == 0), int(i % 20 == 0)) for i in range(140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.scored(docs, toxicity.fit_index(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))).collect()
    assert all((r["score"] >= 0.5) == (r["row"]["doc_id"] % 20 == 0) for r in got)


def archived(version: str, i: int, body: str, length: str = "Content-Length") -> str:
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(body)}\r\n\r\n{body}"
    return f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n{length}: {len(http)}\r\n\r\n{http}\r\n\r\n"


def test_archives_of_both_versions_are_read(spark, workdir):
    bodies = ["first", "has WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n and WARC/1.0 inside", "third", ""]
    for version in ("1.0", "1.1"):
        with open(f"{workdir}/{version}.warc", "w", newline="") as f:
            f.writelines(archived(version, i, b) for i, b in enumerate(bodies))
    got = warc.read_warc(spark, workdir).collect()
    assert Counter((r["record_id"], bytes(r["payload"]).decode()) for r in got) == Counter({(f"urn:uuid:{i}", b): 2 for i, b in enumerate(bodies)})
    assert warc.unreachable(spark, workdir).count() == 0


@pytest.mark.parametrize("split", ["128m", "150b"])
def test_what_follows_a_record_without_a_length_is_reported(spark, workdir, split):
    # Made up for the test: the header of record 3 lacks its length.
    records = [archived("1.1", i, f"body {i} WARC/1.1 " * 3, "X-Other" if i == 3 else "Content-Length") for i in range(8)]
    for name, rows in (("sound", records[:3]), ("broken", records)):
        with open(f"{workdir}/{name}.warc", "w", newline="") as f:
            f.writelines(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = Counter((r["record_id"], bytes(r["payload"]).decode()) for r in warc.read_warc(spark, workdir).collect())
        lost = warc.unreachable(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == Counter({(f"urn:uuid:{i}", f"body {i} WARC/1.1 " * 3): 2 for i in range(3)})
    assert [(r["file"].rsplit("/", 1)[1], r["first_byte"], r["version_lines"]) for r in lost] == [("broken.warc", len("".join(records[:3])), 20)]


def test_latent_search_finds_what_comparing_all_windows_finds(spark):
    draw, passages = random.Random(8), {i: prose(2000 + i, 20 + i) for i in range(40)}
    rows = {}
    for i in range(200):
        words = passages[i % 40].split()
        words = [w if draw.random() > (i // 40) / 10 or k >= len(words) - 4 else f"other{k}" for k, w in enumerate(words)]
        rows[i] = f"{prose(i, i % 70)} {' '.join(words)} {prose(i + 500, 60)}"
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    model = decontamination.fit_passages(docs, spark.createDataFrame(list(passages.items()), "item_id long, text string"))
    got = {(r["doc_id"], model.ids[r["x"]["item"]]) for r in docs.select("doc_id", F.explode(decontamination.leaks(model)).alias("x")).collect()}

    # A passage leaks where three quarters of its words follow in order; fewer may do if its end is there.
    numbers = {w: i for i, w in enumerate(dict.fromkeys(" ".join([*rows.values(), *passages.values()]).split()))}
    coded = lambda text: np.array([numbers[w] for w in text.split()])
    plain = set()
    for i, text in rows.items():
        for j, passage in passages.items():
            n, words = len(passage.split()), coded(text)
            if any(decontamination.common_words(coded(passage), words[a: a + 3 * n]) >= 0.75 * n for a in range(0, max(1, len(words) - 2 * n), n)):
                plain.add((i, j))
    assert len(plain) > 100 and len(plain & got) >= 0.98 * len(plain)
    assert all(i % 40 == j for i, j in got)
