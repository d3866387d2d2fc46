"""Equal texts, whitened embeddings and spelling variants against plain versions, on small made-up rows."""

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from tokenizers import Tokenizer

from fiscalspark.llm import exact_duplicates, packing, spelling_variants, whitening
from fiscalspark.llm.common import sieve


def fold(text):
    return (text or "").encode().lower()


def test_a_trie_counts_keys_and_hands_on_whole_subtrees():
    draw, trie, plain = random.Random(5), exact_duplicates.Trie(), defaultdict(list)
    for row in range(3000):
        key = bytes(draw.choice(b"abc") for _ in range(draw.randint(1, 7)))
        trie.insert(key, (row,), 1)
        plain[key].append((row,))
    first = list(trie.spill(trie.held // 2))
    assert first and trie.held
    found = first + list(trie.spill(0))
    assert {k: (o, n) for k, o, n in found} == {k: (max(v), len(v)) for k, v in plain.items()} and len(found) == len(plain)
    assert trie.held == 0


@pytest.mark.parametrize("held", [exact_duplicates.HELD, 0])
def test_one_row_of_equal_texts_stays(spark, monkeypatch, held):
    monkeypatch.setattr(exact_duplicates, "HELD", held)
    rows = [(i, f"Text {i % 7} É") for i in range(40)] + [(i, "a common text") for i in range(100, 160)]
    rows += [(200, None), (201, ""), (202, " "), (203, "text 3 é"), (204, "TEXT 3 É"), (None, "unnamed"), (None, "Unnamed"), (205, "x" * 3_000_000), (206, "X" * 3_000_000)]
    rows += [(7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(a, b, "other", 0) for a, b in rows], "doc_id long, text string, digest string, row int").repartition(5)
    got = exact_duplicates.equal_texts(docs).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[sha256(fold(text)).digest()].append(i)
    most = {k: max((i for i in v if i is not None), default=None) for k, v in groups.items()}
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"])) for r in got) == Counter(
        (i, most[k], len(v), k) for k, v in groups.items() for i in v)
    stay = [(bytes(r["digest"]), r["doc_id"]) for r in got if r["kept"]]
    assert sorted(stay, key=str) == sorted(most.items(), key=str)
    assert exact_duplicates.equal_texts(docs.limit(0)).count() == 0


def test_products_are_exact():
    draw = np.random.default_rng(3)
    for x in (draw.integers(-900, 900, (300, 5)) + 100_000, draw.integers(-2**59, 2**59, (70, 3)), np.full((1, 2), 7)):
        wide = np.column_stack([x, np.ones(len(x), np.int64)]).astype(object)
        assert (whitening.products(x) == wide.T @ wide).all()


def test_whitened_vectors_match_a_plain_version(spark):
    draw = np.random.default_rng(7)
    good = {i: [float(np.float32(v)) for v in draw.normal(0, [1, 2, 0.5, 0.1], 4) @ np.array([[1, 1, 0, 0], [0, 1, 0, 0], [0, 1, 1, 0], [0, 0, 0, 1]])] for i in range(200)}
    good[201] = good[3]
    odd = {300: None, 301: [], 302: [1.0, None, 2.0, 3.0], 303: [1.0, float("nan"), 2.0, 3.0], 304: [float("inf"), 0.0, 0.0, 0.0], 305: [1.0, 2.0], 306: [1e30, 0.0, 0.0, 0.0]}
    table = spark.createDataFrame([(i, v, "n") for i, v in (good | odd).items()], "vec_id long, embedding array<float>, n string").repartition(3)
    got = whitening.whitened(table, components=3).collect()
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for v in good.values()], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(good, ((n * x - sums) ** 2).sum(axis=1)))
    centred = np.array([[float(Fraction(int(v) * n - int(s), n)) for v, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert Counter((r["vec_id"], r["component"]) for r in got) == Counter((i, c) for i in good for c in (1, 2, 3))
    assert all(r["deviation"] == deviation[r["vec_id"]] and r["n"] == n and r["identity_error"] < 1e-9 for r in got)
    for c in (1, 2, 3):
        plain = dict(zip(good, centred @ axes[:, -c] / np.sqrt(values[-c])))
        own = {r["vec_id"]: r["whitened"] for r in got if r["component"] == c}
        sign = np.sign(plain[0] * own[0])
        assert all(abs(own[i] - sign * plain[i]) < 1e-8 for i in good)
        assert all(abs(r["explained"] / (values[-c] / values.sum()) - 1) < 1e-9 for r in got if r["component"] == c)
    assert whitening.whitened(table.limit(0)).count() == 0
    assert whitening.whitened(table.filter("vec_id = 3")).count() == 0  # one vector doesn't vary


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [spelling_variants.BLOCK, 7])
def test_near_words_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    monkeypatch.setattr(spelling_variants, "CHUNK", 50)
    monkeypatch.setattr(spelling_variants, "ROWS", 16)
    draw = random.Random(11)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 8))): draw.choice([3, 3, 4, 7, 8, 15, 40]) for _ in range(500)}
    words |= {"z" * 3000: 9, "z" * 3001: 3, "zebras": 5}
    near = {a: [b for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)] for a in words}
    best = {a: min(v, key=lambda b: (-words[b], b)) for a, v in near.items() if v}
    form = {a: b for a, b in best.items() if words[b] >= 2 * words[a]}

    def root(a):
        while a in form:
            a = form[a]
        return a

    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    got = spelling_variants.spelling_forms(table).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got} == {
        a: (form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}
    assert len(got) == len(words) and any(root(root(a)) != form[a] for a in form)
    assert spelling_variants.spelling_forms(table.limit(0)).count() == 0


def test_a_vocabulary_counts_runs_of_letters(spark):
    texts = ["Élan ÉLAN hello-Hello  HELLO", None, "", "hellos hellos2hellos", "hello " * 200_000]
    got = spelling_variants.vocabulary(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    assert {r["word"]: r["n"] for r in got.collect()} == {"hello": 200_003, "hellos": 3}


def test_a_sieve_passes_all_its_hashes_and_few_others(spark):
    hashed = spark.range(20_000).selectExpr("id", "xxhash64(id) as hash")
    passes = sieve(hashed.filter("id % 10 = 0").select("hash"), bits=20)
    got = {r["id"] for r in hashed.filter(passes("hash")).collect()}
    assert got >= set(range(0, 20_000, 10)) and len(got) < 2_300
    assert hashed.filter(sieve(hashed.limit(0).select("hash"))("hash")).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n", " \t"])
def test_long_blank_runs_are_encoded_as_by_tokenizers(blank):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = f"one{blank * (2_000_000 // len(blank))}two"
    assert packing.encoded(text, path) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    short = f"one{blank * 90_000} two"
    assert packing.encoded(short, path) == Tokenizer.from_file(path).encode(short, add_special_tokens=False).ids
