"""The corpus queries over a folder with nulls, repeated rows and repeated ids, against plain versions."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fiscalspark.llm import queries


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(odd):
    rows = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(text: str) -> str:
    return text.encode().lower().decode()


def test_equal_texts(spark, odd, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[digest(fold(t))].append(i)
    plain = Counter((i, max(ids), len(ids), key) for key, ids in groups.items() for i in ids)
    got = queries.drop_equal_texts(spark, odd).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == plain
    assert sorted(r["text_sha256"] for r in got if r["kept"]) == sorted(groups)


def test_repeated_lines(spark, odd, texts):
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts:
        for line in t.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i
    plain = Counter()
    for i, t in texts:
        lines = t.split("\n")
        kept = [x for x in lines if not gone(i, key(x))]
        plain[i, len(lines), len(lines) - len(kept), digest("\n".join(kept))] += 1
    assert Counter(tuple(r) for r in queries.drop_repeated_lines(spark, odd).collect()) == plain


def test_packed_tokens(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = Counter()
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 1024 + 1
        limits = [0, *range(first, len(ids) + 1, 1024)]
        plain.update((i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(limits, limits[1:])))
    got = queries.pack_documents(spark, odd).collect()
    assert Counter(tuple(r)[:5] for r in got) == plain
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 1024


def test_base_secrets(spark, odd, texts):
    kinds = [(re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
             (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
    plain = Counter()
    for i, t in texts:
        spans = [[(m.start(), k, m.end()) for m in rule.finditer(t) if len(m[group]) >= least] for k, (rule, group, least) in enumerate(kinds)]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(sum(spans, [])))
        plain[i, *map(len, spans), digest(listed)] += 1
    assert Counter(tuple(r)[:5] for r in queries.find_secrets(spark, odd).collect()) == plain


def test_base_measures(spark, odd, texts):
    plain = Counter()
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines, seen, again = t.split("\n"), set(), 0
        for line in lines:
            again += bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in seen
            seen.add(line)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        plain[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), again, len(repeated), failed] += 1
    got = queries.apply_quality_rules(spark, odd).collect()
    assert Counter(tuple(r)[:7] for r in got) == plain and not any(r["kept"] and r["base_failed"] for r in got)


def test_archived_pages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    bodies = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    first = {}
    for i, body in sorted(bodies.items()):
        first.setdefault(body, i)
    again = lambda i, b: len(b) >= 100 and first[b] != i
    plain = {(i, len(b), sha256(b).hexdigest(), "revisit" if again(i, b) else "response", first[b] if again(i, b) else None) for i, b in bodies.items()}
    got = queries.archive_pages(spark, folder).collect()
    assert {tuple(r)[:5] for r in got} == plain and len(got) == len(pages)


def test_whitened_embeddings(spark, odd):
    vectors = [r["embedding"] for r in pq.read_table(f"{odd}/embeddings.parquet").to_pylist()]
    usable = [v for v in vectors if v and None not in v and np.isfinite(v).all()]
    got = queries.whiten_embeddings(spark, odd).collect()
    assert len(got) == 8 * len(usable) and {r["n"] for r in got} == {len(usable)} and got[0]["identity_error"] < 1e-6
