"""Resampling, lexical search and near copies against brute force, on odd rows.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from retailscope.llm import lexical_search, near_copies, resampling
from retailscope.llm.text import PLAIN_WORDS, word_lists

WORDS = "the of and cat dog house river stone green walks over under bright Night DAY é Ünder don't x-ray 42".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [None, "", " \n ", "one", "Two words", "\x01\x02", prose(1, 300), prose(1, 300), prose(1, 299) + " end"]
    texts += [prose(s, 25) for s in range(60)] + [prose(2, 30_000), "a " * 900, "é" * 500, "same\twords  here", "same words here"]
    numbered = [(i, t) for i, t in enumerate(texts)]
    return numbered + [numbered[8], (None, prose(3, 40)), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Columns that the operators use inside must not clash with those of the input.
    clashing = "score double, rank string, consumers int, terms string, fingerprint string, copies int, component string, value int"
    return spark.createDataFrame(
        [(*r, 0.5, "r", 1, "t", "f", 2, "c", 3) for r in rows], f"doc_id long, text string, {clashing}"
    ).repartition(3)


def plain(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_word_lists_join_up_at_every_piece_size():
    text = prose(5, 200).encode()
    for size in (1, 7, 100, 1 << 20):
        found = [w for words, held in word_lists(text, PLAIN_WORDS, 2, size) for w in words[held:]]
        assert found == text.translate(PLAIN_WORDS).split()


def test_resampling_equals_brute_force(spark, documents, rows):
    targets = ["the cat and the dog", None, "", prose(7, 50)]

    def buckets(text):
        w = plain(text)
        return [crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(buckets(text))
    for text in targets:
        t.update(buckets(text))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    expected = []
    for doc_id, text in rows:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets(text)))
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(buckets(text)), weight, weight + noise, len(plain(text)) >= 20))
    enough = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = [r[:4] for r in enough[: 20 * len(enough) // 100]]
    got = resampling.resample(documents, spark.createDataFrame([(x,) for x in targets], "text string"), percent=20)
    assert "consumers" in got.columns
    found = [tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert Counter(r[:4] for r in found) == Counter(r[:4] for r in expected)
    assert [r[:4] for r in sorted((r for r in found if r[4]), key=lambda r: r[4])] == drawn
    assert sorted(r[4] for r in found if r[4]) == list(range(1, len(drawn) + 1))


def test_resampling_prefers_documents_like_the_target(spark):
    docs = [(i, " ".join(random.Random(i).choices(["cat", "dog"] if i % 10 == 0 else ["tax", "law"], k=60))) for i in range(300)]
    target = spark.createDataFrame([("cat dog dog cat",)], "text string")
    ranked = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"), target, percent=10).where("rank is not null")
    assert {r["doc_id"] % 10 for r in ranked.collect()} == {0}


def test_search_equals_brute_force(spark, documents, rows, monkeypatch):
    items = [(1, "The cat, the DOG"), (2, None), (3, "unheard"), (4, "é 42 don't"), (5, "stone"), (5, "river"), (None, "house"), (6, "")]
    words = [(doc_id, Counter(plain(text))) for doc_id, text in rows]
    n_docs = sum(bool(w) for _, w in words)
    n_all = sum(w.total() for _, w in words)
    df = Counter(t for _, w in words for t in w)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(plain(text))
    expected = []
    for item, terms in asked.items():
        scored = []
        for doc_id, w in words:
            m = 10 + 90 * w.total() * n_docs // n_all
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * w[t] // (1000 * w[t] + 8 * m)) for t in terms if w[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        expected += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored)[:10])]
    asking = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, terms string")
    assert Counter(map(tuple, lexical_search.top_documents(documents, asking).collect())) == Counter(expected)
    monkeypatch.setattr(lexical_search, "SCAN_TERMS", 3)  # several scans
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 20)  # several blocks of documents
    assert Counter(map(tuple, lexical_search.top_documents(documents, asking).collect())) == Counter(expected)


def linked_groups(values: list[int], radius: int) -> dict[int, int]:
    group = {}
    for v in sorted(values):
        if v in group:
            continue
        edge = [v]
        while edge:
            group.update(dict.fromkeys(edge, v))
            edge = [o for o in set(values) if o not in group and any((e ^ o).bit_count() <= radius for e in edge)]
    return group


@pytest.mark.parametrize("node_rows", [1 << 15, 4])
def test_links_between_fingerprints_equal_brute_force(spark, monkeypatch, node_rows):
    monkeypatch.setattr(near_copies, "NODE_ROWS", node_rows)  # small nodes are opened on the cluster
    rng = random.Random(9)
    values = [0, (1 << 64) - 1, 7, 1 << 63]
    for _ in range(40):
        centre = rng.getrandbits(64)
        values += [centre] + [centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}) for _ in range(8)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values] + [(None,), (0,)], "fingerprint long")
    group = linked_groups(values, 3)
    root = {signed(v): signed(v) for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in near_copies.near_links(frame).collect():
        assert group[a % (1 << 64)] == group[b % (1 << 64)]
        root[top(a)] = top(b)
    assert len({top(v) for v in root}) == len(set(group.values()))


def test_near_copies_equal_brute_force(documents, rows):
    def simhash(text):
        w = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "").encode().split()
        grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [simhash(text) for _, text in rows]
    group = linked_groups(prints, 3)
    first = {}
    for (doc_id, _), p in zip(rows, prints):
        first[group[p]] = min(x for x in (first.get(group[p]), doc_id, 1 << 62) if x is not None)
    expected = Counter((doc_id, p, first[group[p]] if first[group[p]] < 1 << 62 else None) for (doc_id, _), p in zip(rows, prints))
    got = near_copies.near_copies(documents)
    assert {"copies", "component", "value"} <= set(got.columns)
    found = [(r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got.collect()]
    assert Counter(found) == expected


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "the cat")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none).collect()] == [None]
    assert lexical_search.top_documents(none, items).count() == 0
    assert lexical_search.top_documents(some, items.where(F.lit(False))).count() == 0
    assert near_copies.near_copies(none).count() == 0
