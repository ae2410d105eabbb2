import math
import random
import re
from collections import Counter

import pytest

from eventide.llm import ranked_search as rs


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, queries, k):
    """Every document scored by the formula, without an index."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = {i: Counter(term.findall(lower(t))) for i, t, *_ in docs}
    bags = {i: b for i, b in bags.items() if b}
    count, total = len(bags), sum(sum(b.values()) for b in bags.values())
    rows = set()
    for item, text in queries:
        scores = []
        for i, bag in bags.items():
            m = 100 - 25 + (25 * sum(bag.values()) * count) // total
            score = 0
            for t in term.findall(lower(text)):
                df = sum(t in b for b in bags.values())
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.fixture(scope="module")
def invented():
    """Invented texts over a skewed vocabulary, with copies, empty and odd ones, and a long one."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mé", "7", "Sü") for b in range(40)]
    text = lambda n: " ".join(rng.choice(vocabulary[: rng.choice([3, 20, 200])]) + rng.choice(["", ",", " -"]) for _ in range(n))
    texts = [text(rng.randrange(1, 60)) for _ in range(400)] + ["copied words lo1 lo2"] * 30 + [None, "", " .,! ", "日本語 テキスト", text(20_000), "lo1 " * 300, "x" * 70_000]
    docs = [(7 * i - 500, t, "e", 0) for i, t in enumerate(texts)]
    queries = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(90, None), (91, "unknown"), (92, "COPIED lo1 lo1"), (93, "日本語"), (94, "x" * 70_000)]
    return docs, queries


@pytest.mark.parametrize("shard_bytes, k", [(4000, 3), (1 << 24, 20)])
def test_search_equals_scoring_every_document(spark, invented, monkeypatch, shard_bytes, k):
    docs, queries = invented
    monkeypatch.setattr(rs, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(rs, "QUERY_BLOCK", 30)
    index = rs.build_index(spark.createDataFrame(docs, "doc_id long, text string, rank string, score int").repartition(3))
    got = rs.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=k).collect()
    assert {tuple(r) for r in got} == expected(docs, queries, k) and len(got) == len(set(got))


def test_weak_lists_are_mostly_left_packed(invented):
    """The common term's blocks that can't matter stay packed."""
    import numpy as np

    n = 20_000
    docs = np.concatenate([np.arange(n), np.arange(0, n, 1000)])
    terms = np.concatenate([np.zeros(n, np.uint64), np.ones(n // 1000, np.uint64)])
    order = np.argsort(docs, kind="stable")
    part = rs.Shard(rs.shard(np.arange(n), np.full(n, 5), terms[order], docs[order], n, 5 * n), n, 5 * n)
    opened = []
    unpacked = part.unpacked
    part.unpacked = lambda own, blocks=None: opened.append((own, blocks)) or unpacked(own, blocks)
    found, _ = part.best(np.array([0, 1]), np.array([1, 5000]), 20, 0)
    assert set(found) == set(range(0, n, 1000))
    assert opened[0] == (1, None) and len(opened[1][1]) == 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(rs.build_index(docs), queries).collect() == []
    some = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert rs.search(rs.build_index(some), queries.limit(0)).collect() == []
