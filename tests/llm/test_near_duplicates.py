import random
import re

import numpy as np
import pytest

from eventide.llm import near_duplicates as nd


def brute_force(rows, width):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def made_up_documents():
    """Invented texts: copies, edited copies that link only over others, short, empty and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    rows, base = [], [rng.choice(vocabulary) for _ in range(120)]
    for k in range(30):
        copy = list(base)
        for _ in range(k // 3):
            copy[rng.randrange(120)] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    rows += [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(12)]
    rows += [None, "", " \n\t", "One two", "one  TWO", "one two three", "É a b c", "é a b c", "x y", "x y", "a " * 9000]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("width,block,documents", [(4, 1_000_000, 2000), (5, 1_000_000, 2000), (4, 700, 2000), (4, 1_000_000, 7)])
def test_components_match_all_pairs(spark, monkeypatch, width, block, documents):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", documents)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "b", 1) for i, t in rows], "doc_id long, text string, band string, n long")
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicates(docs, shingle_words=width).collect()}
    assert got == brute_force(rows, width)


def test_many_short_texts_are_compared_in_parts(spark):
    clusters = spark.range(20_000).selectExpr("id AS node", "0L AS component")
    places = nd.comparison_places(clusters, spark.range(20_000).selectExpr("id AS node", "50L AS n_shingles"), 80)
    together = [r["count"] for r in places.groupBy("component", "level", "low", "high").count().collect()]
    assert max(together) < 2.3 * nd.BLOCK_DOCUMENTS


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_agrees_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    agree = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 1000).astype(np.uint64)
        agree.append((nd.signature(pool[:900]) == nd.signature(pool[100:])).mean())
    assert abs(np.mean(agree) - 0.8) < 0.02
