import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm import language_model as lm


def made_up_documents():
    """Invented texts in two vocabularies, so that a word tells something about the next, and odd ones."""
    rng = random.Random(9)
    vocabularies = [[f"{rng.choice('bdfg')}{k}{end}" for k in range(80)] for end in ("os", "um")]
    rows = [" ".join(rng.choice(vocabularies[k % 2]) for _ in range(rng.randrange(20, 90))) for k in range(400)]
    return list(enumerate(rows + [None, "", "\t\n", "New WORDS new", "é É é", "w" * 40_000, "B1os b1OS"]))


@pytest.mark.parametrize("frequent", [2_000_000, 50])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rows = made_up_documents()
    split = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, words in split.items() if not held[i] for w in words)
    total = sum(counts.values())
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, word int")
    got = {r.doc_id: r for r in lm.text_scores(docs).collect()}
    assert len(got) == len(rows)
    for i, words in split.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    out = [got[i] for i in range(400) if held[i]]
    assert sum(r.score for r in out) > sum(r.base_score for r in out) + 0.1 * sum(r.n_tokens for r in out)


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(lm.KINDS * lm.BUCKETS, lm.CLASSES)).astype(np.float32)
    rows = rng.integers(0, lm.BUCKETS, (lm.KINDS, 50))
    assert np.exp(lm.log_probabilities(weights, np.zeros(lm.CLASSES, np.float32), rows)).sum(1) == pytest.approx(np.ones(50), abs=1e-4)


def test_empty_table(spark):
    assert lm.text_scores(spark.createDataFrame([], "doc_id long, text string")).collect() == []
