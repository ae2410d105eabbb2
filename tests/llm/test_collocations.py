import random
import re
from collections import Counter, defaultdict

import pytest

from eventide.llm import collocations as co


def expected(rows, least, most):
    """Every phrase counted where it stands, every cut and every longer phrase tried."""
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
        rows = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return out


def invented():
    """Invented sentences over few words, with copied passages, long stretches without a break and odd texts."""
    rng = random.Random(9)
    vocabulary = ["New", "york", "été", "a", "the", "日本", "x1", "of", "b\x85c", "\0"]
    sentence = lambda n: "".join(rng.choice(vocabulary[: rng.choice([3, 10])]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(n))
    passage = sentence(60)
    texts = [sentence(rng.randrange(1, 90)) + rng.choice(["", passage]) for _ in range(120)]
    texts += [None, "", " ,. ", "!", "a " * 3000, "again and again " * 700, "z" * 5000]
    return [(t, rng.choice(["en", "fr", None, "und"])) for t in texts]


@pytest.mark.parametrize("least, most", [(5, 2000), (12, 7)])
def test_phrases_equal_counting_them_in_place(spark, monkeypatch, least, most):
    monkeypatch.setattr(co, "BUFFER", 2000)
    monkeypatch.setattr(co, "RANKED", 20)
    rows = invented()
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(3)
    got = co.collocations(docs, least, most).collect()
    assert {tuple(r) for r in got} == expected(rows, least, most) and len(got) == len(set(got)) > 10


def test_repeated_passages_are_counted_once(spark):
    """Fifty copies of an invented text leave as many chunks as one."""
    text = " ".join(f"w{k}" for k in range(500))
    sizes = [co.parse_dictionary(spark.createDataFrame([("en", text)] * n, "lang string, text string")).count() for n in (1, 50)]
    assert sizes[0] == sizes[1] > 10


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
