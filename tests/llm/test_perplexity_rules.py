import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import perplexity_rules as pr


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), n < 50 or 100 * len(covered) > 50 * n


def made_up_documents():
    """Invented prose in two languages, with repeated lines, random characters, short and empty texts."""
    rng = random.Random(6)
    word = lambda s: "".join(rng.choice(s) for _ in range(rng.randrange(1, 4)))
    prose = lambda s, n: " ".join(word(s) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    english, french = ["the", "ing", "tion", "er", "an"], ["eau", "é", "ment", "ou", "qu"]
    rows = [(prose(english, rng.randrange(60, 200)), "en") for _ in range(60)] + [(prose(french, 120), "fr") for _ in range(40)]
    noise = " ".join("".join(map(chr, rng.choices(range(256, 700), k=5))) for _ in range(90))
    rows += [(noise, "en"), (None, None), ("", "en"), ("\n\n", None), ("a b\na b\n a b\na b", "en"), ("é é é é é", "fr"), ("x", "new"), ("same line here\n" * 40, "en"), ("z" * 9000, "fr")]
    return [(i, t, lang, 7) for i, (t, lang) in enumerate(rows)]


def test_statistics_and_bands(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long")
    got = {r.doc_id: r for r in pr.quality_rules(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _, _ in rows:
        assert tuple(got[doc_id])[1:7] == expected(text), repr(text)
    assert all(got[i].kept for i in range(100)) and not any(got[i].kept for i in range(100, len(rows)))
    assert not got[100].base_failed and got[100].perplexity > got[0].perplexity * 1.5


def plain_model(texts):
    """Modified Kneser-Ney by its definition, over dictionaries: a function from a character and those before it to log2."""
    counts = {pr.ORDER: Counter()}
    for text in texts:
        padded = "\n" * (pr.ORDER - 1) + text
        counts[pr.ORDER].update(padded[k : k + pr.ORDER] for k in range(len(text)))
    for order in range(pr.ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def discount(order, n):
        t = [sum(v == k for v in counts[order].values()) for k in (1, 2, 3, 4)]
        n = min(n, 3)
        return min(max(n - (n + 1) * t[0] / max(1, t[0] + 2 * t[1]) * t[n] / max(1, t[n - 1]), 0.1), n - 0.05)

    def probability(context, character):
        order = len(context) + 1
        lower = probability(context[1:], character) if context else 2.0**-pr.BITS
        follows = [n for gram, n in counts[order].items() if gram[:-1] == context]
        if not follows:
            return lower
        n, freed = counts[order][context + character], sum(discount(order, n) for n in follows)
        return (n - (discount(order, n) if n else 0) + freed * lower) / sum(follows)

    return lambda text: [math.log2(probability(("\n" * 4 + text)[k : k + pr.ORDER - 1], c)) for k, c in enumerate(text)]


def test_scores_equal_the_definition(spark):
    texts = ["the cat and the hat", "the hat and the Bat.\nThe bat sat é été", "日本語", "a", ""]
    model = pr.fit(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    plain = plain_model(texts)
    for text in ["the cat and the hat", "tha tea", "xyz é", "日本", "Hat\n"]:
        data = np.frombuffer(text.encode(), np.uint8)
        assert model.score(pr.grams(data, np.array([0, len(data)]))[0]) == pytest.approx(plain(text), abs=1e-4), text


def test_rare_ngrams_fall_back_when_the_model_is_full(spark):
    """With room for a few n-grams of each order, the rest of the probability still goes to shorter ones."""
    docs = spark.createDataFrame([("the cat and the hat and the bat " * 5,), ("a dog",)], "text string")
    whole = pr.fit(docs)
    counts = spark.createDataFrame([(int(g), 5) for g in whole.values[5][0][:-5]] + [(int(g), 1) for g in whole.values[5][0][-5:]], "gram long, n long")
    model = pr.kneser_ney(counts, most=12)
    assert all(len(grams) <= 12 for grams, _ in model.values.values()) and len(model.values) == 5
    contexts = np.unique(whole.values[5][0] >> pr.BITS)
    for context in contexts[:10]:
        assert (2.0 ** model.score(context << pr.BITS | np.arange(1 << pr.BITS))).sum() <= 1.3


def test_rare_ngrams_count_in_full_beyond_what_tasks_hold(spark):
    """Documents are judged alike whether tasks hold all n-grams, a few or none; ids may repeat."""
    rows = made_up_documents()
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, n_words long")
    whole, few, none = (sorted(pr.quality_rules(docs, *most).collect(), key=lambda r: r.doc_id) for most in ((), (50,), (0,)))
    for other in (few, none):
        assert [(*r[:7], r.kept) for r in other] == [(*r[:7], r.kept) for r in whole]
        assert [r.perplexity or 0 for r in other] == pytest.approx([r.perplexity or 0 for r in whole], rel=1e-6)


def test_garbled_text_scores_worse(spark):
    """Made-up prose, and the same with the letters of every word or the order of the words changed."""
    rng = random.Random(2)
    sentence = lambda: "The " + " ".join(rng.choice(["quick", "brown", "fox", "jumps", "over", "lazy"]) for _ in range(6)) + ". "
    texts = ["".join(sentence() for _ in range(12)) for _ in range(60)]
    mixed = ["".join(rng.sample(w, len(w))) for w in texts[0].split()]
    moved = rng.sample(texts[1].split(), len(texts[1].split()))
    rows = [(i, t, "en") for i, t in enumerate([*texts, " ".join(mixed), " ".join(moved)])]
    got = {r.doc_id: r.perplexity for r in pr.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    usual = max(got[i] for i in range(60))
    assert got[60] > 1.5 * usual and got[61] > 1.2 * usual


def test_empty_table(spark):
    assert pr.quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
