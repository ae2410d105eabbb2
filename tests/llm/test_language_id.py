import random

import numpy as np
import pytest

from eventide.llm import language_id as li


def made_up_texts(n, seed):
    """Invented words of two made-up languages and one in another script."""
    rng = random.Random(seed)
    parts = {"aa": ["the", "ing", "tion", "ou", "st"], "bb": ["é", "eau", "ment", "ou", "st"], "cc": ["日", "本", "語", "文"]}
    word = lambda lang: "".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5)))
    return [(lang, " ".join(word(lang).title() for _ in range(rng.randrange(4, 60)))) for lang in rng.choices(list(parts), k=n)]


def test_languages_of_unseen_texts(spark):
    learnt = [(i, t, lang, 0) for i, (lang, t) in enumerate(made_up_texts(300, 1))] + [(900, None, "aa", 0), (901, "x", None, 0), (902, "", "bb", 0)]
    model = li.fit(spark.createDataFrame(learnt, "id long, text string, lang string, score int"))
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    new = made_up_texts(100, 2)
    odd = [None, "", "12 + 34 = ½", "\n", "A", "ω" * 50_000, "¿?", "été " * 20_000]
    rows = [(i, t, "q") for i, t in enumerate([t for _, t in new] + odd)]
    got = {r.id: r for r in li.predict_languages(spark.createDataFrame(rows, "id long, text string, lang_pred string"), model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, (lang, _) in enumerate(new)) >= 98
    assert [got[100 + k].lang_pred for k in (0, 1, 2, 3, 6)] == ["und"] * 5
    assert got[107].lang_pred == "bb" and got[105].lang_pred in model.languages


def test_shares_and_backoff_equal_plain_counting(spark):
    """Word scores of the invented text against shares counted with dictionaries."""
    model = li.fit(spark.createDataFrame([(1, "abc abc abd", "aa"), (2, "xyz abc", "bb")], "id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    scores, known = model.word_scores(li.Words.of(["abc"]))
    assert scores[0] == pytest.approx(np.log10([2 / 3, 1 / 2]), abs=1e-5) and known.all()
    # " abq " shares no five-gram; of its four-grams " abq" and "abq " none is known; " ab" is the only known three-gram.
    scores, _ = model.word_scores(li.Words.of(["abq"]))
    assert scores[0] == pytest.approx(np.log10([3 / 9, 1 / 6]), abs=1e-5)
    assert not model.word_scores(li.Words.of(["日"]))[0][0, 0] > np.log10(6 / 15) + 1e-5


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "id long, text string, lang string")
    model = li.fit(empty)
    assert li.predict_languages(empty, model).collect() == []
    assert li.predict_languages(spark.createDataFrame([(1, "word")], "id long, text string"), model).first().lang_pred == "und"
