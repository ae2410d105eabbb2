import random

from eventide.llm import quality_classifier as qc


def made_up_documents():
    """Invented sentences as good documents, and shouted or symbol-ridden ones as bad."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["the", "ing", "re", "on", "al"]) for _ in range(rng.randrange(1, 4)))
    good = [" ".join(word() + rng.choice(["", "", ".", ","]) for _ in range(rng.randrange(5, 200))) for _ in range(200)]
    bad = [" ".join(word() for _ in range(60)).upper().replace(" ", "!! ") if k % 2 else " ".join(word() + "$$$" for _ in range(60)) for k in range(60)]
    return [(i, t, int(i < 200), "x") for i, t in enumerate(good + bad)]


def test_held_out_documents_are_told_apart(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(900, None, None), (901, "", "x"), (902, " \n", "x"), (903, "é" * 20_000, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q, _ in rows] + [(1, 1, 0), (2, None, None), (5000, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in qc.quality_scores(docs, labels).collect()}
    assert len(got) == 264 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    held = [(got[i].predicted, q) for i, _, q, _ in rows if got[i].held_out]
    assert len(held) > 30 and sum(p == q for p, q in held) >= 0.97 * len(held)
    kept = qc.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.score for r in qc.quality_scores(docs, labels).collect()] == [0.5]
    assert qc.quality_scores(docs.limit(0), labels).collect() == []
