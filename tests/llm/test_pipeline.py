"""The stages from documents to packed sequences, each alone and in a row, on invented documents with odd rows."""

import random

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm.encoding import BYTE_LEVEL, plain_tokenizer, tokenizer_json
from eventide.llm.exact_duplicates import without_copies
from eventide.llm.near_duplicates import without_near_copies
from eventide.llm.quality_classifier import N_FEATURES, Discriminant, good_documents
from eventide.llm.repeated_passages import without_repeated_passages

#: Extra columns bear names that the stages use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, kept boolean, text_sha256 string"
LABELS = "doc_id long, quality int, toxic int"


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def made_up(n=120):
    """Documents by id: prose, every fourth one junk, then copies, a near copy, a shared passage, and texts without words."""
    rng = random.Random(12)
    texts = [prose(rng, rng.randrange(60, 160)) if k % 4 else "".join(rng.choice("#|<>$%  qX7\n") for _ in range(500)) for k in range(n)]
    passage = prose(rng, 60)
    odd = {"copy": texts[1], "near": texts[2] + " Another.", "first": prose(rng, 80) + passage, "second": passage + prose(rng, 80), "null": None, "empty": "", "space": " \n"}
    places = {name: n + k for k, name in enumerate(odd)}
    return texts + list(odd.values()), places


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "xx", None, None if t is None else len(t), 7, True, "x") for k, t in enumerate(texts)], DOCS)


def kept(df):
    assert df.columns == [c.split()[0] for c in DOCS.split(", ")]
    return {r.doc_id: r for r in df.collect()}


def test_one_of_equal_texts_stays(spark):
    texts, at = made_up()
    left = kept(without_copies(frame(spark, texts)))
    assert set(range(len(texts))) - set(left) == {1, at["null"]}  # the largest id stays; null equals empty
    assert all(r.text == texts[k] and r.id == 7 for k, r in left.items())


def test_one_of_near_copies_stays(spark):
    texts, at = made_up()
    left = kept(without_near_copies(frame(spark, texts)))
    gone = set(range(len(texts))) - set(left)
    assert gone == {at["copy"], at["near"]}  # texts without words are nobody's copies


def test_repeated_passages_are_cut(spark):
    texts, at = made_up()
    left = kept(without_repeated_passages(frame(spark, texts)))
    assert len(left) == len(texts)
    assert left[at["first"]].text == texts[at["first"]]
    assert len(left[at["second"]].text) < 0.75 * len(texts[at["second"]])
    assert left[at["copy"]].text == "" and left[at["null"]].text is None
    assert all(r.text is None or r.n_chars == len(r.text) for r in left.values())


def test_good_documents_stay(spark):
    texts, _ = made_up(400)
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(0, 400)] + [(5, None, None), (9999, 1, 0)], LABELS)
    left = kept(good_documents(frame(spark, texts), labels))
    assert {k for k in left if k < 400} == {k for k in range(400) if k % 4}


def test_discriminant_compares_normal_densities():
    """With plenty of rows, classes that differ in spread alone are told apart as by their normal densities."""
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=(900, N_FEATURES)) * scale for scale in (1.0, 3.0)]
    moments = []
    for x in groups:
        x = np.column_stack([np.ones(len(x)), x])
        moments.append(x.T @ x)
    score = Discriminant.from_moments(np.array(moments)).score

    def density(x, group):
        mean, cov = group.mean(0), np.cov(group.T)
        return -0.5 * np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean) - 0.5 * np.linalg.slogdet(cov)[1]

    x = rng.normal(size=(500, N_FEATURES)) * 2
    expected = density(x, groups[1]) - density(x, groups[0])
    assert np.mean((score(x) > 0.5) == (expected > 0)) > 0.97


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages(spark, tmp_path, empty):
    texts, at = ([], {}) if empty else made_up()
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k % 4 > 0), 0) for k in range(0, 120)]
    spark.createDataFrame([] if empty else labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) != empty
    encoder = plain_tokenizer(tokenizer_json(BYTE_LEVEL))
    text = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        text.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for k, ids in text.items():
        assert ids[-1] == 0
        if k not in at.values():
            assert encoder.decode(ids[:-1], skip_special_tokens=False) == texts[k]
    if not empty:
        assert not {k for k in text if k < 120 and k % 4 == 0}
        assert len(set(range(120)) - set(text) - set(range(0, 120, 4))) <= 2  # each group of copies loses all but one
        assert len({1, at["copy"]} & set(text)) == 1 and len({2, at["near"]} & set(text)) == 1
