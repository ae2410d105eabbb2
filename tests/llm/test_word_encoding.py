import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import word_encoding as we
from eventide.llm.encoding import WORD_LEVEL, plain_tokenizer, tokenizer_json
from eventide.llm.lexicon import Lexicon, compile_words
from tests.llm.odd_texts import ODD_TEXTS

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(1)
    words = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 7))): [rng.randrange(9) for _ in range(rng.randrange(1, 4))] for _ in range(400)}
    (tmp_path / "lexicon").write_bytes(compile_words(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    asked = list(words) + [b"", b"d", b"abcabcabc", b"abcd"] + [bytes(rng.choice(b"abc") for _ in range(5)) for _ in range(200)]
    assert lexicon.find(asked) == [np.array(words[w], "<u4").tobytes() if w in words else None for w in asked]


def test_lexicon_shares_suffixes(tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_words({a + b"ation": [1] for a in (b"n", b"st", b"rot")}))
    assert len(Lexicon(str(tmp_path / "lexicon")).ends) == 9  # the start, what is left of rotation after each letter, and none more


@needs_tokenizer
@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40))
def test_any_text_is_encoded_as_by_the_library(text):
    definition = tokenizer_json(WORD_LEVEL)
    encoder = _shared.setdefault("encoder", None) or _shared.update(encoder=we.WordEncoder(definition, None)) or _shared["encoder"]
    tokenizer = _shared.setdefault("tokenizer", plain_tokenizer(definition))
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


_shared: dict = {}


@needs_tokenizer
def test_texts_round_trip_through_the_lexicon(spark, monkeypatch):
    monkeypatch.setattr(we, "REMEMBERED", 20)
    monkeypatch.setattr(we, "TOGETHER", 7)
    definition = tokenizer_json(WORD_LEVEL)
    tokenizer = plain_tokenizer(definition)
    rows = list(enumerate(ODD_TEXTS + ["The cats' CATS, cat's!", "a" * 5000, "ab" * 4000, "ÀÉÎ" * 300]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    for r in we.encoded_texts(docs, definition, lexicon_words=30).collect():
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, rows[r.doc_id]
        assert r.decoded.decode() == tokenizer.decode(ids, skip_special_tokens=False)


@needs_tokenizer
def test_empty_table(spark):
    assert we.encoded_texts(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(WORD_LEVEL)).collect() == []


def test_frequent_words_are_the_most_frequent(spark):
    """Invented words, the k-th of them k times: those chosen are the last ones, and never too many."""
    docs = spark.createDataFrame([(" ".join(f"W{k}," for k in range(1, 60) for _ in range(k)),), (None,), ("",)], "text string")
    for most in (1, 20, 1000):
        words = we.frequent_words(docs, "text", most)
        assert len(words) <= most and set(words) == {f"w{k}" for k in range(60 - len(words), 60)}
    assert len(words) == 59 and len(we.frequent_words(docs, "text", 20)) > 12
