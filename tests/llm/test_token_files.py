import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import token_files as tf
from eventide.llm.encoding import BYTE_LEVEL, TextEncoder, plain_tokenizer, tokenizer_json
from tests.llm.odd_texts import ODD_TEXTS

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()


def test_encoder_gives_the_library_ids(monkeypatch):
    monkeypatch.setattr("eventide.llm.encoding.REMEMBERED", 5)
    definition = tokenizer_json(BYTE_LEVEL)
    tokenizer, encoder = plain_tokenizer(definition), TextEncoder(definition)
    for text in filter(None, ODD_TEXTS * 2):
        assert encoder.encode(text) == ids_of(tokenizer, text)[:-4], repr(text)


def test_the_library_is_asked_once_for_a_word(monkeypatch):
    """Marks around a word and line ends before it don't make it a new one."""
    asked, word = [], TextEncoder._word
    monkeypatch.setattr(TextEncoder, "_word", lambda self, text: asked.append(text) or word(self, text))
    definition = tokenizer_json(BYTE_LEVEL)
    tokenizer, encoder = plain_tokenizer(definition), TextEncoder(definition)
    for text in ["The été fox, the fox. The\nfox: (fox)\nfox; été!", "A (fox) fox.\nfox"]:
        assert encoder.encode(text) == ids_of(tokenizer, text)[:-4], repr(text)
    assert asked.count("Ġfox") == 1 and asked.count("fox") == 1 and asked.count("ĠÃ©tÃ©") == 1
    for text in ["A fox.\n\nThe fox\n sat\n", "a \nfox fox\n\n fox", "fox\n", "\nfox\n\tfox"]:
        assert encoder.encode(text) == ids_of(tokenizer, text)[:-4], repr(text)


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for most in (1, 3, 300, 70_000, 2**31):
        texts = [rng.integers(0, most, n).astype("<u4").tobytes() for n in (1, 0, 5, 1000)]
        if most > 1e9:
            texts = [(np.frombuffer(t, "<u4") % 5).astype("<u4").tobytes() for t in texts]
        doc_ids, ends, tokens = tf.decode_block(tf.encode_block([4, 5, 7, -1], texts))
        assert doc_ids.tolist() == [4, 5, 7, -1] and ends.tolist() == [1, 1, 6, 1006]
        assert tokens.astype("<u4").tobytes() == b"".join(texts)


def test_files_hold_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_TOKENS", 50)
    rows = [(i * 37 % 101 - 9, t, "x") for i, t in enumerate(ODD_TEXTS)]
    definition = tokenizer_json(BYTE_LEVEL)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for folder in (str(tmp_path / "a"), f"file://{tmp_path}/b"):
        found = tf.read_tokens(tf.write_tokens(docs, definition, folder), folder).withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
        tokenizer, start = plain_tokenizer(definition), 0
        for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
            ids = ids_of(tokenizer, text)
            assert (row.doc_id, row.start, row.n_tokens, row.crc) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
            start += len(ids) // 4


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.read_tokens(tf.write_tokens(docs, tokenizer_json(BYTE_LEVEL), str(tmp_path)), str(tmp_path)).collect() == []
