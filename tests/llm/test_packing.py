import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.encoding import BYTE_LEVEL, plain_tokenizer, tokenizer_json
from eventide.llm.packing import pack, packed_sequences
from tests.llm.odd_texts import ODD_TEXTS
from tests.llm.test_token_files import ids_of


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_piece_is_packed_once_within_capacity(lengths):
    sequences = pack(lengths, 30)
    assert sorted(p for s in sequences for p in s) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in s) <= 30 for s in sequences)


def test_sequences_are_nearly_full():
    rng = random.Random(1)
    lengths = [min(2048, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000)]
    assert len(pack(lengths, 2048)) <= sum(lengths) / 2048 * 1.001 + 1


def test_two_pieces_replace_the_shortest():
    assert len(pack([6, 3, 2, 2], 10)) == 2 and sorted(map(len, pack([6, 3, 2, 2], 10))) == [1, 3]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_are_placed_whole(spark):
    definition = tokenizer_json(BYTE_LEVEL)
    tokenizer, rows = plain_tokenizer(definition), list(enumerate(ODD_TEXTS + ["ab c " * 64, "q " * 63]))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int")
    found, filled = defaultdict(list), defaultdict(list)
    for r in packed_sequences(docs, definition, capacity=64).collect():
        found[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for doc_id, text in rows:
        ids, start = ids_of(tokenizer, text), 0
        pieces = sorted(found[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 4 // 64)))
        for r in pieces:
            assert r.start == start and (r.length == 64 or r.piece == 0) and r.ids == ids[4 * start : 4 * (start + r.length)]
            start += r.length
        assert start == len(ids) // 4
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json(BYTE_LEVEL)).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_places_do_not_depend_on_the_order_of_rows(spark):
    """A task that runs again after a lost executor may get its rows in another order."""
    docs = spark.createDataFrame([(i, "ab c " * (i % 40)) for i in range(300)], "doc_id long, text string")
    places = [sorted(tuple(r) for r in packed_sequences(d, tokenizer_json(BYTE_LEVEL), capacity=64).drop("ids").collect()) for d in (docs, docs.orderBy("text").repartition(5))]
    assert places[0] == places[1]
