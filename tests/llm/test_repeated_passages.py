import hashlib
import random

import numpy as np
import pytest

from eventide.llm import repeated_passages as rp


def brute_force(rows, window):
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        for p in range(len(data) - window + 1):
            seen.setdefault(data[p : p + window], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - window + 1):
            if seen[data[p : p + window]] < i:
                gone[p : p + window] = [True] * window
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents():
    """Invented texts with copies, shared passages of many lengths, runs of one letter and null bytes."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeñ ") for _ in range(rng.randrange(1, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (5, 12, 12, 14, 30, 80)]
    rows = []
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(0, 30))) for _ in range(3)]
        rows.append(parts[0] + rng.choice(shared) + parts[1] + rng.choice(shared)[rng.randrange(9) :] + parts[2])
    rows += [None, "", "short", rows[0], rows[0], rows[1] + "!", "a" * 500, "b" + "a" * 300, "xy" * 200, "\0" * 90, "\0" * 120 + "c", "y" * 49, "y" * 49, "z" * 50, "z" * 50]
    return list(zip(rng.sample(range(-5, 2000), len(rows)), rows))


@pytest.mark.parametrize("frequent,block,part", [(200, 2 << 20, 1 << 20), (3, 3000, 2000)])
def test_removed_bytes_match_all_windows(spark, monkeypatch, frequent, block, part):
    for name, value in (("FREQUENT", frequent), ("BLOCK_BYTES", block), ("SLICE_BYTES", block // 3), ("SORTED_BYTES", part)):
        monkeypatch.setattr(rp, name, value)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, n long")
    got = {r[0]: tuple(r[1:]) for r in rp.repeated_passages(docs).collect()}
    assert got == brute_force(rows, 50)


def test_a_passage_repeated_in_its_own_document(spark):
    """Made-up texts: the second document has a piece twice, of which the first document holds a part."""
    rng = random.Random(1)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    held, around = letters(55), letters(30)
    rows = [(1, letters(40) + held + letters(40)), (2, (around + held + around + "#") * 2), (3, letters(100))]
    got = {r[0]: tuple(r[1:]) for r in rp.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows, 50) and got[2][1:3] == (110, 2)


def test_patterned_pieces_are_told_apart():
    """Two made-up words in the order of the Thue-Morse sequence and its opposite, which sums of powers can't tell apart."""
    words = ["ggaeihgehfjdicecbjeijcebb fhi" + c for c in "AB"]
    texts = ["".join(words[bin(k).count("1") % 2 ^ flip] for k in range(1 << 11)).encode() for flip in (0, 1)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.array([0, len(texts[0]), 2 * len(texts[0])])
    pieces = rp._Pieces(data, offsets, np.ones(1, np.uint8), 50)  # both texts have one anchor, and so one piece
    assert len(pieces.first) == len(pieces.merged) == 2


def test_cleaned_documents_keep_their_columns(spark):
    passage = "the same made-up passage, which is longer than fifty bytes in all"
    docs = spark.createDataFrame([(1, passage, 0, None), (2, "ö" + passage + "ü", 0, "s"), (3, None, 0, "s")], "doc_id long, text string, n_chars long, body string")
    got = rp.without_repeated_passages(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, passage, len(passage), None), (2, "öü", 2, "s"), (3, None, None, "s")}


def test_empty_table(spark):
    assert rp.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
