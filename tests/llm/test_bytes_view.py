import numpy as np

from eventide.llm import bytes_view as bv
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.perplexity_rules import statistics


def alternating(n):
    """Two invented words of ``n`` letters whose polynomial hashes modulo a power of two are equal."""
    bits = [bin(k).count("1") % 2 for k in range(n)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def hashes(words):
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return bv.byte_hashes(data, ends - [len(w.encode()) for w in words], ends).tolist()


def test_hashes_tell_words_apart():
    words = [f"{a}{k}" for a in ("", "é", "word", "x" * 1030) for k in range(500)] + [*alternating(1024), *alternating(4096), "", "a", "a\0", "a\0\0", "\0", "a" * 8, "a" * 9]
    assert len(set(hashes(words))) == len(set(words))
    assert hashes(words[:9]) + hashes(words[9:]) == hashes(words)


def test_alternating_words_are_different_documents_and_lines(spark):
    one, two = alternating(1024)
    rows = near_duplicates(spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")).collect()
    assert all(r.kept for r in rows)
    data = np.frombuffer(f"{one}\n{two}\n{one}".encode(), np.uint8)
    assert statistics(data, np.array([0, len(data)]))[0].tolist() == [3, 3072, 0, 1, 0]
