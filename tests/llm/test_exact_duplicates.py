import hashlib

import numpy as np

from eventide.llm import exact_duplicates as ed


def expected(rows):
    by_text = {}
    for i, t in rows:
        by_text.setdefault(t or "", []).append(i)
    return {i: (max(by_text[t or ""]), len(by_text[t or ""]), i == max(by_text[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keep_id string, n long")
    got = {r[0]: tuple(r[1:]) for r in ed.exact_duplicates(docs, **options).collect()}
    assert got == expected(rows)


def test_groups_equal_texts_with_nulls_and_long_texts(spark):
    long = "añb " * 5000
    rows = [(1, "a"), (2, None), (3, ""), (4, "a"), (5, "a "), (6, long), (7, long), (8, long + "x"), (9, "A"), (-4, "a"), (11, "\0")]
    check(spark, rows)
    check(spark, rows, chunk_bytes=777)


def test_colliding_fingerprints_are_told_apart_by_comparison(spark, monkeypatch):
    monkeypatch.setattr(ed, "_chunk_hashes", lambda batch: iter([batch_with_equal_hashes(batch)]))
    check(spark, [(1, "aa"), (2, "bb"), (3, "bb"), (4, "aa"), (5, "cc"), (6, "ccc")])


def batch_with_equal_hashes(batch):
    import pyarrow as pa

    zero = pa.array([0] * batch.num_rows, pa.int64())
    return pa.RecordBatch.from_arrays([batch["id"], batch["bytes"], batch["sha"], zero, zero], ["id", "bytes", "sha", "h0", "h1"])


def test_empty_table(spark):
    check(spark, [])


def test_fingerprints_combine():
    data = np.random.default_rng(1).integers(0, 256, 200_001).astype(np.uint8)
    for cut in (0, 1, 65_536, 150_000):
        assert ed.combine(ed.fingerprint(data[:cut]), ed.fingerprint(data[cut:]), len(data) - cut) == ed.fingerprint(data)
