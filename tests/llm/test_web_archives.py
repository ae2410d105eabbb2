import gzip
import hashlib
import io

import pytest

from eventide.llm import web_archives as wa

#: Invented pages: equal, short, empty, long and odd payloads and addresses.
PAGES = [
    (5, "http://a.example/ä b\r\nX: 1", "<p>" + "same " * 40), (3, None, "<p>" + "same " * 40), (9, "http://a.example/", "<p>" + "same " * 40),
    (1, "u", "short"), (2, "u", "short"), (4, "", None), (6, None, ""), (7, "v", "é\r\n\r\n" * 60_000), (8, "w", "WARC/1.1\r\n\r\n" * 9), (10, "w", "x" * 99), (11, "w", "x" * 99), (12, "w", "y" * 100), (13, "w", "y" * 100),
]


@pytest.mark.parametrize("archive", [1, 128 << 20])
def test_pages_round_trip(spark, tmp_path, monkeypatch, archive):
    monkeypatch.setattr(wa, "ARCHIVE_BYTES", archive)
    monkeypatch.setattr(wa, "STEP", 1000)
    docs = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    archives = wa.write_archives(docs, str(tmp_path))
    assert archives.agg({"records": "sum"}).first()[0] == len(PAGES)
    first = {}
    for page_id, _, html in sorted(PAGES, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    for r in wa.read_archives(archives, str(tmp_path)).collect():
        html = next(p[2] for p in PAGES if p[0] == r.page_id) or ""
        data, refers = html.encode(), first[html] if len(html.encode()) >= 100 and first[html] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), refers)
        assert r.record_type == ("revisit" if refers else "response") and r.html == (None if refers else html)


def test_each_record_is_a_gzip_member():
    data = wa.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert gzip.decompress(data).endswith(b"abc\r\n\r\n")
    assert len(list(wa.read_records(io.BytesIO(data * 3)))) == 3


def test_damage_is_reported():
    whole = gzip.decompress(wa.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2026-01-01T00:00:00Z"))
    for bad in (whole.replace(b"abc", b"abd"), whole.replace(b"abc", b"ab"), whole[5:]):
        with pytest.raises(ValueError):
            list(wa.read_records(io.BytesIO(gzip.compress(bad))))
    with pytest.raises(ValueError):
        list(wa.read_records(io.BytesIO(gzip.compress(whole)[:-20])))
    assert list(wa.read_records(io.BytesIO(b""))) == []


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_archives(wa.write_archives(pages, str(tmp_path)), str(tmp_path)).collect() == []
