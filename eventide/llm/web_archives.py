"""Write pages as WARC archives, one gzip member per record, and read them back in sequence."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import attach_groups, map_arrow, open_filesystem, read_table, spread, stored
from eventide.session import job_folder

#: An archive is closed once it has this many bytes; payloads below the second are always written in full.
ARCHIVE_BYTES, LEAST_REVISIT = 128 << 20, 100
#: Compressed bytes taken from an archive at a time.
STEP = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = quote(url or f"urn:page:{page_id}", safe="%:/?#[]@!$&'()*+,;=-._~")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = zlib.compressobj(6, wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is skipped."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record, decompressing only as far as the record at hand needs.

    Raises ValueError where an archive is cut short, a length is wrong or a digest doesn't match.
    """
    waiting = source.read(STEP)
    while waiting:
        member, data, needed, fields, body = zlib.decompressobj(31), bytearray(), None, {}, 0
        while not member.eof:
            waiting = waiting or source.read(STEP)
            if not waiting:
                raise ValueError("archive ends within a record")
            data += member.decompress(waiting)
            waiting = member.unused_data
            if needed is None and (end := data.find(b"\r\n\r\n")) >= 0:
                if not data.startswith(b"WARC/"):
                    raise ValueError("not a WARC record")
                fields, body = fields_of(bytes(data[:end])), end + 4
                needed = body + int(fields["content-length"]) + 4
        if needed != len(data) or data[-4:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} doesn't have the length it states")
        block = bytes(data[body:-4])
        if hashlib.sha256(block).hexdigest() != fields["warc-block-digest"].removeprefix("sha256:"):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        yield fields, block
        waiting = waiting or source.read(STEP)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) as records and return the archives: path and number of records.

    Of records with equal payloads of at least 100 bytes, the one with the smallest page_id is a
    response and the others revisit it. Null html is an empty payload and a null url gives the
    page's own name. page_id must be unique and not null; other columns are ignored. Archives of
    tasks that failed stay unlisted.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = stored(rows.select("page_id", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest")), "payload-digests")
    shared = digests.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    known = attach_groups(digests, shared, "digest", "n", "page_id", digests.count())
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        listed, out, size = [], None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    listed.append([f"{root}/{uuid.uuid4().hex}.warc.gz", 0])
                    out, size = filesystem.open_output_stream(listed[-1][0], compression=None), 0
                values = {c: batch[c][row].as_py() for c in batch.schema.names}
                data = record(**values, date=date)
                out.write(data)
                listed[-1][1] += 1
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in listed], pa.string()), pa.array([n for _, n in listed], pa.int64())], ["path", "records"])

    records = rows.join(known.select("page_id", "digest", refers), "page_id")
    return stored(records.mapInArrow(written, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives: page_id, url, html, payload_bytes, payload_digest, record_type, refers_to.

    ``html`` is null for a revisit. A response's payload is checked against its digest.
    """

    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def parsed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_filesystem(folder)
        kinds = {"page_id": pa.int64(), "url": pa.string(), "html": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
        for path in batch["path"].to_pylist():
            rows, held = [], 0
            with filesystem.open_input_stream(path, compression=None) as source:
                for fields, block in read_records(source):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest, full = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "response"
                    if full and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                    size = int(fields_of(head)["content-length"])
                    rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"], payload if full else None, size, digest, fields["warc-type"], number(fields.get("warc-refers-to"))))
                    held += len(payload)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))

    schema = "page_id long, url string, html binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return map_arrow(spread(archives), parsed, schema).withColumn("html", F.col("html").cast("string"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    folder = job_folder(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder).drop("url", "html")
