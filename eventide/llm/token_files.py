"""Token files: frequency-ranked ids in byte-aligned variable-length code with separate control bytes.

A file is a row of blocks. A block holds, little-endian: the counts of documents, tokens,
distinct ids and data bytes (4 x int64); the documents' ids and their ends in tokens (int64);
the token ids by falling frequency (uint32); control bytes, each with the lengths of four
values (two bits: length - 1, the first value lowest); and the values' bytes, lowest first. A
value is a token's place in the frequency order, so the most frequent ids take one byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import BYTE_LEVEL, TextEncoder, tokenizer_json
from eventide.llm.shared import map_arrow, open_filesystem, read_table, spread, stored
from eventide.session import job_folder

#: Tokens after which a block is closed; a longer document fills a block of its own.
BLOCK_TOKENS = 2_000_000
#: For each control byte, the lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(doc_ids: list[int], texts: list[bytes]) -> bytes:
    """One block from documents' ids and their token ids (uint32 bytes)."""
    tokens = np.frombuffer(b"".join(texts), np.uint32)
    counts = np.bincount(tokens) if len(tokens) else np.zeros(0, np.int64)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    values = rank[tokens]
    length = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = length - 1
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    used = np.arange(4) < length[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    ends = np.cumsum([len(t) // 4 for t in texts])
    parts = (np.array([len(texts), len(values), len(by_rank), len(data)]), np.array(doc_ids), ends)
    return b"".join([*(p.astype("<i8").tobytes() for p in parts), by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' ids, their ends in tokens, and all token ids of a block."""
    n_docs, n_tokens, n_ids, n_data = np.frombuffer(block, "<i8", 4).tolist()
    at = 32
    doc_ids = np.frombuffer(block, "<i8", n_docs, at)
    ends = np.frombuffer(block, "<i8", n_docs, at + 8 * n_docs)
    at += 16 * n_docs
    by_rank = np.frombuffer(block, "<u4", n_ids, at)
    at += 4 * n_ids
    n_control = -(-n_tokens // 4)
    length = LENGTHS[np.frombuffer(block, np.uint8, n_control, at)].ravel()[:n_tokens]
    data = np.append(np.frombuffer(block, np.uint8, n_data, at + n_control), np.zeros(3, np.uint8))
    first = np.cumsum(length) - length
    values = data[first].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        longer = np.flatnonzero(length > k)
        values[longer] |= data[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return doc_ids, ends, by_rank[values] if n_ids else values


def write_tokens(docs: DataFrame, definition: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode whole texts in ascending id order, each followed by ``end_id``, into files under ``folder``.

    Returns the written blocks: path, place and size in the file, tokens before the block. A
    null text counts as empty and gives ``end_id`` alone. Ids must be unique and not null;
    other columns are ignored. ``folder`` must be one that all executors share. Files of tasks
    that failed stay unlisted.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder.shared(definition), end_id.to_bytes(4, "little")
        filesystem, root = open_filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        path, at, listed = f"{root}/{uuid.uuid4().hex}.tokens", 0, []
        ids: list[int] = []
        texts: list[bytes] = []
        with filesystem.open_output_stream(path) as out:

            def close_block() -> None:
                nonlocal at
                block = encode_block(ids, texts)
                out.write(block)
                listed.append((path, at, len(block), ids[0], sum(map(len, texts)) // 4))
                at += len(block)
                ids.clear(), texts.clear()

            held = 0
            for batch in batches:
                for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                    ids.append(doc_id)
                    texts.append(encoder.encode(text.as_py()) + end)
                    held += len(texts[-1]) // 4
                    if held >= BLOCK_TOKENS:
                        close_block()
                        held = 0
            if ids:
                close_block()
        columns = [pa.array([row[k] for row in listed], kind) for k, kind in enumerate([pa.string(), *[pa.int64()] * 4])]
        yield pa.RecordBatch.from_arrays(columns, ["path", "at", "size", "first_id", "tokens"])

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    blocks = stored(ordered.mapInArrow(written, "path string, at long, size long, first_id long, tokens long"), "token-blocks")
    # One row per block of two million tokens: few enough for a running total.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(blocks: DataFrame, folder: str) -> DataFrame:
    """Documents of written blocks: doc_id, start (tokens of all documents before it), n_tokens, ids (uint32 bytes)."""

    def decoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_filesystem(folder)
        for row in batch.to_pylist():
            with filesystem.open_input_file(row["path"]) as source:
                source.seek(row["at"])
                doc_ids, ends, tokens = decode_block(source.read(row["size"]))
            starts = np.append(0, ends[:-1])
            data = tokens.astype("<u4").tobytes()
            for a in range(0, len(doc_ids), 1000):
                part = slice(a, a + 1000)
                ids = pa.array([data[4 * s : 4 * e] for s, e in zip(starts[part].tolist(), ends[part].tolist())], pa.binary())
                columns = [pa.array(doc_ids[part]), pa.array(starts[part] + row["before"]), pa.array(ends[part] - starts[part]), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return map_arrow(spread(blocks), decoded, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    folder = job_folder(spark, "tokens")
    blocks = write_tokens(read_table(spark, data_dir, "documents"), tokenizer_json(BYTE_LEVEL, tokenizers), folder)
    return read_tokens(blocks, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
