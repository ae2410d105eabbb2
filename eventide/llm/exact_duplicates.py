"""Exact deduplication by composable polynomial fingerprints, confirmed by comparing the texts chunk by chunk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import text_bytes
from eventide.llm.shared import attach_groups, map_arrow, read_table, stored

#: Two primes below 2**40: a byte times a power fits 48 bits, so 65,536 of them sum in 64 bits.
PRIMES = (1_099_511_627_689, 1_099_511_627_609)
BASES = (733_007_751_841, 518_406_294_389)
STEP = 1 << 16


def _power_table(base: int, prime: int) -> np.ndarray:
    """Powers base**(STEP-1) down to base**0, so that a span of n bytes uses the last n."""
    out, value = np.empty(STEP, np.uint64), 1
    for i in range(STEP - 1, -1, -1):
        out[i], value = value, value * base % prime
    return out


_tables: list[np.ndarray] = []


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int) -> tuple[int, ...]:
    """Fingerprint of two byte strings joined, from those of its parts and the length of the second."""
    return tuple((a * pow(x, right_length, p) + b) % p for a, b, x, p in zip(left, right, BASES, PRIMES))


def fingerprint(data: np.ndarray) -> tuple[int, ...]:
    """Polynomial fingerprint of bytes: the hash of sum(byte * base**(bytes after it)) modulo each prime."""
    if not _tables:
        _tables.extend(_power_table(b, p) for b, p in zip(BASES, PRIMES))
    out = (0,) * len(PRIMES)
    for start in range(0, len(data), STEP):
        part = data[start : start + STEP].astype(np.uint64)
        piece = tuple(int(np.dot(part, t[STEP - len(part) :])) % p for t, p in zip(_tables, PRIMES))
        out = combine(out, piece, len(part)) if start else piece
    return out


def _chunk_hashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Each chunk's fingerprint, already shifted by the bytes that follow it in its text."""
    data, offsets = text_bytes(batch["chunk"])
    shifted = [
        tuple(h * pow(x, after, p) % p for h, x, p in zip(fingerprint(data[a:b]), BASES, PRIMES))
        for a, b, after in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch["after"].to_pylist())
    ]
    columns = [pa.array([h[k] for h in shifted], pa.int64()) for k in range(len(PRIMES))]
    yield pa.RecordBatch.from_arrays([batch["id"], batch["bytes"], batch["sha"], *columns], ["id", "bytes", "sha", "h0", "h1"])


def chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Rows (id, bytes, sha, part, after, chunk) that cut (id, body) into chunks; an empty body is one empty chunk."""
    count = F.greatest(F.lit(1), F.ceil(F.col("bytes") / chunk_bytes))
    return (
        texts.withColumn("bytes", F.octet_length("body").cast("long"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))))
        .withColumn("after", F.greatest(F.lit(0), F.col("bytes") - (F.col("part") + 1) * F.lit(chunk_bytes)).cast("long"))
        .withColumn("chunk", F.substring("body", F.col("part") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .drop("body")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 4 << 20) -> DataFrame:
    """Group rows whose texts are identical byte for byte; the row with the largest id of a group stays.

    Returns one row per input row: ``id_col``, keep_id, group_size, kept, text_sha256. A null
    text counts as empty, and empty texts equal each other. Ids must be unique and not null;
    other columns are ignored. Texts longer than ``chunk_bytes`` are fingerprinted in chunks
    by several tasks at once and the chunk hashes added up.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    described = texts.withColumn("sha", F.sha2("body", 256))
    whole = chunks(described.where(F.octet_length("body") <= chunk_bytes), chunk_bytes)
    huge = chunks(described.where(F.octet_length("body") > chunk_bytes), chunk_bytes).repartition("id", "part")
    schema = "id long, bytes long, sha string, h0 long, h1 long"
    summed = [F.pmod(F.sum(F.col(f"h{k}").cast("decimal(38,0)")), F.lit(p)).cast("long").alias(f"h{k}") for k, p in enumerate(PRIMES)]
    prints = map_arrow(whole, _chunk_hashes, schema).union(map_arrow(huge, _chunk_hashes, schema).groupBy("id", "bytes", "sha").agg(*summed))
    prints = stored(prints.select("id", "sha", F.concat_ws(":", "bytes", "h0", "h1").alias("print")), "fingerprints")

    total = prints.count()
    groups = prints.groupBy("print").agg(F.max("id").alias("head"), F.count("*").alias("n"))
    grouped = stored(attach_groups(prints, groups.where("n > 1"), "print", "n", "id", total), "groups")

    # Members of a group are compared with its head. A head meets many members, so it is repeated once per 10,000.
    members = grouped.where("head <> id").select("id", "head", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / 10_000)).alias("salt"))
    heads = grouped.where("head = id").select("head", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / 10_000) - 1)).alias("salt"))
    left = chunks(texts.join(members, "id"), chunk_bytes)
    right = chunks(texts.join(heads, texts["id"] == heads["head"]).drop("head"), chunk_bytes)
    right = right.select(F.col("id").alias("head"), "salt", "part", F.col("chunk").alias("head_chunk"))
    same = left.join(right, ["head", "salt", "part"]).groupBy("id").agg(F.min(F.col("chunk") == F.col("head_chunk")).alias("same"))
    unequal = same.where(~F.col("same")).select(F.col("id").alias("odd"))

    # A text that shares its head's fingerprint but not its bytes is regrouped by its digest.
    checked = grouped.join(unequal, grouped["id"] == unequal["odd"], "left")
    key = F.when(F.col("odd").isNotNull(), F.concat_ws(":", "print", "sha")).when(F.col("head").isNotNull(), F.col("print"))
    checked = stored(checked.select("id", "sha", key.alias("class")), "classes")
    sizes = checked.where("class is not null").groupBy("class").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    out = attach_groups(checked, sizes, "class", "group_size", "id", total)
    keep = F.coalesce("keep_id", "id")
    return out.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, that with the largest id, with all its columns.

    Null equals empty here, so that one document without text stays.
    """
    gone = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
