"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import FOLD, byte_hashes, mixed, slices, text_bytes, words
from eventide.llm.shared import attach_groups, components, map_arrow, read_table, stored

#: Each permutation gives two signature values, its minimum and its maximum. Thirty bands of five
#: values miss a pair of similarity 0.8 about once in 150,000 times, and more similar ones less.
PERMUTATIONS, BANDS, BAND_ROWS = 75, 30, 5
_random = np.random.default_rng(11)
_FACTOR = (_random.integers(0, 2**31, PERMUTATIONS) * 2 + 1).astype(np.uint32)[:, None]
_SHIFT = _random.integers(0, 2**32, PERMUTATIONS).astype(np.uint32)[:, None]
_MISSING = np.uint64(0x7F4A7C159E3779B9)

#: Shingles and documents that one comparison task holds for each of the two blocks it compares.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 2000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle."""
    starts, ends, text = words(data, offsets)
    h = byte_hashes(FOLD[data], starts, ends)
    out, whole = h.copy(), np.ones(len(h), bool)
    for k in range(1, width):
        follows = np.zeros(len(h), bool)
        follows[:-k] = text[k:] == text[:-k]
        following = np.full(len(h), _MISSING)
        following[:-k] = np.where(follows[:-k], h[k:], _MISSING)
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + following)
        whole &= follows
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        full = out[a:b][whole[a:b]]
        sets.append(np.unique(full if len(full) else out[a : a + (b > a)]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the shingles under every permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = [], []
    for start in range(0, len(values), 4096):
        permuted = _FACTOR * values[None, start : start + 4096] + _SHIFT
        low.append(permuted.min(1))
        high.append(permuted.max(1))
    return np.concatenate([np.min(low, 0), np.max(high, 0)])


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and signature; the values of a band come from different permutations."""
    rows = signatures.astype(np.uint64).reshape(-1, BAND_ROWS, BANDS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """For each set similar to another one, directly or over others: its id and its group's smallest id."""
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    columns = np.cumsum(times > 1)[column[shared]] - 1
    row = row[shared]
    order = np.argsort(columns, kind="stable")
    row, columns = row[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        holds = np.zeros((len(sets), min(4096, int(columns[-1]) + 1 - start)), np.float32)
        holds[row[a:b], columns[a:b] - start] = 1
        common += holds @ holds.T
    linked = np.empty(common.shape, bool)
    strips = [slice(k, k + 256) for k in range(0, len(sets), 256)]  # wider numbers for a few rows at a time
    for rows in strips:
        both = common[rows].astype(np.int64)
        linked[rows] = 100 * both >= percent * (sizes[rows, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    root = ids.copy()
    while True:
        lowest = np.concatenate([np.where(linked[rows], root[None, :], np.iinfo(np.int64).max).min(1) for rows in strips])
        if (lowest == root).all():
            break
        root = lowest
    return zip(ids[root != ids].tolist(), root[root != ids].tolist())


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per input row: ``id_col``, n_shingles, component_id (smallest id that can be
    reached over links, itself included), kept (whether it is that one). A-Z count as a-z. Null
    texts and texts without words have an empty set and link with nothing. Ids must be unique
    and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def described(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        sizes, prints, keys = [], [], []
        for a, b in slices(offsets):
            for s in shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle_words):
                sizes.append(len(s))
                prints.append(f"{len(s)}:{mixed(s).sum():x}:{np.bitwise_xor.reduce(s):x}" if len(s) else None)
                keys.append(signature(s) if len(s) else np.zeros(2 * PERMUTATIONS, np.uint32))
        places = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        bands = pa.ListArray.from_arrays(places, pa.array(band_keys(np.array(keys)).ravel()))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.string()), bands], ["id", "n_shingles", "print", "bands"])

    prints = stored(map_arrow(texts, described, "id long, n_shingles long, print string, bands array<long>"), "signatures")
    total = prints.count()

    # Documents with the same set are one; only the smallest id of each set goes on.
    groups = stored(prints.where("print is not null").groupBy("print").agg(F.min("id").alias("head"), F.count("*").alias("n")), "sets")
    heads = prints.join(groups.select(F.col("head").alias("id")), "id", "left_semi")
    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    edges = attach_groups(banded, shared, "band", "n", "id", total).where("hub is not null").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = stored(components(stored(edges.distinct(), "candidates")), "clusters")

    confirmed = _confirmed(texts, prints, clusters, shingle_words, percent)
    joined = components(stored(confirmed, "links")).withColumnRenamed("node", "head")
    groups = groups.join(joined, "head", "left").select("print", "n", F.coalesce("component", "head").alias("component_id"))
    out = attach_groups(prints.select("id", "n_shingles", "print"), groups, "print", "n", "id", total)
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def comparison_places(clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The comparisons (component, level, low, high) that each cluster member ``id`` takes part in.

    A cluster with many shingles or documents is cut into blocks that meet two at a time, and
    only members of about the same set size meet: sets that differ by more than a quarter
    can't be similar enough. ``sizes`` has n_shingles of each ``node``.
    """
    members = clusters.join(sizes, "node")
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    members = members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component").withColumn("block", F.pmod(F.hash("node"), "blocks"))
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9).cast("int")
    levels = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array(level - 1, level))
    return (
        members.withColumn("level", F.explode(levels))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("node").alias("id"), "component", "level", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _confirmed(texts: DataFrame, prints: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges (a, b) between cluster members that are similar by their full sets."""

    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        found = [s.tobytes() for a, b in slices(offsets) for s in shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle_words)]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.binary())], ["id", "shingles"])

    places = comparison_places(clusters, prints.select(F.col("id").alias("node"), "n_shingles"), percent)
    wanted = texts.join(clusters.select(F.col("node").alias("id")), "id")

    def compared(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        pairs = list(links(group["id"].to_numpy(), found, percent)) if len(found) > 1 else []
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    held = map_arrow(wanted, sets, "id long, shingles binary").join(places, "id")
    return held.groupBy("component", "level", "low", "high").applyInArrow(compared, "a long, b long")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns.

    Documents without words, null texts among them, are nobody's copies and all stay.
    """
    gone = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
