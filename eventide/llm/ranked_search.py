"""Ranked search over an inverted index in shards, by block-max MaxScore.

Every shard holds the postings of some documents in one table row: per term a list of documents and
occurrences in the fewest bytes that fit, cut into blocks whose best impact is known. A query reads
its strongest lists in full until the weaker ones together can't lift a new document to the best
``k``; blocks of those are unpacked only where a document found so far could still get there. Tasks
keep their best documents from shard to shard, and the best of all tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes_view import FOLD, byte_hashes, slices, text_bytes, words
from eventide.llm.shared import map_arrow, read_table, stored

#: Terms are runs of digits, letters and all characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True

#: Bytes of text in a shard (a longer document has its own), postings in a block, queries searched at a time.
SHARD_BYTES, BLOCK, QUERY_BLOCK = 1 << 24, 64, 5000

_WIDTHS = (np.uint8, np.uint16, np.uint32)
_ARRAYS = {"ids": np.int64, "terms": np.uint64, "sizes": np.uint32, "bases": np.uint32, "peaks": np.uint32}
_PACKED = [f"{kind}{k}" for kind in ("gaps", "times") for k in range(3)]
_SHARD_FIELDS = [*_ARRAYS, "widths", *_PACKED]


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every term, A-Z as a-z."""
    starts, ends, text = words(data, offsets, TERM)
    return byte_hashes(FOLD[data], starts, ends), text


def impact(times: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What one occurrence of a term in a query adds for each unit of its weight."""
    spread = 75 + 25 * length * documents // max(total, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * spread)


def _packed(values: np.ndarray, head: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Each list's values at the width that its largest needs: widths, and the bytes of the three widths."""
    width = np.searchsorted([1 << 8, 1 << 16], np.maximum.reduceat(values, head), "right").astype(np.uint8)
    own = np.repeat(width, sizes)
    return width, [values[own == k].astype(kind).tobytes() for k, kind in enumerate(_WIDTHS)]


def shard(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, docs: np.ndarray, documents: int, total: int) -> dict:
    """The index row of documents ``ids`` from their ``terms`` in order of ``docs`` (numbers within the shard)."""
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])))
    times = np.diff(np.append(first, len(terms)))
    terms, docs = terms[first], docs[first]
    head = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    sizes = np.diff(np.append(head, len(terms)))
    block = np.flatnonzero((np.arange(len(terms)) - np.repeat(head, sizes)) % BLOCK == 0)
    gap_widths, gaps = _packed(docs - np.repeat(docs[block], np.diff(np.append(block, len(terms)))), head, sizes)
    time_widths, counts = _packed(times, head, sizes)
    peaks = np.maximum.reduceat(impact(times, lengths[docs], documents, total), block)
    values = {"ids": ids, "terms": terms[head], "sizes": sizes, "bases": docs[block], "peaks": peaks}
    row = {name: values[name].astype(kind).tobytes() for name, kind in _ARRAYS.items()}
    return row | {"widths": (gap_widths * 3 + time_widths).tobytes()} | dict(zip(_PACKED, gaps + counts)) | {"lengths": lengths.astype(np.int64).tobytes()}


class Shard:
    """A shard's row as arrays, its lists still packed."""

    def __init__(self, row: dict, documents: int, total: int):
        self.corpus = documents, total
        self.ids, self.terms, self.sizes, self.bases, self.peaks = (np.frombuffer(row[n], k) for n, k in _ARRAYS.items())
        self.lengths, self.sizes = np.frombuffer(row["lengths"], np.int64), self.sizes.astype(np.int64)
        widths = np.frombuffer(row["widths"], np.uint8)
        self.blocks = np.concatenate([[0], np.cumsum(-(-self.sizes // BLOCK))])
        self.packed = []
        for kind, width in (("gaps", widths // 3), ("times", widths % 3)):
            starts = np.zeros(len(width), np.int64)
            for k in range(3):
                size = np.where(width == k, self.sizes, 0)
                starts += np.where(width == k, np.cumsum(size) - size, 0)
            self.packed.append((width, starts, [np.frombuffer(row[f"{kind}{k}"], _WIDTHS[k]) for k in range(3)]))

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The list of each term, -1 where the shard has none."""
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[place] == terms, place, -1)

    def unpacked(self, own: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a list, or of some of its blocks."""
        size, base = int(self.sizes[own]), self.bases[self.blocks[own] : self.blocks[own + 1]].astype(np.int64)
        if blocks is None:
            at = np.arange(size)
        else:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < size]
        gaps, times = (parts[width[own]][starts[own] + at].astype(np.int64) for width, starts, parts in self.packed)
        docs = base[at // BLOCK] + gaps
        return docs, impact(times, self.lengths[docs], *self.corpus)

    def best(self, lists: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of all that may be among the best ``k``; scores under ``least`` may be missing."""
        peaks = np.array([self.peaks[self.blocks[t] : self.blocks[t + 1]].max() for t in lists.tolist()], np.int64)
        order = np.argsort(-weights * peaks, kind="stable")
        lists, weights = lists[order].tolist(), weights[order].tolist()
        rest = np.append(np.cumsum((peaks[order] * weights)[::-1])[::-1], 0)  # what each list and those after it can add
        scores, essential = np.zeros(len(self.ids), np.int64), 0
        while essential < len(lists) and rest[essential] >= max(least, 1):
            docs, values = self.unpacked(lists[essential])
            scores[docs] += weights[essential] * values
            essential += 1
            if np.count_nonzero(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores)
        for j in range(essential, len(lists)):
            own, bases = lists[j], self.bases[self.blocks[lists[j]] : self.blocks[lists[j] + 1]]
            block = np.searchsorted(bases, found, "right") - 1
            peak = np.where(block >= 0, self.peaks[self.blocks[own] + np.maximum(block, 0)], 0).astype(np.int64)
            able = scores[found] + weights[j] * peak + rest[j + 1] >= least
            found, block = found[able], block[able]
            docs, values = self.unpacked(own, np.unique(block[block >= 0]))
            hit = np.isin(docs, found)
            scores[docs[hit]] += weights[j] * values[hit]
        return found, scores[found]


@dataclass(frozen=True)
class Index:
    """A stored index: its shards, the documents that hold a term, and all their terms."""

    shards: DataFrame
    documents: int
    total: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index every whole text; null and texts without terms are never found. Ids are long, unique and not null."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measured(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        inside = TERM[data]
        inside[1:] &= ~TERM[data[:-1]]  # where a term begins
        begins = offsets[:-1][np.diff(offsets) > 0]
        inside[begins] = TERM[data[begins]]
        n = np.diff(np.concatenate([[0], np.cumsum(inside)])[offsets])
        yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(n)]), pa.array([int(n.sum())])], ["documents", "total"])

    sizes = map_arrow(texts.select("text"), measured, "documents long, total long").agg(F.sum("documents"), F.sum("total")).first()
    documents, total = (int(x or 0) for x in sizes)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, count = [], 0, 0

        def closed() -> pa.RecordBatch:
            ids, lengths, terms, numbers = (np.concatenate(x) for x in zip(*held))
            row = shard(ids, lengths, terms, numbers, documents, total)
            return pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in row.values()], list(row))

        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["id"].to_numpy()
            for a, b in slices(offsets):
                terms, text = terms_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if not len(terms):
                    continue
                length = np.bincount(text, minlength=b - a)
                some = np.flatnonzero(length)
                number = np.cumsum(length > 0) - 1 + count
                held.append((ids[a:b][some], length[some], terms, number[text]))
                size, count = size + int(offsets[b] - offsets[a]), count + len(some)
                if size >= SHARD_BYTES:
                    yield closed()
                    held, size, count = [], 0, 0
        if held:
            yield closed()

    schema = ", ".join(f"{c} binary" for c in [*_SHARD_FIELDS, "lengths"])
    return Index(stored(texts.mapInArrow(indexed, schema), "search-index", "zstd"), documents, total)


def _holding(shards: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Number of documents that hold each of the sorted ``terms``."""

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(terms), np.int64)
        for own, sizes in zip(batch["terms"], batch["sizes"]):
            own, sizes = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(sizes.as_py(), np.uint32)
            place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
            n += np.where(own[place] == terms, sizes[place], 0)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in map_arrow(shards.select("terms", "sizes"), counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _searched(index: Index, texts: list[str | None], first: int, k: int) -> DataFrame:
    """The best documents that each task finds for the queries ``texts``, numbered from ``first``."""
    documents, total = index.documents, index.total
    terms, query = terms_of(*text_bytes(pa.array(texts, pa.string())))
    terms, place = np.unique(terms, return_inverse=True)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in _holding(index.shards, terms).tolist()], np.int64)
    wanted, bounds = [], np.searchsorted(query, np.arange(len(texts) + 1)).tolist()
    for a, b in zip(bounds, bounds[1:]):
        own, repeats = np.unique(place[a:b], return_counts=True)
        wanted.append((own, weight[own] * repeats))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in batch.to_pylist():
                part = Shard(row, documents, total)
                lists = part.find(terms)
                for q, (own, weights) in enumerate(wanted):
                    held = (lists[own] >= 0) & (weights > 0)
                    if not held.any():
                        continue
                    ids, scores = best[q]
                    found, more = part.best(lists[own[held]], weights[held], k, int(scores[-1]) if len(ids) == k else 0)
                    ids, scores = np.append(ids, part.ids[found]), np.append(scores, more)
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        numbers = np.repeat(np.arange(len(best)) + first, [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.shards.mapInArrow(searched, "query long, doc_id long, score long")


def search(index: Index, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each row of ``queries``: its id, rank (from 1), doc_id, score.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and adds its impact for every occurrence in the
    query. Equal scores rank by ascending document id; only scores above 0 count. A query without terms
    (null, empty) has no rows; rows with the same id are queries of their own. Queries are taken to the
    tasks ``QUERY_BLOCK`` at a time.
    """
    spark, found, names = queries.sparkSession, [], []
    block: list[str | None] = []
    for name, text in queries.select(id_col, text_col).toLocalIterator():
        names.append((len(names), name))
        block.append(text)
        if len(block) == QUERY_BLOCK:
            found.append(_searched(index, block, len(names) - len(block), k))
            block = []
    found.append(_searched(index, block or [None], len(names) - len(block), k))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    named = spark.createDataFrame(names, f"number long, {id_col} {queries.schema[id_col].dataType.simpleString()}")
    return ranked.join(named, F.col("query") == F.col("number")).select(id_col, "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))
