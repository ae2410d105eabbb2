"""Remove passages that an earlier document already holds, found by suffix arrays over shards of the corpus.

Every stretch of text is dealt to shards by its anchors: the smallest hash among the short
strings in each window. Equal windows have equal anchors, so all places that can match meet in
one shard, and text whose anchors are found in no other document is not sent at all. Equal
pieces are merged before they are sorted. In a shard, the suffix array and its common prefixes
tell which windows an earlier document holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import byte_hashes, inverse_powers, mixed, prefix_hashes, slices, span_hashes, text_bytes
from eventide.llm.shared import map_arrow, read_table, stored_by
from eventide.llm.suffix_array import permuted_common_prefixes, suffix_array

#: Bytes of text in a block, and those looked at together in it.
BLOCK_BYTES, SLICE_BYTES = 2 << 20, 1 << 17
#: Bytes of distinct pieces that are sorted together.
SORTED_BYTES = 1 << 20
#: An anchor in more documents than this is frequent: its windows are dealt to shards one by one.
FREQUENT = 5000
_NONE = np.iinfo(np.int64).max


def anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, past last window, text number, anchor hash."""
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)]
    for a, b in slices(offsets, SLICE_BYTES):
        base = offsets[a]
        first, last, text, low = _anchors(data[base : offsets[b]], offsets[a : b + 1] - base, window)
        found.append((first + base, last + base, text + a, low))
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    gram = max(1, window * 2 // 5)
    n = len(data) - window + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    prefix = prefix_hashes(data)
    low, width, reach = mixed((prefix[gram:] - prefix[:-gram]) * inverse_powers(len(data) - gram + 1)), 1, window - gram + 1
    while width * 2 <= reach:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:n], low[reach - width : reach - width + n])
    # A window stays within its text, so the last ones before each end are void.
    change = np.ones(n, bool)
    change[1:] = low[1:] != low[:-1]
    void = np.zeros(n + 1, np.int32)
    ends = offsets[1:]
    np.add.at(void, np.minimum(np.maximum(ends - window + 1, offsets[:-1]), n), 1)
    np.add.at(void, np.minimum(ends, n), -1)
    valid = np.cumsum(void[:-1]) == 0
    change[offsets[:-1][offsets[:-1] < n]] = True
    first = np.flatnonzero(change & valid)
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.append(np.flatnonzero(change), n)[np.searchsorted(np.flatnonzero(change), first) + 1], ends[text] - window + 1)
    return first, last, text, low[first]


def _block(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets and document ids of a block, texts in order of their ids."""
    data = np.frombuffer(batch["body"][row].as_buffer() or b"", np.uint8)
    return data, np.append(0, batch["ends"][row].values.to_numpy()), batch["ids"][row].values.to_numpy()


def _listed(text: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors in order, the number of texts with each, and each run's place among them."""
    order = np.argsort(anchor, kind="stable")  # runs come in order of their texts
    new = np.ones(len(order), bool)
    new[1:] = anchor[order[1:]] != anchor[order[:-1]]
    other = new.copy()
    other[1:] |= text[order[1:]] != text[order[:-1]]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return anchor[order[new]], np.bincount(place[order[other]], minlength=int(new.sum())), place


def _dealt(keys: np.ndarray, parts: int) -> tuple[list[int], list[int]]:
    """Parts that sorted 64-bit ``keys`` fall in by their upper half, and where each begins, with the end."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    return part[starts].tolist(), [*starts.tolist(), len(part)]


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its count."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Pieces:
    """What of a block may stand in other documents: pieces, and equal ones merged, ordered by shard key."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, marks: np.ndarray, window: int):
        begin, end, text, anchor = anchors(data, offsets, window)
        mark = marks[_listed(text, anchor)[2]] if len(marks) else np.zeros(0, np.uint8)
        keep, many = np.flatnonzero(mark == 1), np.flatnonzero(mark == 2)
        counts = end[many] - begin[many]
        single = _runs(begin[many], counts)
        prefix = prefix_hashes(data)
        start, stop = np.concatenate([begin[keep], single]), np.concatenate([end[keep] - 1, single]) + window
        key = np.concatenate([anchor[keep], span_hashes(prefix, single, single + window)])
        content = byte_hashes(data, start, stop)
        text = np.concatenate([text[keep], np.repeat(text[many], counts)])
        order = np.lexsort((text, content, key))
        self.start, self.stop, self.text = start[order], stop[order], text[order]
        key, content = key[order], content[order]
        new = np.ones(len(order), bool)
        new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
        self.first = np.flatnonzero(new)  # of equal pieces, the one in the earliest document
        self.merged = np.cumsum(new) - 1
        self.times = np.bincount(self.merged, self.text == self.text[self.first][self.merged], len(self.first)).astype(np.int64)  # it has the piece
        self.key, self.content = key[new], content[new]


def _held_earlier(pieces: list[bytes], first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, starts and ends of the bytes whose windows also stand in a piece of an earlier document."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends] = 0
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    order = suffix_array(text)
    prefixes = permuted_common_prefixes(text, order)[order]
    group = np.flatnonzero(np.concatenate([[True], prefixes[1:] < window]))
    full = ends[piece] - np.arange(len(text)) >= window
    document = np.where(full, first[piece], _NONE)
    earliest = np.empty(len(text), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(document[order], group), np.diff(np.append(group, len(text))))
    hit = np.flatnonzero(full & (earliest < document))
    cut = np.flatnonzero(np.diff(hit) != 1) if len(hit) else np.zeros(0, np.int64)
    begin, end = hit[np.append(0, cut + 1)] if len(hit) else hit, hit[np.append(cut, len(hit) - 1)] if len(hit) else hit
    base = ends[piece[begin]] - sizes[piece[begin]]
    return piece[begin], begin - base, end - base + window


def _judged(group: pa.Table, window: int) -> pa.Table:
    """For each block's merged pieces in a shard: the first document with the piece, and what earlier ones hold of it there.

    Only pieces with the same anchor can share a window, so an anchor with a single distinct
    piece needs no sorting.
    """
    rows = group.to_pylist()
    key, content = (np.concatenate([np.frombuffer(r[c], np.uint64) for r in rows]) for c in ("keys", "contents"))
    owner, size = (np.concatenate([np.frombuffer(r[c], np.int64) for r in rows]) for c in ("owners", "sizes"))
    order = np.lexsort((owner, content, key))
    new = np.ones(len(order), bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    distinct = order[new]
    merged = np.empty(len(order), np.int64)
    merged[order] = np.cumsum(new) - 1
    first = owner[distinct]

    same = key[distinct[1:]] == key[distinct[:-1]]
    several = np.flatnonzero(np.append(same, False) | np.append(False, same))
    spans = [(np.zeros(0, np.int64),) * 3]
    if len(several):
        body, ends = b"".join(r["bodies"] for r in rows), np.cumsum(size)
        chosen = distinct[several]
        # Pieces of one anchor stay together.
        opens = np.append(True, key[chosen[1:]] != key[chosen[:-1]])
        reached = np.cumsum(size[chosen])
        part = np.maximum.accumulate(np.where(opens, (reached - size[chosen]) // SORTED_BYTES, 0))
        for a, b in zip(*(lambda c: (c[:-1], c[1:]))(np.append(np.flatnonzero(np.append(True, np.diff(part) > 0)), len(part)).tolist())):
            texts = [body[e - n : e] for e, n in zip(ends[chosen[a:b]].tolist(), size[chosen[a:b]].tolist())]
            piece, start, end = _held_earlier(texts, first[several[a:b]], window)
            spans.append((several[a:b][piece], start, end))
    piece, start, end = (np.concatenate(x) for x in zip(*spans))

    # Each block gets the spans of the pieces that its own documents hold first.
    cuts = np.cumsum([0, *(len(r["keys"]) // 8 for r in rows)])
    row, place = np.searchsorted(cuts, distinct, "right") - 1, distinct - cuts[np.searchsorted(cuts, distinct, "right") - 1]
    by_row = np.argsort(row[piece], kind="stable")
    at = np.searchsorted(row[piece][by_row], np.arange(len(rows) + 1))
    table = np.stack([place[piece], start, end], 1)[by_row]
    return pa.table({
        "shard": group["shard"],
        "block": group["block"],
        "firsts": pa.array([first[merged[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        "spans": pa.array([table[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
    })


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, with_text: bool = False
) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string which also starts in a document with a smaller id.

    Texts are UTF-8 bytes, matches never cross documents, and all strings are judged on the
    input. Returns one row per input row: ``id_col``, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 (digest of what is left) and, ``with_text``, kept_text; a
    character cut in half is dropped from kept_text. A null text counts as empty. Ids must be
    unique and not null; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def gathered(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.sort_by("id")
        data, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets, BLOCK_BYTES):
            ends = pa.array([(offsets[a + 1 : b + 1] - offsets[a]).tolist()], pa.list_(pa.int64()))
            ids = pa.array([batch["id"][a : a + (b - a)].to_pylist()], pa.list_(pa.int64()))
            body = pa.array([data[offsets[a] : offsets[b]].tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, ends, body], ["ids", "ends", "body"])

    blocks = map_arrow(texts, gathered, "ids array<long>, ends array<long>, body binary")
    blocks, buckets = stored_by(blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks", "block")
    shards = blocks.count() // 2 + 1

    def listed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            data, offsets, _ = _block(batch, row)
            _, _, text, anchor = anchors(data, offsets, window)
            distinct, counts, _ = _listed(text, anchor)
            parts, places = _dealt(distinct, shards)
            # Within a part, 32 bits tell anchors apart well enough: a chance match only sends text in vain.
            short = (distinct & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            counts = np.minimum(counts, 255).astype(np.uint8)
            columns = [
                pa.array(parts, pa.int64()),
                pa.array([batch["block"][row].as_py()] * len(parts), pa.int64()),
                pa.array([short[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "anchors", "documents"])

    def marked(group: pa.Table) -> pa.Table:
        """For each block's anchors: 0 found in one document, 1 in several, 2 in very many."""
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in group["anchors"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint8) for x in group["documents"]])
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(place, counts, len(distinct))[place]
        marks = ((total > 1).astype(np.uint8) + (total > FREQUENT)).tobytes()
        cuts = np.cumsum([0, *map(len, parts)]).tolist()
        found = pa.array([marks[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"shard": group["shard"], "block": group["block"], "marks": found})

    def by_block(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        gathered = F.sort_array(F.collect_list(F.struct("shard", *columns))).alias(name)
        return rows.repartition(buckets, "block").groupBy("block").agg(gathered)

    lists = map_arrow(blocks, listed, "shard long, block long, anchors binary, documents binary")
    marks = by_block(lists.groupBy("shard").applyInArrow(marked, "shard long, block long, marks binary"), "marks", "marks")
    marked_blocks, _ = stored_by(marks, "anchor-marks", "block")

    def pieces_of(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Pieces]:
        data, offsets, ids = _block(batch, row)
        marks = np.frombuffer(b"".join(m["marks"] for m in batch["marks"][row].as_py() or ()), np.uint8)
        return data, offsets, ids, _Pieces(data, offsets, marks, window)

    def sent(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            data, _, ids, pieces = pieces_of(batch, row)
            parts, places = _dealt(pieces.key, shards)
            start, stop, owner = pieces.start[pieces.first], pieces.stop[pieces.first], ids[pieces.text[pieces.first]]
            body, size = data.tobytes(), stop - start
            cut = [body[a:b] for a, b in zip(start.tolist(), stop.tolist())]
            pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary())
            columns = [
                pa.array(parts, pa.int64()),
                pa.array([batch["block"][row].as_py()] * len(parts), pa.int64()),
                *map(pack, (pieces.key, pieces.content, owner, size)),
                pa.array([b"".join(cut[a:b]) for a, b in zip(places, places[1:])], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "keys", "contents", "owners", "sizes", "bodies"])

    def cleaned(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            data, offsets, ids, pieces = pieces_of(batch, row)
            found = batch["judged"][row].as_py() or ()
            first = np.frombuffer(b"".join(f["firsts"] for f in found), np.int64)[pieces.merged]
            # In any document but the first with a piece, all of it is repeated.
            whole = ids[pieces.text] > first
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, pieces.start[whole], 1)
            np.add.at(edges, pieces.stop[whole], -1)
            base = np.cumsum([0, *(len(f["firsts"]) // 8 for f in found)])
            for f, b in zip(found, base):
                piece, start, end = np.frombuffer(f["spans"], np.int64).reshape(-1, 3).T
                # The first document may have the piece more than once.
                times = pieces.times[piece + b]
                at = pieces.start[_runs(pieces.first[piece + b], times)]
                np.add.at(edges, at + np.repeat(start, times), 1)
                np.add.at(edges, at + np.repeat(end, times), -1)
            gone = np.cumsum(edges)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner] = gone[inner]
            total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
            removed = total(gone)
            left = data[~gone].tobytes()
            ends = (offsets - np.concatenate([[0], np.cumsum(removed)])).tolist()
            kept = [left[a:b] for a, b in zip(ends, ends[1:])]
            text = [k.decode("utf-8", "ignore") for k in kept] if with_text else [None] * len(kept)
            columns = [pa.array(ids), pa.array(np.diff(offsets)), pa.array(removed), pa.array(total(opens)), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    candidates = blocks.join(marked_blocks, "block", "left")
    schema = "shard long, block long, keys binary, contents binary, owners binary, sizes binary, bodies binary"
    judged = map_arrow(candidates, sent, schema).groupBy("shard").applyInArrow(lambda g: _judged(g, window), "shard long, block long, firsts binary, spans binary")
    results = candidates.join(by_block(judged, "judged", "firsts", "spans"), "block", "left")
    out = map_arrow(results, cleaned, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return out if with_text else out.drop("kept_text")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 bytes or more that earlier ones hold."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut and ``n_chars`` counted anew; none is dropped."""
    left = repeated_passages(docs, with_text=True).select("doc_id", "kept_text")
    text = F.when(F.col("text").isNotNull(), F.col("kept_text")).alias("text")
    columns = [text if c == "text" else F.char_length(text).cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    return docs.join(left, "doc_id", "left").select(*columns)
