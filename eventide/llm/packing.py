"""Pack tokenized documents into sequences of fixed capacity by best-two-fit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.encoding import BYTE_LEVEL, TextEncoder, tokenizer_json
from eventide.llm.shared import map_arrow, read_table, stored

#: Pieces packed by one task. Each task leaves one sequence partly filled at most when short pieces are left.
GROUP_PIECES = 50_000
#: Bytes of token ids after which a task hands on what it has.
BATCH_BYTES = 16_000_000


def _best_pair(free: int, mirrored: int, counts: list[int], capacity: int, most: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum from ``most`` down to ``least``.

    Bit k of ``free`` says that length k is left; ``mirrored`` has the same at bit capacity - k.
    """
    for total in range(most, least - 1, -1):
        both = free & (mirrored >> (capacity - total))
        while both:
            a = both.bit_length() - 1
            if 2 * a != total or counts[a] > 1:
                return a, total - a
            both ^= 1 << a
    return None


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, each filling ``capacity`` at most.

    A sequence takes the longest piece left, then again and again the longest that fits. If a
    gap remains, its shortest piece gives way to the two unpacked pieces that fill the gap and
    its room best, if they fill more.
    """
    places = defaultdict(list)
    for place, length in enumerate(lengths):
        places[length].append(place)
    counts = [len(places.get(k, ())) for k in range(capacity + 1)]
    free = sum(1 << k for k, n in enumerate(counts) if n)
    mirrored = sum(1 << capacity - k for k, n in enumerate(counts) if n)
    sequences = []

    def move(length: int, by: int) -> None:
        nonlocal free, mirrored
        was = counts[length]
        counts[length] += by
        if not was or not counts[length]:
            free ^= 1 << length
            mirrored ^= 1 << capacity - length

    while free:
        taken, gap = [], capacity
        while gap and (fits := free & ((2 << gap) - 1)):
            taken.append(fits.bit_length() - 1)
            gap -= taken[-1]
            move(taken[-1], -1)
        if gap and len(taken) > 1 and free:
            shortest = taken[-1]
            if pair := _best_pair(free, mirrored, counts, capacity, gap + shortest, shortest + 1):
                taken[-1:] = pair
                move(shortest, 1)
                for length in pair:
                    move(length, -1)
        sequences.append(taken)
    return [[places[length].pop() for length in taken] for taken in sequences]


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """Rows (id, piece, start, length, ids): whole documents, or full pieces after a first that may be shorter."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names, kinds = ["id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder, end, found, held = TextEncoder.shared(definition), end_id.to_bytes(4, "little"), [], 0

        def gathered() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], names)

        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids = encoder.encode(text.as_py()) + end
            size = len(ids) // 4
            bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
            for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                found.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
                held += 4 * (b - a)
                if held >= BATCH_BYTES:
                    yield gathered()
                    found, held = [], 0
        yield gathered()

    return map_arrow(rows, cut, "id long, piece int, start long, length long, ids binary")


def packed_sequences(
    docs: DataFrame, definition: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Place every document, with ``end_id`` after it, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, piece, start, length, ids (its tokens as uint32 bytes),
    sequence_id, offset. A sequence is the ids of its pieces in the order of their offsets.
    Only documents longer than ``capacity`` are cut. A null text counts as empty and is packed as
    ``end_id`` alone. Ids must be unique and not null; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, definition, capacity, id_col, text_col, end_id), "token-pieces", "zstd")
    groups = pieces.count() // GROUP_PIECES + 1

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("piece", "ascending")])  # a task that runs again gives the same places
        lengths = group["length"].to_pylist()
        sequence, offset, base = [0] * len(lengths), [0] * len(lengths), group["pack"][0].as_py() << 32
        for number, members in enumerate(pack(lengths, capacity)):
            filled = 0
            for place in members:
                sequence[place], offset[place] = base + number, filled
                filled += lengths[place]
        return group.select(["id", "piece"]).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    # Packing needs lengths only; the tokens meet their places afterwards, so that no task holds a group's tokens.
    dealt = pieces.select("id", "piece", "length", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("pack"))
    places = dealt.groupBy("pack").applyInArrow(packed, "id long, piece int, sequence_id long, offset long")
    return pieces.join(places.hint("shuffle_hash"), ["id", "piece"]).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's tokens."""
    placed = packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_json(BYTE_LEVEL, tokenizers))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
