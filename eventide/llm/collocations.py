"""Phrases whose words stand together more often than apart, counted by prefix-free parsing.

Texts are parsed into chunks that begin at trigger words, picked by their hash, and run three words
into the next chunk. Repeated passages so parse into equal chunks. Phrases are counted once in each
distinct chunk, weighted by how often the chunk occurs; a phrase belongs to the chunk it begins in
before the overlap. Longer phrases are only counted where their shorter parts are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes_view import FOLD, byte_hashes, mixed, slices, text_bytes, words
from eventide.llm.shared import attach_groups, map_arrow, read_table, stored

#: Longest phrases; one word in ``TRIGGER`` begins a chunk, and so does every ``STRETCH``-th word without one.
LONGEST, TRIGGER, STRETCH = 4, 16, 512
#: Bits that mark frequent phrases. With more of them than bits, more phrases are counted in vain, but none is missed.
MARKS = 1 << 26
#: Bytes of chunks counted at a time; candidates ranked in one task before the best of all are.
BUFFER, RANKED = 1 << 23, 500_000

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_BREAK
_WORD[[9, 32]] = False
_JOINED = np.arange(256) != 32


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.repeat(starts - places[:-1], ends - starts) + np.arange(places[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(taken)).cast(pa.string())


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Chunks of the texts, words joined by single spaces: their words, how many begin phrases, and their text's number."""
    data = FOLD[data]
    starts, ends, text = words(data, offsets, _WORD)
    piece = np.cumsum(_BREAK[data])[starts] if len(starts) else starts
    new = np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))[: len(starts)]
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(starts)))
    within = np.arange(len(starts)) - np.repeat(heads, sizes)
    first = np.flatnonzero((byte_hashes(data, starts, ends) % np.uint64(TRIGGER) == 0) | (within % STRETCH == 0))
    own = np.diff(np.append(first, len(starts)))
    last = np.minimum(first + own + LONGEST - 1, np.repeat(heads + sizes, sizes)[first])
    # Words side by side, one space after each.
    places = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    joined = np.full(places[-1], 32, np.uint8)
    source = np.repeat(starts - places[:-1], ends - starts + 1) + np.arange(places[-1])
    letters = np.ones(places[-1], bool)
    letters[places[1:] - 1] = False
    joined[letters] = data[source[letters]]
    return gathered(joined, places[first], places[last] - 1), own, text[first]


def parse_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of rows (lang, text): lang, chunk, own (words that begin phrases) and times."""

    def parsed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets):
            chunk, own, text = chunks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(a + text)), chunk, pa.array(own)], ["lang", "chunk", "own"])

    return map_arrow(docs, parsed, "lang string, chunk string, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


class _Phrases:
    """Words of joined phrases or chunks, and keys of the phrases that begin at each."""

    def __init__(self, langs: pa.Array, phrases: pa.Array):
        langs = langs.dictionary_encode()
        self.data, offsets = text_bytes(phrases)
        self.starts, self.ends, self.text = words(self.data, offsets, _JOINED)
        names, places = text_bytes(langs.dictionary)
        speech = byte_hashes(names, places[:-1], places[1:])[langs.indices.to_numpy()]
        self.keys = {1: mixed(byte_hashes(self.data, self.starts, self.ends) + speech[self.text])}
        for n in range(2, LONGEST + 1):
            longer = self.keys[n - 1].copy()
            longer[: 1 - n] = mixed(longer[: 1 - n] * np.uint64(0x9E3779B97F4A7C15) + self.keys[1][n - 1 :])
            self.keys[n] = longer

    def complete(self, n: int) -> np.ndarray:
        """Where ``n`` words follow within the same text."""
        out = np.zeros(len(self.text), bool)
        out[: len(out) - n + 1] = self.text[n - 1 :] == self.text[: len(out) - n + 1]
        return out


def frequent_marks(phrases: DataFrame, n: int) -> np.ndarray:
    """A bit for each of the frequent phrases (lang, phrase) of ``n`` words, at the upper bits of its key."""

    def marked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own = _Phrases(batch["lang"], batch["phrase"])
        bit = np.unique(own.keys[n][own.complete(n)] % np.uint64(MARKS)).astype(np.int64)
        cells, first = np.unique(bit >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & 63).astype(np.uint64), first)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(bits.view(np.int64))], ["cell", "bits"])

    cells = map_arrow(phrases.select("lang", "phrase"), marked, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    marks = np.zeros(MARKS >> 6, np.uint64)  # a fixed size, and so is the most that comes here
    marks[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return marks


def phrase_counts(dictionary: DataFrame, sizes: tuple[int, ...], least: int, marks: np.ndarray | None = None, marked: int = 0) -> DataFrame:
    """Phrases of the given ``sizes`` that occur ``least`` times or more in a language: lang, phrase, f.

    With ``marks``, only phrases are counted whose every part of ``marked`` words is marked as frequent.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(marks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BUFFER:
                yield from tallied(pa.Table.from_batches(held).combine_chunks())
                held, size = [], 0
        if held:
            yield from tallied(pa.Table.from_batches(held).combine_chunks())

    def tallied(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        langs, chunk = (table[c].combine_chunks() for c in ("lang", "chunk"))
        own = _Phrases(langs, chunk)
        first = np.searchsorted(own.text, np.arange(table.num_rows))
        begins = np.arange(len(own.text)) - first[own.text] < table["own"].to_numpy()[own.text]
        times = table["times"].to_numpy()[own.text]
        if shared.value is not None:
            bit = own.keys[marked] % np.uint64(MARKS)
            known = (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool) & own.complete(marked)
        for n in sizes:
            wanted = begins & own.complete(n)
            for k in range(n - marked + 1 if shared.value is not None else 0):
                wanted[: len(wanted) - k] &= known[k:]
            at = np.flatnonzero(wanted)
            _, some, place = np.unique(own.keys[n][at], return_index=True, return_inverse=True)
            total = np.zeros(len(some), np.int64)
            np.add.at(total, place, times[at])
            at = at[some]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(own.text[at])), gathered(own.data, own.starts[at], own.ends[at + n - 1]), pa.array(total)], ["lang", "phrase", "f"]
            )

    counts = dictionary.mapInArrow(counted, "lang string, phrase string, f long")
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(words_column: str, start, size):
    return F.array_join(F.slice(words_column, start, size), " ")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words that occur ``least`` times or more.

    A-Z count as a-z; phrases don't cross ``.,;:!?`` or line ends. A phrase's score is the lowest of
    ``floor(2000000 a / (l + r))`` over the ways to cut it in two, with a its own count and l and r those of the
    parts. Phrases that mostly (80 %) stand in a longer one are left out. Returns lang, rank, phrase, a,
    l, r, n (all words of the language) and score; equal scores rank by count, then by phrase. Reads ``text``
    (null: empty) and ``lang`` (null: ``und``); other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    dictionary = stored(parse_dictionary(texts), "parse-dictionary", "zstd")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    single = stored(phrase_counts(dictionary, (1,), least), "frequent-words")
    double = stored(phrase_counts(dictionary, (2,), least, frequent_marks(single, 1), 1), "frequent-pairs")
    longer = phrase_counts(dictionary, (3, 4), least, frequent_marks(double, 2), 2)
    found = stored(double.union(longer).withColumn("words", F.split("phrase", " ")), "phrases")
    size = F.size("words")

    # A phrase is covered if one word more, on either side, takes along 80 % of it; still longer ones can't take more.
    around = found.where(size > 2).select("lang", "f", F.explode(F.array(_part("words", F.lit(1), size - 1), _part("words", F.lit(2), size - 1))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = found.join(around, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * f").drop("longer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    key = lambda part: F.concat_ws("\n", "lang", part)  # phrases hold no line ends
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", key(_part("words", F.lit(1), F.col("k"))).alias("left"), key(_part("words", F.col("k") + 1, size)).alias("right"))
    cuts = stored(cuts, "cuts")
    counts, total = single.union(found.select(single.columns)).select(key("phrase").alias("part"), "f"), cuts.count()
    for side, name in (("left", "l"), ("right", "r")):
        uses = cuts.groupBy(F.col(side).alias("part")).agg(F.count("*").alias("uses"))
        parts = counts.join(uses, "part").select(F.col("part").alias(side), F.col("f").alias(name), "uses")
        cuts = attach_groups(cuts, parts, side, "uses", "phrase", total).drop("uses")
    score = F.expr("cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0)) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = stored(weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "scored-phrases")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = F.pmod(F.xxhash64("phrase"), F.lit(1 + scored.count() // RANKED))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", shares).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
