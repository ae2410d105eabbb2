"""Quality rules: word and line statistics, and bands for each language's perplexity under an n-gram model.

The model is modified Kneser-Ney over characters, of order five. Spark counts the n-grams of all texts,
of every language together, so that a quoted foreign passage doesn't stand out, and joins give each its
probability. Every task holds the most frequent n-grams as packed numbers in one sorted array with their values
beside it; where texts have others, these are joined with their values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytes_view import SPACE, byte_hashes, mixed, slices, text_bytes, words
from eventide.llm.shared import map_arrow, read_table, stored

#: Longest n-grams, and bits that a character takes in them.
ORDER, BITS = 5, 12
#: At most so many n-grams of an order are held by tasks: about 50 MB. Others are joined.
MOST = 4_000_000

_MARKED = np.zeros(256, bool)
_MARKED[list(b"#*$%&|<>")] = True

#: A document passes if its mean log2 perplexity is within so many spreads of its language's median.
BELOW, ABOVE = 6.0, 6.0
#: Characters at which chance and the spread among documents weigh the same.
SHORT = 400


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-gram that ends at each character, and the text it is in; a text begins after line ends.

    Characters up to U+07FF stand for themselves, all others for one of 2,048 more symbols.
    """
    leads = data & 0xC0 != 0x80
    lead = np.flatnonzero(leads)
    symbol = data[lead].astype(np.int64)
    wide = np.flatnonzero(symbol >= 128)
    if len(wide):
        ends = np.append(data, np.zeros(3, np.uint8)).astype(np.int64) & 63
        at, first = lead[wide], symbol[wide]
        fourth = np.where(first < 240, 0, ends[at + 3])
        more = 2048 + (first * 31 + ends[at + 1] * 64 * 7 + ends[at + 2] * 64 + fourth) % 2048
        symbol[wide] = np.where(first < 224, (first & 31) << 6 | ends[at + 1], more)
    sizes = np.diff(np.concatenate([[0], np.cumsum(leads)])[offsets])
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(lead)) + (ORDER - 1) * (text + 1)
    padded = np.full(len(lead) + (ORDER - 1) * len(sizes), 10)
    padded[place] = symbol
    gram = padded.copy()
    for k in range(1, ORDER):
        gram[k:] |= padded[:-k] << BITS * k
    return gram[place], text


def counted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def places_of(keys: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Where each key stands among the ``distinct`` ones: by a table of hashes, and by search where two share a slot."""
    slot = lambda k: mixed(k.view(np.uint64)) >> np.uint64(44)
    table = np.zeros(1 << 20, np.int32)
    table[slot(distinct)] = np.arange(len(distinct))
    place = table[slot(keys)]
    shared = np.flatnonzero(distinct[place] != keys) if len(keys) else place
    place[shared] = np.searchsorted(distinct, keys[shared])
    return place


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    n = len(offsets) - 1
    starts, ends, text = words(data, offsets)
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    n_words = np.bincount(text, minlength=n)

    # Lines: cut at line ends and at the ends of texts; those with a word count.
    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(offsets[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = np.where(data[line_end - 1] == 10, line_end - 1, line_end) if len(line_end) else line_end
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[worded], line_end[worded]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    lines = np.unique(mixed(byte_hashes(data, line_start, line_end)) + line_text.astype(np.uint64), return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[lines], minlength=n)

    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        h = byte_hashes(data, starts, ends)
        window = mixed(mixed(h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:]) + text[:-2].astype(np.uint64)
        inside = np.flatnonzero(text[2:] == text[:-2])
        order = inside[np.argsort(window[inside], kind="stable")]
        same = window[order[1:]] == window[order[:-1]]
        again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        for k in range(3):
            repeated[again + k] = True
    return np.column_stack([
        n_words,
        count(~SPACE[data] & (data & 0xC0 != 0x80)),
        count(_MARKED[data]),
        dup_lines,
        np.bincount(text[repeated], minlength=n),
    ])


@dataclass(frozen=True)
class NgramModel:
    """For each order, sorted n-grams with their log2 probabilities, and sorted contexts with what backing off from them costs."""

    values: dict[int, tuple[np.ndarray, np.ndarray]]
    costs: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float = -float(BITS)

    def score(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 probability of each n-gram's last symbol after the others."""
        if order == 0:
            return np.full(len(gram), self.unseen)
        out, known = _looked_up(self.values.get(order), gram)
        missing = np.flatnonzero(~known)
        if len(missing):
            cost, _ = _looked_up(self.costs.get(order), gram[missing] >> BITS)
            out[missing] = cost + self.score(gram[missing] & (1 << BITS * (order - 1)) - 1, order - 1)
        return out


def _looked_up(table: tuple[np.ndarray, np.ndarray] | None, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value of each key and whether the table has it; 0 where it hasn't."""
    if table is None or not len(table[0]):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    known = table[0][place] == keys
    return np.where(known, table[1][place], 0.0), known


def discounts(times: list[int]) -> list[float]:
    """What counts of 0, 1, 2 and more than 2 give away, from how many n-grams occur one to four times."""
    once, twice, *_ = times
    ratio = once / max(1, once + 2 * twice)
    return [0.0] + [float(np.clip(k - (k + 1) * ratio * times[k] / max(1, times[k - 1]), 0.1, k - 0.05)) for k in (1, 2, 3)]


def probabilities(counts: DataFrame) -> dict[int, DataFrame]:
    """For each order, every n-gram with its log2 probability, from (gram, n): the distinct ones of the longest order.

    Shorter n-grams count the different symbols before them. Returns gram, n, left (its count less the discount),
    total (the counts of its context) and value.
    """
    level, levels = counts.select(F.lit(ORDER).alias("length"), "gram", "n"), []
    for order in range(ORDER - 1, -1, -1):
        levels.append(level)
        shorter = level.groupBy(F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")).agg(F.count("*").alias("n"))
        level = shorter.select(F.lit(order).alias("length"), "gram", "n")
    ngrams = stored(reduce(DataFrame.union, levels), "ngrams-by-length")
    times = {length: found for length, *found in ngrams.groupBy("length").agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).collect()}

    rated: dict[int, DataFrame] = {}
    for order in range(1, ORDER + 1):
        cut = F.element_at(F.array(*map(F.lit, discounts(times.get(order, [0] * 4))[1:])), F.least("n", F.lit(3)).cast("int"))
        context = Window.partitionBy(F.shiftright("gram", BITS))  # holds one n-gram for each symbol at most
        sums = [F.sum("n").over(context).alias("total"), F.sum(cut).over(context).alias("freed")]
        level = ngrams.where(F.col("length") == order).select("gram", "n", (F.col("n") - cut).alias("left"), *sums)
        if order == 1:
            level = level.withColumn("lower", F.lit(-float(BITS)))
        else:
            shorter = rated[order - 1].select(F.col("gram").alias("end"), F.col("value").alias("lower"))
            level = level.join(shorter, F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1) == F.col("end"))
        value = F.log2((F.col("left") + F.col("freed") * F.pow(F.lit(2.0), "lower")) / F.col("total")).cast("float")
        rated[order] = stored(level.select("gram", "n", "left", "total", value.alias("value")), f"ngrams-of-{order}")
    return rated


def most_frequent(ngrams: DataFrame, most: int) -> DataFrame:
    """The n-grams from a count on that no more than ``most`` reach."""
    powers = [1 << k for k in range(40)]
    sizes = ngrams.agg(*[F.count_if(F.col("n") >= k) for k in powers]).first()
    return ngrams.where(F.col("n") >= next(k for k, size in zip(powers, sizes) if size <= most))


def kneser_ney(counts: DataFrame, most: int = MOST) -> NgramModel:
    """A model for any text, from (gram, n): every distinct n-gram of the longest order once, with its count.

    It holds the ``most`` frequent n-grams of each order with their probabilities; what these leave of a context
    goes to shorter ones.
    """
    model = NgramModel({}, {})
    for order, ngrams in probabilities(counts).items():
        table = most_frequent(ngrams, most).select("gram", "value", "left", "total").toArrow().sort_by("gram")
        gram, value, left, total = (column.to_numpy() for column in table.columns)
        context, first = np.unique(gram >> BITS, return_index=True)
        model.values[order] = gram, value
        model.costs[order] = context, np.log2(1 - np.add.reduceat(left, first) / total[first]).astype(np.float32)
    return model


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Every distinct n-gram of the longest order in all texts, and how often it occurs: gram, n."""

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        parts = [counted_keys(grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[0]) for a, b in slices(offsets, 1 << 22)]
        gram, n = (np.concatenate(x) for x in zip(*parts))
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    return stored(map_arrow(docs.select("text"), counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")


def fit(docs: DataFrame) -> NgramModel:
    """Count the characters' n-grams of all texts and turn them into a model for other texts."""
    return kneser_ney(ngram_counts(docs))


def quality_rules(docs: DataFrame, most: int = MOST) -> DataFrame:
    """Judge every document by its statistics and by its perplexity among texts of its language.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated three-word windows), perplexity (per
    character) and kept. Reads ``doc_id`` (unique, not null), ``text`` (null: empty) and ``lang``
    (null is a language of its own). A text without characters has perplexity null and fails.
    Tasks hold the values of ``most`` n-grams; those of rarer ones are joined, with the same results.
    """
    values = probabilities(ngram_counts(docs))[ORDER].select("gram", "n", "value")
    frequent = most_frequent(values, most).select("gram", "value").toArrow().sort_by("gram")
    held = docs.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in frequent.columns))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars"]

    def measured(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        counts, bits, sizes, rare = [], [], [], []
        for a, b in slices(offsets):
            own, places = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            counts.append(statistics(own, places))
            gram, text = grams(own, places)
            distinct, _ = counted_keys(gram)
            value, known = _looked_up(held.value, distinct)
            place = places_of(gram, distinct)
            bits.append(np.bincount(text, -value[place], b - a))
            sizes.append(np.bincount(text, minlength=b - a))
            others = np.flatnonzero(~known[place]) if not known.all() else place[:0]
            ends = np.searchsorted(text[others], np.arange(b - a + 1)).astype(np.int32)
            rare.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(gram[others])))
        table = np.column_stack([np.concatenate(counts), np.concatenate(sizes)])
        columns = [batch["doc_id"], batch["lang"], *(pa.array(np.ascontiguousarray(c)) for c in table.T), pa.array(np.concatenate(bits)), pa.concat_arrays(rare)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *numbers, "bits", "rare"])

    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in numbers) + ", bits double, rare array<long>"
    rows = map_arrow(docs.select("doc_id", "text", "lang"), measured, schema).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "rule-statistics")
    joined = rows.select("row", F.explode("rare").alias("gram")).join(values, "gram")
    joined = stored(joined.groupBy("row").agg(F.sum("value").alias("joined")), "rare-ngrams")
    rows = rows.drop("rare").join(joined, "row", "left").withColumn("bits", F.col("bits") - F.coalesce("joined", F.lit(0.0)))
    rows = rows.withColumn("level", F.when(F.col("n_chars") > 0, F.col("bits") / F.col("n_chars")))
    bands = rows.groupBy("lang").agg(F.percentile_approx("level", [0.25, 0.5, 0.75], 10_000).alias("q"))
    # One row per language.
    judged = rows.join(F.broadcast(bands.withColumnRenamed("lang", "own")), F.col("lang").eqNullSafe(F.col("own")), "left")
    spread = (F.col("q")[2] - F.col("q")[0]) / 1.349 + 0.02
    away = (F.col("level") - F.col("q")[1]) / (spread * F.sqrt(1 + SHORT / F.greatest("n_chars", F.lit(1))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fits = F.coalesce((away >= -BELOW) & (away <= ABOVE), F.lit(False))
    return judged.select("doc_id", *numbers[:5], failed.alias("base_failed"), F.pow(F.lit(2.0), "level").alias("perplexity"), (~failed & fits).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_rules(read_table(spark, data_dir, "documents"))
