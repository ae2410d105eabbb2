"""A hashed maximum-entropy language model with a class-factored softmax, and unigram scores to compare with.

A word's probability is that of its class, by a softmax over hashed features of the three words
before it, times its smoothed share of the class. Tasks make gradient updates on their own rows;
the changes are averaged by how often each feature was seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import FOLD, byte_hashes, mixed, slices, text_bytes, words
from eventide.llm.quality_classifier import held_out
from eventide.llm.shared import map_arrow, read_table, stored

#: Word classes, the first for the end of a text; buckets for each kind of feature, and kinds.
CLASSES, BUCKETS, KINDS = 48, 8192, 4
#: Tokens of a gradient update; its step, and the sightings at which a feature moves half as far.
UPDATE_TOKENS, STEP, SLOW_START = 8192, 0.7, 4.0
#: Share of the documents in the first round of updates; the second round has the others.
FIRST_ROUND = 8
#: Words with at least this share of all tokens are looked up in memory: there can be two million at most.
FREQUENT = 2_000_000
END = np.int64(1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text number of every word, A-Z as a-z, with an end after each text."""
    starts, ends, text = words(data, offsets)
    folded, n = FOLD[data], len(offsets) - 1
    place, last = np.arange(len(starts)) + text, np.searchsorted(text, np.arange(n), "right") + np.arange(n)
    word = np.full(len(starts) + n, END, np.int64)
    word[place] = byte_hashes(folded, starts, ends).view(np.int64)
    tail = folded[ends - 1].astype(np.uint64) << np.uint64(8) | np.where(ends - starts > 1, folded[ends - 2], 0).astype(np.uint64)
    kind = np.zeros(len(word), np.int64)
    kind[place] = 1 + (mixed(tail) % np.uint64(CLASSES - 1)).astype(np.int64)
    owner = np.empty(len(word), np.int64)
    owner[place], owner[last] = text, np.arange(n)
    return word, kind, owner


def features(word: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows of the weights for each token: the word before, the two before, and either earlier one skipped to."""
    bucket = (word.view(np.uint64) >> np.uint64(40)).astype(np.int64)
    before = []
    for k in (1, 2, 3):
        b = np.zeros(len(word), np.int64)
        b[k:] = np.where(owner[k:] == owner[:-k], bucket[:-k], 0)
        before.append(b)
    one, two, three = before
    kinds = (one, one * 40_503 + two * 9_973 + 1, two, three)
    return np.stack([k * BUCKETS + kind % BUCKETS for k, kind in enumerate(kinds)])


def log_probabilities(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log P(class | words before) of all classes, one row per token."""
    scores = bias + weights[rows[0]]
    for row in rows[1:]:
        scores += weights[row]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def update(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> None:
    """One gradient step on the tokens' log likelihood, each feature by the mean over its tokens."""
    gradient = -np.exp(log_probabilities(weights, bias, rows))
    gradient[np.arange(len(kind)), kind] += 1
    for row in rows:
        order = np.argsort(row.astype(np.uint16), kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(row[order]) != 0))
        feature, count = row[order[first]], np.diff(np.append(first, len(row))).astype(np.float32)
        seen[feature] += count
        pace = STEP / (count + SLOW_START) * np.minimum(1, np.sqrt(40 * count / seen[feature]))
        weights[feature] += np.add.reduceat(gradient[order], first) * pace[:, None]


@dataclass(frozen=True)
class ClassModel:
    weights: np.ndarray
    bias: np.ndarray

    def trained(self, texts: DataFrame) -> ClassModel:
        """The model after one pass of updates over (text)."""
        start, bias, size = self.weights, self.bias, KINDS * BUCKETS // 16

        def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, seen = start.copy(), np.zeros(len(start), np.float32)
            for batch in batches:
                data, offsets = text_bytes(batch["text"])
                for a, b in slices(offsets, 1 << 18):
                    word, kind, owner = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                    rows = features(word, owner)
                    for k in range(0, len(word), UPDATE_TOKENS):
                        update(weights, seen, bias, rows[:, k : k + UPDATE_TOKENS], kind[k : k + UPDATE_TOKENS])
            change = np.column_stack([(weights - start) * seen[:, None], seen]).astype(np.float32)
            if seen.any():
                parts = [change[k : k + size].tobytes() for k in range(0, len(change), size)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "change"])

        def summed(group: pa.Table) -> pa.Table:
            total = np.zeros(size * (CLASSES + 1))
            for change in group["change"]:
                total += np.frombuffer(change.as_py(), np.float32)
            return pa.table({"part": group["part"][:1], "change": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        changes = texts.mapInArrow(updated, "part int, change binary").groupBy("part").applyInArrow(summed, "part int, change binary")
        weights = start.copy()
        for part, change in changes.collect():  # sixteen rows of fixed size
            change = np.frombuffer(change, np.float32).reshape(size, CLASSES + 1)
            weights[part * size : (part + 1) * size] += change[:, :-1] / np.maximum(change[:, -1:], 1)
        return ClassModel(weights, bias)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs: word (hash), kind (class), c."""

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch["text"])
        parts = [tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[:2] for a, b in slices(offsets)]
        word, kind = (np.concatenate(x) for x in zip(*parts))
        distinct, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(kind[first].astype(np.int32)), pa.array(n)], ["word", "kind", "c"])

    return map_arrow(texts, counted, "word long, kind int, c long").groupBy("word", "kind").agg(F.sum("c").alias("c"))


def text_scores(docs: DataFrame, held_parts: int = 7, held_part: int = 2) -> DataFrame:
    """log10 probabilities of all texts: by single words (base_score) and by the model (score).

    Learns from the documents whose crc32 of the id as text isn't ``held_part`` modulo
    ``held_parts``. Returns doc_id, held_out, n_tokens (words and one end), n_known (those met in
    learning), train_tokens, base_score, score. Both scores smooth with one more count per word and one for new
    words. A null text counts as empty and is its end alone. Reads ``doc_id`` (unique, not null)
    and ``text``.
    """
    held = held_out("doc_id", held_parts, held_part)
    texts = docs.select("doc_id", "text")
    learnt = texts.where(~held)
    counts = stored(word_counts(learnt.select("text")), "word-counts")
    by_class = np.zeros((2, CLASSES))
    for kind, total, distinct in counts.groupBy("kind").agg(F.sum("c"), F.count("*")).collect():
        by_class[:, kind] = total, distinct
    total, distinct = (int(x) for x in by_class.sum(1))
    frequent = counts.where(F.col("c") * FREQUENT >= total).select("word", "c").toPandas().sort_values("word")
    common, common_log = frequent["word"].to_numpy(np.int64), np.log10(frequent["c"].to_numpy(np.float64) + 1)

    model = ClassModel(np.zeros((KINDS * BUCKETS, CLASSES), np.float32), np.log((by_class[0] + 1) / (total + CLASSES)).astype(np.float32))
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_ROUND)) == 0
    for part in (learnt.where(first), learnt.where(~first)):
        model = model.trained(part.select("text"))
    share = -np.log10(by_class.sum(0) + 1)

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """A row per document (word null) with what is known here, and rows of its rarer words."""
        data, offsets = text_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy()
        for a, b in slices(offsets, 1 << 18):
            word, kind, owner = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            rows, value = features(word, owner), share[kind]
            for k in range(0, len(word), UPDATE_TOKENS):
                part = slice(k, k + UPDATE_TOKENS)
                classes = log_probabilities(model.weights, model.bias, rows[:, part])
                value[part] += classes[np.arange(len(classes)), kind[part]] / np.log(10)
            place = np.minimum(np.searchsorted(common, word), max(0, len(common) - 1))
            known = common[place] == word if len(common) else np.zeros(len(word), bool)
            n, add = b - a, np.where(known, common_log[place] if len(common) else 0, 0)
            rare = np.flatnonzero(~known)
            order = rare[np.lexsort((word[rare], owner[rare]))]
            new = np.flatnonzero(np.append(True, (np.diff(word[order]) != 0) | (np.diff(owner[order]) != 0))) if len(order) else order
            columns = [
                np.concatenate([ids[a:b], ids[a + owner[order[new]]]]),
                np.concatenate([np.bincount(owner, minlength=n), np.diff(np.append(new, len(order)))]),
                np.concatenate([np.bincount(owner, known, n).astype(np.int64), np.zeros(len(new), np.int64)]),
                np.concatenate([np.bincount(owner, add, n), np.zeros(len(new))]),
                np.concatenate([np.bincount(owner, value, n), np.zeros(len(new))]),
            ]
            names = pa.array(np.concatenate([np.zeros(n, np.int64), word[order[new]]]), mask=np.arange(n + len(new)) < n)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), names], ["doc_id", "n", "known", "logs", "classes", "word"])

    rows = stored(map_arrow(texts, scored, "doc_id long, n long, known long, logs double, classes double, word long"), "token-scores")
    met = rows.where("word is not null").select("doc_id", "n", "word").join(counts.select("word", "c"), "word")
    rare = met.groupBy("doc_id").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1.0)).alias("more_logs"))
    out = rows.where("word is null").join(rare, "doc_id", "left")
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return out.select(
        "doc_id",
        held_out("doc_id", held_parts, held_part).alias("held_out"),
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return text_scores(read_table(spark, data_dir, "documents"))
