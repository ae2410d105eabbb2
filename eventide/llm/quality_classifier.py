"""Document quality from text statistics by a regularised quadratic discriminant."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import prefix_hashes, slices, span_hashes, text_bytes, words
from eventide.llm.shared import map_arrow, read_table, stored

#: Kinds of bytes whose shares describe a text.
KINDS = ("other", "lower", "upper", "digit", "blank", "newline", "stop", "comma", "shout", "bar", "symbol", "wide")
_KIND = np.zeros(256, np.int64)
for _k, _bytes in enumerate(("", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",", "!?", "|", "#*$%&<>")):
    _KIND[list(_bytes.encode())] = _k
_KIND[128:] = 11

#: Bytes of each kind in a short stretch of ordinary prose. They are added to every text, so that
#: a few words are not judged by chance.
ORDINARY = (1, 150, 6, 0, 32, 1, 4, 3, 0, 0, 0, 3)

N_FEATURES = len(KINDS) + 3
#: Weight of the diagonal in each class covariance, and what is added to every variance.
SHRINKAGE, FLOOR = 0.1, 1e-4
#: A document is predicted to be good from this score on.
THRESHOLD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text: root shares of byte kinds, word and line lengths, repeated words."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    text_of_byte = np.repeat(np.arange(n) * len(KINDS), sizes)
    counts = np.bincount(text_of_byte + _KIND[data], minlength=n * len(KINDS)).reshape(n, len(KINDS))
    starts, ends, text = words(data, offsets)
    hashes = span_hashes(prefix_hashes(data, fold=True), starts, ends)
    n_words = np.bincount(text, minlength=n)
    follows = text[1:] == text[:-1]
    repeats = np.bincount(text[1:][follows & (hashes[1:] == hashes[:-1])], minlength=n)
    pad, pad_words = sum(ORDINARY), ORDINARY[4]
    return np.column_stack([
        np.sqrt((counts + ORDINARY) / (sizes[:, None] + pad)),
        np.log((sizes + pad) / (n_words + pad_words)),
        np.sqrt(repeats / (n_words + pad_words)),
        np.log((n_words + pad_words) / (counts[:, 5] + 2)),
    ])


def _feature_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    data, offsets = text_bytes(batch["text"])
    rows = [features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in slices(offsets)]
    flat = pa.array(np.concatenate(rows).astype(np.float32).ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * N_FEATURES), flat)
    yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "x"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES).astype(np.float64)


def _moment_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    x, y = _matrix(batch["x"]), batch["label"].to_numpy(zero_copy_only=False)
    x = np.column_stack([np.ones(len(x)), x])
    size = x.shape[1] ** 2
    for label in (0, 1):
        own = x[y == label]
        columns = [pa.array(np.full(size, label)), pa.array(np.arange(size)), pa.array((own.T @ own).ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["label", "place", "value"])


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, constant of the log density."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Discriminant | None:
        """``moments[c]`` is the sum of (1, x)(1, x)' over class c; None unless both classes have rows."""
        counts = moments[:, 0, 0]
        if (counts < 1).any():
            return None
        means = moments[:, 0, 1:] / counts[:, None]
        whiten, constants = [], []
        for n, mean, total in zip(counts, means, moments[:, 1:, 1:]):
            covariance = total / n - np.outer(mean, mean)
            diagonal = np.diag(np.diag(covariance))
            factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + FLOOR * np.eye(len(mean)))
            whiten.append(np.linalg.inv(factor))
            constants.append(np.log(n / counts.sum()) - np.log(np.diag(factor)).sum())
        return cls(means, np.array(whiten), np.array(constants))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class from the difference of the log densities."""
        bad, good = (k - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w, k in zip(self.means, self.whiten, self.constants))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold kept from learning, by the crc32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def fit(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on every labelled row of (id, x), by sums that grow with the number of features only."""
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").cast("long").alias("label"))
    rows = described.where(~held_out("id", 5, 0)).join(known, "id").select("x", "label")
    sums = map_arrow(rows, _moment_batches, "label long, place long, value double").groupBy("label", "place").agg(F.sum("value").alias("value"))
    moments = np.zeros((2, (N_FEATURES + 1) ** 2))
    for label, place, value in sums.collect():
        moments[label, place] = value
    return Discriminant.from_moments(moments.reshape(2, N_FEATURES + 1, N_FEATURES + 1))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    Learns from all labelled rows outside the held-out fifth; a label other than 0 or 1 is
    ignored and of several labels the best counts. Null texts count as empty and are scored
    like any other. If either class has no labelled row, every score is 0.5. Only ``doc_id``
    (unique, not null) and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    described = stored(map_arrow(texts, _feature_batches, "id long, x array<float>"), "features")
    model = fit(described, labels)

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = model.score(_matrix(batch["x"])) if model else np.full(batch.num_rows, 0.5)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values)], ["doc_id", "score"])

    out = map_arrow(described, scored, "doc_id long, score double")
    return out.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels table."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with their own columns and any others they have.

    Null and empty texts are scored like any other. Without labels of both classes none is dropped.
    """
    rejected = quality_scores(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
