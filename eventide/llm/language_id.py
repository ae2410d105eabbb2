"""Language identification by words, backing off to ever shorter character n-grams for words never seen.

The model holds log10 shares per language: of words, and of n-grams of five to one characters within
words. A word counts by its own shares where any language knows it, otherwise by the mean shares of
its longest n-grams that are known. The language with the best mean over a text's words is predicted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytes_view import byte_hashes, mixed, slices, text_bytes
from eventide.llm.quality_classifier import held_out
from eventide.llm.shared import map_arrow, read_table, stored

#: Longest n-grams; 0 stands for whole words.
LONGEST = 5
#: A word or n-gram is known if it has at least this share of its kind in a language, so that no language can have more entries.
KNOWN = 200_000
#: log10 share that an entry has in languages that don't know it.
UNKNOWN = -7.0
#: Documents of each language that the model learns from, at most about; all of them if there are fewer.
SAMPLE = 20_000
MOST_LANGUAGES = 1000
UNDETERMINED = "und"


@cache
def character_kinds() -> np.ndarray:
    """2 for letters, 1 for the marks that letters carry, 0 for all other characters."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


@dataclass(frozen=True)
class Words:
    """The distinct lower-case words of some texts, and which word stands where."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    place: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lowered = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.concatenate([[False], character_kinds()[codes] > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        begins = np.cumsum([0, *(len(t) + 1 for t in lowered)])
        text = np.searchsorted(begins, starts, "right") - 1
        keys = byte_hashes(codes.view(np.uint8), 4 * starts, 4 * ends)
        keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return cls(codes, starts[first], ends[first], keys, place, text)

    def grams(self, n: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the ``n``-grams of the words ``own``, with a space on either side of each word, and whose they are."""
        size = self.ends[own] - self.starts[own] + 2
        count = np.maximum(size - n + 1, 0)
        word = np.repeat(np.arange(len(own)), count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        keys = np.full(len(word), n, np.uint64)
        for k in range(n):
            at = offset + k
            edge = (at == 0) | (at == size[word] - 1)
            code = self.codes[np.where(edge, 0, self.starts[own][word] + at - 1)]
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + np.where(edge, 32, code).astype(np.uint64))
        return keys, word


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per kind (0: words, n: n-grams) sorted keys with a row of log10 shares."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def _known(self, kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, shares = self.tables[kind]
        if not len(own):
            return np.zeros(len(keys), bool), np.zeros((len(keys), len(self.languages)))
        place = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        return own[place] == keys, shares[place]

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each distinct word in every language, and whether anything of it is known."""
        known, scores = self._known(0, words.keys)
        scores = np.where(known[:, None], scores, 0.0)
        for n in range(LONGEST, 0, -1):
            left = np.flatnonzero(~known)
            if not len(left):
                break
            keys, word = words.grams(n, left)
            met, shares = self._known(n, keys)
            count = np.bincount(word[met], minlength=len(left))
            for k in range(len(self.languages)):
                scores[left, k] = np.bincount(word[met], shares[met, k], len(left)) / np.maximum(count, 1)
            known[left] = count > 0
        return scores, known

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language (its number), share of the words that no other language fits better, and whether a text has letters."""
        words, n = Words.of(texts), len(texts)
        lettered = np.bincount(words.text, minlength=n) > 0
        scores, known = self.word_scores(words)
        use = known[words.place]
        place, text = words.place[use], words.text[use]
        totals = np.column_stack([np.bincount(text, scores[place, k], n) for k in range(len(self.languages))])
        best = totals.argmax(1)
        fits = scores[place, best[text]] >= scores[place].max(1)
        return best, np.bincount(text[fits], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1), lettered


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows (id, text, lang), about ``sample`` of each language chosen by a hash of the id.

    Languages are numbered by how many rows they have, so that a text without evidence gets the most
    frequent one. Rows without text or language are left out.
    """
    rows = docs.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    sizes = sorted((-r["count"], r["lang"]) for r in sizes)
    languages = [lang for _, lang in sizes]
    if not languages:
        return LanguageModel([], {})
    chances = docs.sparkSession.createDataFrame([(k, lang, min(1.0, -sample / n)) for k, (n, lang) in enumerate(sizes)], "language int, lang string, chance double")
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.col("chance") * 1_000_003
    rows = rows.join(F.broadcast(chances), "lang").where(chosen).select("language", "text")  # at most a thousand languages

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        language = batch["language"].to_numpy()
        _, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets):
            words = Words.of(batch["text"].slice(a, b - a).to_pylist())
            spoken = language[a:b][words.text]
            for own in np.unique(spoken).tolist():
                times = np.bincount(words.place[spoken == own], minlength=len(words.keys))
                met = np.flatnonzero(times)
                for kind in range(LONGEST + 1):
                    keys, word = words.grams(kind, met) if kind else (words.keys[met], np.arange(len(met)))
                    keys, place = np.unique(keys, return_inverse=True)
                    n = np.bincount(place, times[met][word], len(keys)).astype(np.int64)
                    same = [pa.array(np.full(len(keys), v, np.int32)) for v in (own, kind)]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(keys.view(np.int64)), pa.array(n)], ["language", "kind", "key", "n"])

    counts = map_arrow(rows, counted, "language int, kind int, key long, n long").groupBy("language", "kind", "key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language-counts")
    totals = counts.groupBy("language", "kind").agg(F.sum("n").alias("total"))  # a few rows per language
    shares = counts.join(F.broadcast(totals), ["language", "kind"]).where(F.col("n") * KNOWN >= F.col("total"))
    table = shares.select("language", "kind", "key", F.log10(F.col("n") / F.col("total")).alias("share")).toPandas()
    tables = {}
    for kind in range(LONGEST + 1):
        own = table[table["kind"] == kind]
        keys, place = np.unique(own["key"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        values = np.full((len(keys), len(languages)), UNKNOWN, np.float32)
        values[place, own["language"].to_numpy()] = own["share"]
        tables[kind] = keys, values
    return LanguageModel(languages, tables)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row (id, text): id, lang_pred, score.

    ``score`` is the share of the text's words that fit no other language better. Null texts and texts
    without a letter are ``und`` with score 0, and so is every text where the model has no language.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predicted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, offsets = text_bytes(batch["text"])
        for a, b in slices(offsets):
            texts = [t or "" for t in batch["text"].slice(a, b - a).to_pylist()]
            best, score, lettered = np.full(b - a, -1), np.zeros(b - a), np.zeros(b - a, bool)
            if model.languages:
                best, score, lettered = model.predict(texts)
            columns = [batch["id"].slice(a, b - a), pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(np.where(lettered, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    return map_arrow(docs.select("id", "text"), predicted, f"id {docs.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs, held = read_table(spark, data_dir, "documents"), held_out("doc_id", 5, 0)
    model = fit(docs.where(~held).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = predict_languages(docs.select(F.col("doc_id").alias("id"), "text"), model)
    return found.select(F.col("id").alias("doc_id"), "lang_pred", "score").select("doc_id", held.alias("held_out"), "lang_pred", "score")
