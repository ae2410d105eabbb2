"""Byte-pair encoding of whole texts with a lexicon of frequent words, and decoding.

For tokenizers that end words with a suffix and drop white space. Spark counts the words;
the frequent ones are compiled into a transducer with their ids, which every task maps into
memory. Other words are merged pair by pair, exactly as the tokenizer's merges say.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.encoding import PLAIN, REMEMBERED, WORD_LEVEL, byte_letters, plain_tokenizer, tokenizer_json
from eventide.llm.lexicon import Lexicon, compile_words
from eventide.llm.shared import map_arrow, open_filesystem, read_table, stored
from eventide.session import job_folder

#: Words in the lexicon.
FREQUENT_WORDS = 100_000
#: Texts encoded together, so that their new words walk the lexicon side by side.
TOGETHER = 256

#: How the tokenizer splits plain lower-case text, and characters that Python alone takes for white space.
_WORDS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_NO_SPACE = re.compile(r"[\x1c-\x1f]")
_SOLID = re.compile(r"[^\t-\r \x85\xa0  -     　]+")


class Merger:
    """Exact merges of single words, given in the tokenizer's byte alphabet."""

    def __init__(self, model: dict):
        self.vocabulary, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._codes = {pair: rank << 32 | merged for pair, (rank, merged) in self.merges.items()}

    def ids(self, word: str) -> list[int]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        parts = [*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + self.suffix]]
        return self._short(parts) if len(parts) < 100 else self._long(parts)

    def _short(self, parts: list[int]) -> list[int]:
        """Look through all pairs after each merge."""
        code, none = self._codes.get, 1 << 62
        codes = [code(pair, none) for pair in zip(parts, parts[1:])]
        while codes and (best := min(codes)) < none:
            k = codes.index(best)
            parts[k : k + 2] = [best & 0xFFFFFFFF]
            del codes[k]
            if k:
                codes[k - 1] = code((parts[k - 1], parts[k]), none)
            if k < len(codes):
                codes[k] = code((parts[k], parts[k + 1]), none)
        return parts

    def _long(self, parts: list[int]) -> list[int]:
        """Keep the pairs in a heap, so that the time doesn't grow with the square of the length."""
        following, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        merges, end = self.merges, len(parts)
        waiting = [(*merges[pair], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        heapq.heapify(waiting)
        while waiting:
            _, merged, k = heapq.heappop(waiting)
            right = following[k]
            if parts[k] < 0 or right >= end or merges.get((parts[k], parts[right]), (0, -1))[1] != merged:
                continue
            parts[k], parts[right] = merged, -1
            following[k] = after = following[right]
            if after < end:
                before[after] = k
                if pair := merges.get((merged, parts[after])):
                    heapq.heappush(waiting, (*pair, k))
            if (left := before[k]) >= 0 and (pair := merges.get((parts[left], merged))):
                heapq.heappush(waiting, (*pair, left))
        return [p for p in parts if p >= 0]


class WordEncoder:
    """Encodes and decodes texts; ids of what stands between white space are remembered."""

    def __init__(self, definition: str, lexicon: Lexicon | None):
        self._tokenizer, self._lexicon = plain_tokenizer(definition), lexicon
        self._merger = Merger(json.loads(definition)["model"])
        special = {t.content: i.to_bytes(4, "little") for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = special
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._tokens = [(self._tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self._known: dict[str, bytes] = {}

    def words(self, part: str) -> list[str]:
        """Words of a text without white space, in the tokenizer's byte alphabet."""
        if PLAIN.fullmatch(part):
            return [*map(byte_letters, _WORDS.findall(part.lower()))]
        normal = self._tokenizer.normalizer.normalize_str(part)
        return [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def learn(self, parts: set[str]) -> None:
        split = {part: self.words(part) for part in parts}
        distinct = list({word for words in split.values() for word in words})
        found = self._lexicon.find([w.encode() for w in distinct]) if self._lexicon and distinct else [None] * len(distinct)
        ids = {w: f if f is not None else np.array(self._merger.ids(w), "<u4").tobytes() for w, f in zip(distinct, found)}
        for part, words in split.items():
            self._known[part] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        solid = [(_SOLID.findall if _NO_SPACE.search(t) else str.split)(t) for t in texts]
        whole = [k for k, t in enumerate(texts) if "<" in t and self._cut and self._cut.search(t)]
        for k in whole:  # special tokens stand for themselves and split what is around them
            solid[k] = []
        new = set().union(*solid).difference(self._known)
        if len(self._known) > REMEMBERED:
            for part in list(islice(self._known, REMEMBERED // 2, None)):
                del self._known[part]
            new = set().union(*solid).difference(self._known)
        self.learn(new)
        out = [b"".join(map(self._known.__getitem__, parts)) for parts in solid]
        for k in whole:
            pieces = self._cut.split(texts[k])
            plain = iter(self.encode(pieces[::2]))
            out[k] = b"".join(next(plain) if n % 2 == 0 else self._special[p] for n, p in enumerate(pieces))
        return out

    def decode(self, ids: bytes) -> bytes:
        """The tokens of a text with spaces between them, as the tokenizer without a decoder gives them."""
        return b" ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def frequent_words(docs: DataFrame, text_col: str, most: int) -> list[str]:
    """Frequent words of all texts, in lower case and without punctuation around them: nearly ``most``, never more.

    Words are taken from a count on that a histogram of the counts gives, so that no more of them reach the driver.
    """

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for text in batch["text"]:
            found.update((text.as_py() or "").lower().split())
        words: Counter[str] = Counter()
        for part, n in found.items():
            words[part.strip(".,;:!?()\"'|")] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    counts = map_arrow(docs.select(F.col(text_col).alias("text")), counted, "word string, n long")
    totals = counts.where("word <> '' and length(word) < 40").groupBy("word").agg(F.sum("n").alias("n"))
    totals = stored(totals.withColumn("level", F.floor(F.log("n") * 16)), "word-totals", "zstd")
    left, least = most, None
    for level, size in sorted(totals.groupBy("level").count().collect(), reverse=True):  # a few hundred levels
        if size > left:
            break
        left, least = left - size, level
    return [] if least is None else [row.word for row in totals.where(F.col("level") >= least).select("word").collect()]


def compiled_lexicon(spark: SparkSession, words: list[str], definition: str) -> str:
    """Compile words with their ids, give the file to all executors, and return its name there."""
    encoder = WordEncoder(definition, None)
    distinct = {word for text in words for part in text.split() for word in encoder.words(part)}
    data = compile_words({word.encode(): encoder._merger.ids(word) for word in distinct})
    folder = job_folder(spark, "lexicon")
    name = folder.rpartition("/")[2]
    filesystem, root = open_filesystem(folder)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/{name}") as out:
        out.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_encoders: dict[str, WordEncoder] = {}


def encoded_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = FREQUENT_WORDS) -> DataFrame:
    """Encode whole texts and decode them again: ``id_col``, ids (uint32 bytes), decoded (binary).

    Ids equal those of the tokenizers library without added special tokens, truncation and
    padding. A null text counts as empty and has no ids. ``id_col`` must be a long; other columns
    are ignored.
    """
    name = compiled_lexicon(docs.sparkSession, frequent_words(docs, text_col, lexicon_words), definition)

    def encoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = WordEncoder(definition, Lexicon(SparkFiles.get(name)))
        encoder = _encoders[name]
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            ids = encoder.encode([t or "" for t in part["text"].to_pylist()])
            columns = [part["id"], pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_arrow(rows, encoded, f"`{id_col}` long, ids binary, decoded binary")


def document_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of all documents' ids and of the texts decoded from them."""
    rows = encoded_texts(read_table(spark, data_dir, "documents"), tokenizer_json(WORD_LEVEL, tokenizers))
    size = (F.octet_length("ids") / 4).cast("long")
    return rows.select("doc_id", size.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
