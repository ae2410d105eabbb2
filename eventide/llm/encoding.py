"""Token ids of whole texts by the tokenizers library, asked only once for each new word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import islice

TOKENIZER_DIR = "TOKENIZER_DIR"
BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

#: A space inside a run of white space, where a text can't be cut before the space.
_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")
#: Words whose ids a worker remembers.
REMEMBERED = 800_000

#: Text of ASCII and Latin-1 letters without spaces and apostrophes, and its tokens.
PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
#: The same over several lines, and its words; a single line end is one of them.
_LINES = re.compile(rf"{PLAIN.pattern}(?:\n{PLAIN.pattern})*")
_WORDS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|\n|[^A-Za-zÀ-ÖØ-öø-ÿ0-9\n]+")
#: The byte alphabet: unprintable bytes, in order, are the characters from 256 on.
_SHIFTED = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}

_encoders: dict[int, "TextEncoder"] = {}


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], file), encoding="utf-8") as f:
        return f.read()


def plain_tokenizer(definition: str):
    """The library's tokenizer without truncation and padding, on this task's core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters(word: str) -> str:
    """A word in the byte alphabet of the tokenizers: one character per UTF-8 byte."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_SHIFTED)


class Remembered(dict[str, bytes]):
    """Ids of the texts asked for, each made once."""

    def __init__(self, make: Callable[[str], bytes]):
        self._make = make

    def __missing__(self, text: str) -> bytes:
        ids = self[text] = self._make(text)
        return ids

    def forget(self) -> None:
        """Make room when there are too many. The texts met first are the frequent ones and stay."""
        if len(self) > REMEMBERED:
            for text in list(islice(self, REMEMBERED // 2, None)):
                del self[text]


class TextEncoder:
    """Encodes texts for byte-level tokenizers that begin a token at a space before a word.

    Such a tokenizer never joins what stands before that space with what follows, so ids of
    a text are those of its space-separated parts. Texts with longer white space around a
    space, or with the text of a special token, are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = plain_tokenizer(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Ids of text after a space, and of words that follow others without one.
        self._known, self._joined = Remembered(self._part), Remembered(self._unspaced)

    @classmethod
    def shared(cls, definition: str) -> TextEncoder:
        """This worker's encoder, which outlives a task."""
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word in the byte alphabet by the library's own model."""
        return array("I", [t.id for t in self._tokenizer.model.tokenize(word)]).tobytes()

    def _unspaced(self, text: str) -> bytes:
        """Ids of text that begins without a space."""
        return self._word(text) if text.isascii() and text.isalpha() else self._whole(text)

    def _part(self, part: str) -> bytes:
        """Ids of text without a space that stands after one; words with marks around them share those of the word."""
        if not _LINES.fullmatch(part):
            return b"".join([self._word(word) for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(" " + part)])
        first, *others = _WORDS.findall(part)
        if not others:
            return self._word("Ġ" + byte_letters(part))
        return self._known[first] + b"".join(map(self._joined.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if _RUN.search(text) or any(s in text for s in self._special):
            return self._whole(text)
        first, *parts = text.split(" ")
        self._known.forget()
        self._joined.forget()
        return (self._unspaced(first) if first else b"") + b"".join(map(self._known.__getitem__, parts))
