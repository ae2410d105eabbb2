"""Numpy views of text columns: bytes, words and hashes without a Python object per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes 9 to 13 and 32 separate words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes with A-Z read as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Longest span hashed eight bytes at a time; BLAKE2 takes over beyond it.
_LONG = 1024
_KEEP = (np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)) - np.uint64(1)
_KEEP = np.append(_KEEP, np.uint64(2**64 - 1))

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text (one more than texts); null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, past last) of about ``size`` bytes; a longer text comes alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def prefix_hashes(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Running polynomial hash before each byte and at the end; ``fold`` reads A-Z as a-z."""
    n = len(data)
    while len(_powers[0]) <= n:
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            _powers[k] = np.concatenate([_powers[k], _powers[k] * np.uint64(pow(base, len(_powers[k]), 1 << 64))])
    out = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * _powers[0][:n], out=out[1:])
    return out


def inverse_powers(n: int) -> np.ndarray:
    """Factors that bring prefix differences of ``n`` neighbouring starts to one scale, after ``prefix_hashes``."""
    return _powers[1][:n]


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes give equal hashes wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * _powers[1][starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, mixed anew after every eight bytes, so that no pattern of bytes collides more."""
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    left, at = ends - starts, starts
    out = mixed(left.astype(np.uint64) + np.uint64(_MULTIPLIER))
    for k in np.flatnonzero(left > _LONG).tolist():
        digest = hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    live = np.flatnonzero((left > 0) & (left <= _LONG))
    left, at, state = left[live], at[live], out[live]
    while len(live):
        state = mixed(state ^ (eights[at] & _KEEP[np.minimum(left, 8)]))
        done = left <= 8
        out[live[done]] = state[done]
        more = ~done
        live, left, at, state = live[more], left[more] - 8, at[more] + 8, state[more]
    return out


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of ``letters`` (a mark per byte value); ``offsets`` begin at 0 for ``data``."""
    solid = letters[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
