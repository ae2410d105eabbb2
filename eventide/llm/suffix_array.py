"""Suffix arrays by induced sorting and permuted common prefixes, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _induce(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``order`` and append each entry's left neighbour, if ``wanted``, to its symbol's bucket.

    A stretch of the scan is handled at once. It ends before the first slot that the stretch
    itself fills, since only the entries up to there are final.
    """
    at, n, step = 0, len(order), 256
    while at < n:
        end = min(at + step, n)
        while True:
            left = order[at:end]
            left = left[left > 0] - 1
            left = left[wanted[left]]
            if not len(left):
                break
            symbols = text[left]
            first = int(heads[symbols].min())
            if first >= end:
                break
            end = first
        step = step * 2 if end == at + step else max(64, (end - at) * 2)
        if len(left):
            by_symbol = np.argsort(symbols, kind="stable")
            symbols = symbols[by_symbol]
            runs = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            sizes = np.diff(np.append(runs, len(symbols)))
            order[heads[symbols] + np.arange(len(symbols)) - np.repeat(runs, sizes)] = left[by_symbol]
            heads[symbols[runs]] += sizes
        at = end


def _sorted_from(text: np.ndarray, lms: np.ndarray, smaller: np.ndarray, ends: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from leftmost-smaller ones given in order within each symbol."""
    n = len(text)
    order = np.full(n, -1, np.int64)
    symbols = text[lms]
    by_symbol = np.argsort(symbols, kind="stable")
    symbols = symbols[by_symbol]
    from_end = np.searchsorted(symbols, symbols, "right") - np.arange(len(lms))
    order[ends[symbols] - from_end] = lms[by_symbol]
    larger, heads = ~smaller, heads.copy()
    order[heads[text[n - 1]]] = n - 1  # the end of the text is the smallest suffix and induces the last one
    heads[text[n - 1]] += 1
    _induce(order, text, larger, heads)
    order[smaller[order] & (order >= 0)] = -1
    _induce(order[::-1], text, smaller, n - ends)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a non-negative integer array in lexicographic order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = text.astype(np.int64)
    rises = np.append(text[:-1] < text[1:], False)
    decided = np.append(text[:-1] != text[1:], True)
    deciding = np.minimum.accumulate(np.where(decided, np.arange(n), n)[::-1])[::-1]
    smaller = rises[deciding]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads = ends - counts
    order = _sorted_from(text, lms, smaller, ends, heads)
    if len(lms) < 2:
        return order

    # Name the leftmost-smaller substrings in the order found; equal ones share a name.
    number = np.full(n, -1, np.int64)
    number[lms] = np.arange(len(lms))
    ranked = number[order]
    ranked = ranked[ranked >= 0]
    length = np.append(np.diff(lms), n)
    one, other = ranked[:-1], ranked[1:]
    maybe = np.flatnonzero(length[one] == length[other])
    same = np.zeros(len(one), bool)
    offset = 0
    while len(maybe):
        maybe = maybe[text[lms[one[maybe]] + offset] == text[lms[other[maybe]] + offset]]
        done = length[one[maybe]] == offset
        same[maybe[done]] = True
        maybe = maybe[~done]
        offset += 1
    names = np.empty(len(lms), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(~same)])
    if same.any():
        ranked = suffix_array(names)
    return _sorted_from(text, lms[ranked], smaller, ends, heads)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position: symbols its suffix shares with the suffix before it in order.

    Where the symbols to the left agree too, the value is its left neighbour's less one;
    only the others are compared, seven symbols (below 512) at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    compared = (before < 1) | (here == 0)
    rest = np.flatnonzero(~compared)
    compared[rest] = text[rest - 1] != text[before[rest] - 1]
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(7, np.int64)])
    packed = np.zeros(n + 1, np.int64)
    for k in range(7):
        packed = packed << 9 | padded[k : k + n + 1]
    own = np.flatnonzero(compared & (before >= 0))
    shared = np.zeros(n, np.int64)
    active, offset = own, 0
    while len(active):
        differ = packed[np.minimum(active + offset, n)] ^ packed[np.minimum(before[active] + offset, n)]
        stop = differ != 0
        agree = (differ[stop, None] >> np.arange(54, -1, -9) == 0).sum(1)
        shared[active[stop]] = offset + agree
        active = active[~stop]
        offset += 7
    last = np.maximum.accumulate(np.where(compared, here, 0))
    return np.maximum(shared[last] - (here - last), 0)
