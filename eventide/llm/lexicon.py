"""A minimal acyclic transducer: words sharing prefixes and suffixes in one automaton that numbers them."""

from __future__ import annotations

import io

import numpy as np

NAMES = ("keys", "targets", "skips", "ends", "ids", "bounds")


def compile_words(words: dict[bytes, list[int]]) -> bytes:
    """The automaton of ``words`` with their output ids, as a file to be memory-mapped.

    Words are added in order. When a word leaves a branch, the branch's states are replaced by
    equal ones seen before, so that the automaton is minimal. An arc's output is the number of
    words that come before it from its state; along a word the outputs add up to its place.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]  # states not closed yet: is a word's end, arcs (label, closed state)
    labels: list[int] = []
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in registry:
                registry[state] = len(states)
                states.append(state)
            path[-1][1].append((labels.pop(), registry[state]))

    ordered = sorted(w for w in words if w)
    for word in ordered:
        common = next((k for k, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
        close(common)
        for label in word[common:]:
            labels.append(label)
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    states.append((False, tuple(path[0][1])))  # the last state is the start

    reach = np.zeros(len(states), np.int64)
    keys, targets, skips = [], [], []
    for number, (final, arcs) in enumerate(states):
        before = int(final)
        for label, target in arcs:
            keys.append(number << 8 | label)
            targets.append(target)
            skips.append(before)
            before += int(reach[target])
        reach[number] = before
    outputs = [words[w] for w in ordered]
    arrays = {
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int32),
        "skips": np.array(skips, np.int32),
        "ends": np.array([final for final, _ in states], bool),
        "ids": np.array([i for ids in outputs for i in ids], np.uint32),
        "bounds": np.cumsum([0, *map(len, outputs)]).astype(np.int64),
    }
    out = io.BytesIO()
    out.write(np.array([arrays[n].nbytes for n in NAMES], np.int64).tobytes())
    for name in NAMES:
        out.write(arrays[name].tobytes() + b"\0" * (-arrays[name].nbytes % 8))
    return out.getvalue()


class Lexicon:
    """A compiled automaton, memory-mapped from its file."""

    def __init__(self, path: str):
        data, at = np.memmap(path, np.uint8, "r"), 8 * len(NAMES)
        kinds = (np.int64, np.int32, np.int32, bool, np.uint32, np.int64)
        for name, size, kind in zip(NAMES, data[:at].view(np.int64).tolist(), kinds):
            setattr(self, name, data[at : at + size].view(kind))
            at += size + -size % 8

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Output ids (uint32 bytes) of each word, or None; all words walk the automaton side by side."""
        sizes = np.array([len(w) for w in words], np.int64)
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.full(len(words), len(self.ends) - 1), np.zeros(len(words), np.int64)
        alive, depth = np.flatnonzero(sizes > 0) if len(self.keys) else np.zeros(0, np.int64), 0
        found = np.zeros(len(words), bool)
        while len(alive):
            key = state[alive] << 8 | text[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            alive, arc = alive[known], arc[known]
            state[alive] = self.targets[arc]
            place[alive] += self.skips[arc]
            depth += 1
            done = sizes[alive] == depth
            found[alive[done]] = self.ends[state[alive[done]]]
            alive = alive[~done]
        first, last = self.bounds[place].tolist(), self.bounds[np.minimum(place + 1, len(self.bounds) - 1)].tolist()
        return [self.ids[a:b].tobytes() if f else None for f, a, b in zip(found.tolist(), first, last)]
