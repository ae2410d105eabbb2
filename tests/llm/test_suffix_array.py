import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.suffix_array import permuted_common_prefixes, suffix_array


def shared(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def check(text):
    order = suffix_array(np.array(text, np.int64))
    text = list(map(int, text))
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    prefixes = permuted_common_prefixes(np.array(text, np.int64), order)
    for a, b in zip(expected, expected[1:]):
        assert prefixes[b] == shared(text[a:], text[b:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_small_texts(text):
    check(text)


@pytest.mark.parametrize("text", ["", "a", "mississippi", "a" * 300, "ab" * 200, "abcab" * 90 + "a", "".join(chr(97 + i * i % 7) for i in range(900))])
def test_repetitive_texts(text):
    check(list(text.encode()))


def test_longer_random_texts():
    rng = np.random.default_rng(2)
    for symbols in (2, 20, 250):
        check(rng.integers(0, symbols, 3000))
