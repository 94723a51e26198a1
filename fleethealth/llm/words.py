"""Hashes of all words and word shingles of many texts at once, as NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_rng = np.random.default_rng(20)
#: A random 64-bit number for each byte, the same for upper and lower case of A to Z.
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts laid end to end: byte span, 64-bit hash and text number."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(20, n - 1).bit_length() if n > 1 << 20 else 1 << 20
            ones = np.ones(size, np.uint64)
            ones[1:] = np.uint64(_BASE)
            cls.up = np.multiply.accumulate(ones)
            ones[1:] = np.uint64(_INVERSE)
            cls.down = np.multiply.accumulate(ones)
        return cls.up, cls.down


def split_words(texts: list[bytes]) -> Words:
    """Words are runs without white space; hashes ignore the case of A to Z."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    up, down = _Powers.to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    value = mix((total[end] - total[start]) * down[start])
    text = np.searchsorted(np.cumsum(sizes + 1), start, "right")
    return Words(start, end, value, text)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words, in order.

    A text with fewer words, but at least one, has a single shingle: all its words.
    """
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    owner = np.concatenate([words.text, np.full(size, -1)])
    value = np.zeros(n, np.uint64)
    for i in range(size):
        inside = owner[i:n + i] == words.text
        value = value * np.uint64(_BASE) + np.where(inside, padded[i:n + i], np.uint64(0))
    first = np.diff(words.text, prepend=-1) != 0
    keep = inside | first  # the last loop's ``inside`` says that the whole run fits
    return mix(value[keep]), words.text[keep]


def word_counts(texts: list[bytes]) -> np.ndarray:
    """Number of words in each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    start = np.flatnonzero(np.diff(_IS_SPACE[data].view(np.int8), prepend=np.int8(1)) < 0)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    return np.diff(np.searchsorted(start, ends), prepend=0)
