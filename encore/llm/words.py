"""Hashes of words and word shingles, for whole slices of texts at once.

Texts are UTF-8 bytes; A-Z count as a-z.  All hashes have 64 bits and depend
on the words alone, so they are the same in every task and every run.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)

SPACES = b" \t\n\v\f\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finish of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers(factor: int, step: int = 1) -> np.ndarray:
    """factor ** (step * n) for n below 65536."""
    powers = np.full(65536, pow(factor, step, 1 << 64), np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _power(factor: int, places: np.ndarray) -> np.ndarray:
    return _powers(factor)[places & 65535] * _powers(factor, 65536)[places >> 16]


@cache
def _tables(breaks: bytes) -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    return lower, inside


def word_hashes(texts: list[bytes], breaks: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, one text after the other, and how many words each has.

    ``breaks`` are the bytes that no word holds; a line feed must be one.
    """
    lower, inside = _tables(breaks)
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    word = inside[data]
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    grown = np.multiply.outer(_powers(_FACTOR, 65536)[: (len(data) >> 16) + 1], _powers(_FACTOR)).ravel()[: len(data)]
    sums = np.cumsum((lower[data] + np.uint64(1)) * grown, dtype=np.uint64)
    hashes = mixed((sums[ends - 1] - sums[starts - 1]) * _power(_INVERSE, starts))
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, begins))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words of one text; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(_FACTOR) + words[k : len(words) - width + 1 + k])
    return total


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, in ascending order."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts).tolist()
    return [np.unique(shingle_hashes(words[a:b], width)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
