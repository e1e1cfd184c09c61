"""Lossless compact counters for packed word n-grams.

A gram of word ids is packed into two halves, each of up to 64 bits.  An
invertible permutation scatters the pair evenly.  The leading bits of the
result, the quotient, are then stored as a position, in about two bits: one
mark per entry and one gap per quotient.  The remainder is stored in full, so
two grams never share a counter and every gram can be read back.

Filters are sorted, and merging them adds up the counts of equal entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from encore.llm.words import mixed

TURNS = 4


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def scatter(left: np.ndarray, right: np.ndarray, bits: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """A one-to-one scrambling of pairs whose halves have so many ``bits`` (a Feistel network)."""
    for turn in range(TURNS):
        left = left ^ (mixed(right + np.uint64(turn)) & _mask(bits[0]))
        right = right ^ (mixed(left + np.uint64(turn)) & _mask(bits[1]))
    return left, right


def gather(left: np.ndarray, right: np.ndarray, bits: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Undo :func:`scatter`."""
    for turn in reversed(range(TURNS)):
        right = right ^ (mixed(left + np.uint64(turn)) & _mask(bits[1]))
        left = left ^ (mixed(right + np.uint64(turn)) & _mask(bits[0]))
    return left, right


def added_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, with their summed counts (one each if not given)."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])][: len(left)])
    if counts is None:
        total = np.diff(np.r_[first, len(left)])
    else:
        total = np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], total


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpacked(rows: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(rows), 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    return wide.view("<u8").ravel().astype(np.uint64)


@dataclass(frozen=True)
class CountingFilter:
    """Counts of sorted pairs whose left halves have ``bits`` bits left to store."""

    size: int
    quotients: bytes
    remainders: bytes
    counts: bytes

    @staticmethod
    def _widths(size: int, bits: int, half: int) -> tuple[int, int, int]:
        """Bits of the quotient, and bytes of the two parts of a remainder."""
        quotient = min(bits, size.bit_length())
        return quotient, (bits - quotient + 7) // 8, (half + 7) // 8

    @classmethod
    def build(cls, left: np.ndarray, right: np.ndarray, counts: np.ndarray, bits: int, half: int) -> CountingFilter:
        """From sorted distinct pairs; ``left`` is under 2**bits, ``right`` under 2**half."""
        size = len(left)
        quotient, high, low = cls._widths(size, bits, half)
        rest = bits - quotient
        marks = np.zeros(size + (1 << quotient), np.uint8)
        marks[(left >> np.uint64(rest)).astype(np.int64) + np.arange(size)] = 1
        remainders = np.hstack([_packed(left & _mask(rest), high), _packed(right, low)])
        counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        return cls(size, np.packbits(marks).tobytes(), remainders.tobytes(), counts.tobytes())

    def entries(self, bits: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted pairs and their counts."""
        quotient, high, low = self._widths(self.size, bits, half)
        marks = np.flatnonzero(np.unpackbits(np.frombuffer(self.quotients, np.uint8)))
        rows = np.frombuffer(self.remainders, np.uint8).reshape(self.size, high + low)
        left = (marks - np.arange(self.size)).astype(np.uint64) << np.uint64(bits - quotient) | _unpacked(rows[:, :high])
        counts = np.frombuffer(self.counts, f"u{len(self.counts) // max(1, self.size) or 1}").astype(np.int64)
        return left, _unpacked(rows[:, high:]), counts
