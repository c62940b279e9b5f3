"""Vectorised hashing of the words and byte windows of many texts at once.

The functions take texts as Arrow hands them over (one byte buffer and the offsets of
the texts in it) and use NumPy only, so a task spends no Python step on a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character but letters and digits; bytes of other characters belong to words.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


#: A value for each byte; upper-case ASCII letters have the value of the lower-case ones.
FOLDED = constants(256, 1)
FOLDED[65:91] = FOLDED[97:123]
#: A value for each byte as it is.
EXACT = constants(256, 1)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, offsets, bytes)`` blocks of about ``size`` bytes; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1][:n]


class SpanHash:
    """Hashes of any spans of a block in constant time each, from prefix sums."""

    def __init__(self, data: np.ndarray, values: np.ndarray = EXACT):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


@dataclass
class Words:
    """The words of a block: bytes ``start`` to ``end``, a hash each; text i has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words(offsets: np.ndarray, data: np.ndarray, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash the words between separators; words differing only in the case of A-Z have one hash."""
    none = np.zeros(0, np.int64)
    if not len(data):
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    gap = separator[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[offsets] = True
    start = np.flatnonzero(~gap & edge[:-1])
    edge[1:-1] = gap[1:]
    edge[offsets] = True
    end = np.flatnonzero(~gap & edge[1:]) + 1
    return Words(start, end, SpanHash(data, FOLDED).of(start, end), np.searchsorted(start, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and where each text's hashes begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n = len(found.hash)
    factor = constants(width + 1, 2)
    counts = np.diff(found.first)
    value = np.zeros(n, np.uint64)
    valid = np.zeros(n, bool)
    if n >= width:
        for k in range(width):
            value[:n - width + 1] += found.hash[k:n - width + 1 + k] * factor[k]
        valid[:n - width + 1] = True
        for k in range(1, width):
            ends = found.first[1:] - k
            valid[ends[counts >= k]] = False
    for size in range(1, width):
        at = found.first[:-1][counts == size]
        value[at] = sum(found.hash[at + k] * factor[k] for k in range(size)) + factor[width:] * np.uint64(size)
        valid[at] = True
    first = np.zeros(n + 1, np.int64)
    np.cumsum(valid, out=first[1:])
    return mix(value[valid]), first[found.first]
