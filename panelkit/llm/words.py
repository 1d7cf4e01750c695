"""Hashes of the words of many texts at once, computed on whole Arrow columns.

A text becomes an array of 64-bit word hashes without a Python object for any
word, so that counting, shingling and feature hashing run at numpy's speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; the working arrays take about 50 times as much.
CHUNK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII letters in lower case; every other byte stays.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def byte_class(separators: bytes) -> np.ndarray:
    """A lookup table that is true for the bytes of words, given those between words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """Hashes of consecutive words; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``heads`` has further arrays like ``hashes``, one for each length of word beginnings.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    heads: list[np.ndarray]

    def texts(self) -> Iterator[np.ndarray]:
        for start, end in zip(self.bounds[:-1], self.bounds[1:]):
            yield self.hashes[start:end]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Splits and hashes texts; one instance serves a task and keeps its tables.

    ``heads`` asks for hashes of the first so many bytes of each word as well.
    """

    def __init__(self, word_bytes: np.ndarray, heads: tuple[int, ...] = ()):
        self.word_bytes, self.heads = word_bytes, heads
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def chunks(self, texts: pa.Array) -> Iterator[Words]:
        """The words of all texts in order, some texts at a time.  A null text has none."""
        binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[binary.offset:binary.offset + len(binary) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
        first = 0
        while first < len(binary):
            last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(binary))
            yield self._hash(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        data = FOLD[data]
        inside = self.word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a text begins here
        edge[offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:len(data)], out=sums[1:])
        hashes, *heads = [mix((sums[stops] - sums[starts]) * self.down[starts]) if len(starts) else np.empty(0, np.uint64)
                          for stops in (ends, *[np.minimum(starts + size, ends) for size in self.heads])]
        return Words(hashes, np.searchsorted(starts, offsets), heads)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words.

    A text of fewer words is one shingle as a whole; a text without words has none.
    """
    if not len(words):
        return words
    length = min(size, len(words))
    total = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        total = (total ^ words[k:len(words) - length + 1 + k]) * np.uint64(0xFF51AFD7ED558CCD)
        total ^= total >> np.uint64(32)
    return np.unique(mix(total))
