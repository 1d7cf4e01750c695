"""Byte-level byte-pair encoding of texts with a public vocabulary, and its inverse.

A pattern splits a text into pieces, and each piece is encoded by itself.  New pieces
become rows of padded matrices, bucketed by length, so that numpy merges the pairs of
thousands of pieces at once.  As most pieces of a corpus repeat, every task keeps the
ones that it has encoded.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the public vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space, and words with the marks around them and one space before.  The
#: pattern never joins two of them, so their ids can be kept.  White space is that of Unicode.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Bytes of a bucket's matrix at most, unless one piece alone is longer.
MATRIX_BYTES = 1 << 16
#: Chunks and pieces that a task remembers.
KEPT_PIECES = 150_000
#: Characters of text that are split at once.
PART_BYTES = 1 << 19

_NONE = np.int32(2**31 - 1)  # the rank of a pair that the vocabulary doesn't merge


class PairTable:
    """The vocabulary's pairs of tokens in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(2 * len(left) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, _NONE)
        keys, slots = left << 32 | right, self._slots(left << 32 | right)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.merged[slots[placed]] = keys[placed], merged[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, merged, slots = keys[rest], merged[rest], (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or a larger number than any token."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.merged[slots], _NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.keys) - 1)
            hit = self.keys[slots] == keys[open_]
            found[open_[hit]] = self.merged[slots[hit]]
            rest = ~hit & (self.keys[slots] != -1)
            open_, slots = open_[rest], slots[rest]
        return found


def _tokens(lines: bytes) -> dict[int, bytes]:
    """The byte string of each id, from lines of base64 tokens and their ranks."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


class BytePairs:
    """A vocabulary of byte strings, whose ids are their ranks."""

    def __init__(self, lines: bytes):
        self.ids = {token: rank for rank, token in _tokens(lines).items()}
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        splits = np.array([(self.ids[token[:k]], self.ids[token[k:]], rank) for token, rank in self.ids.items()
                           for k in range(1, len(token)) if token[:k] in self.ids and token[k:] in self.ids],
                          dtype=np.int64).reshape(-1, 3)
        self.pairs = PairTable(*splits.T)
        self.pattern, self.chunks = regex.compile(PATTERN), re.compile(CHUNKS)
        self.kept: dict[str, bytes] = {}
        # If merging, one pair at a time, rebuilds every token from its bytes, then a
        # merge never makes a pair that is older than itself.
        self.ordered = False
        tokens = list(self.ids)
        self.ordered = all(len(ids) == 4 for ids in self._encode_pieces(tokens, known={}))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.chunks.findall(text) for text in texts]
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        new = [chunk for chunk in set(chain.from_iterable(split)) if chunk not in self.kept]
        pieces = [self.pattern.findall(chunk) for chunk in new]
        unknown = [piece for piece in set(chain.from_iterable(pieces)) if piece not in self.kept]
        self.kept.update(zip(unknown, self._encode_pieces([piece.encode() for piece in unknown])))
        ids = self.kept.__getitem__
        self.kept.update([(chunk, b"".join(map(ids, own))) for chunk, own in zip(new, pieces) if len(own) > 1])
        return [b"".join(map(ids, chunks)) for chunks in split]

    def _encode_pieces(self, pieces: list[bytes], known: dict[bytes, int] | None = None) -> list[bytes]:
        known = self.ids if known is None else known
        found = [b""] * len(pieces)
        longer = []
        for i, piece in enumerate(pieces):
            if piece in known:
                found[i] = known[piece].to_bytes(4, "little")
            else:
                longer.append(i)
        longer.sort(key=lambda i: len(pieces[i]))
        while longer:
            width = 2 * len(pieces[longer[0]])  # a bucket holds pieces of up to twice its shortest
            count = bisect_right(longer, width, key=lambda i: len(pieces[i]))
            count = max(1, min(count, MATRIX_BYTES // width))
            bucket, longer = longer[:count], longer[count:]
            for i, ids in zip(bucket, self._merge([pieces[i] for i in bucket])):
                found[i] = ids
        return found

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merges the oldest pair of every row, leftmost first, until no pair is left.

        In an ordered vocabulary, later occurrences of that pair would be merged next
        in any case, so one round takes them all.
        """
        sizes = np.array([len(p) for p in pieces])
        filled = np.arange(sizes.max()) < sizes[:, None]
        rows = np.full(filled.shape, -1, dtype=np.int32)
        rows[filled] = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        found: list[bytes] = [b""] * len(pieces)
        places = np.arange(len(pieces))
        while True:
            ranks = np.full(rows.shape, _NONE)
            pair = rows[:, 1:] >= 0
            ranks[:, :-1][pair] = self.pairs.ranks(rows[:, :-1][pair], rows[:, 1:][pair])
            oldest = ranks.min(axis=1)
            done = oldest == _NONE
            ids, ends = rows[done], 4 * np.cumsum((rows[done] >= 0).sum(axis=1))
            ids = ids[ids >= 0].astype("<u4").tobytes()
            for place, start, end in zip(places[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                found[place] = ids[start:end]
            if done.all():
                return found
            rows, ranks, places, oldest = rows[~done], ranks[~done], places[~done], oldest[~done]
            at = ranks == oldest[:, None]
            if self.ordered:  # of overlapping occurrences, every second one counts
                column = np.arange(rows.shape[1], dtype=np.int32)
                before = np.maximum.accumulate(np.where(at, -1, column), axis=1)
                at &= (column - before) % 2 == 1
            else:
                first = at.argmax(axis=1)
                at[:] = False
                at[np.arange(len(at)), first] = True
            rows = np.where(at, oldest[:, None], rows)
            rows[:, 1:][at[:, :-1]] = -1
            left = rows >= 0
            sizes = left.sum(axis=1)
            compact = np.full((len(rows), sizes.max()), -1, dtype=np.int32)
            compact[np.arange(sizes.max()) < sizes[:, None]] = rows[left]
            rows = compact


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> BytePairs:
    return BytePairs(lines)


def _read(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _parts(batch: pa.Array) -> Iterator[list]:
    """The values of a column, about ``PART_BYTES`` at a time, so that few pieces are in memory."""
    part, held = [], 0
    for value in batch:
        part.append(value.as_py())
        held += len(part[-1] or "")
        if held >= PART_BYTES:
            yield part
            part, held = [], 0
    yield part


def encode_text(text: Column, path: str | None = None) -> Column:
    """The token ids of a text, as the bytes of little-endian unsigned 32-bit integers.

    Training readers map this form straight from a file.  ``path`` names a vocabulary
    of base64 tokens and ranks, read once where the plan is made; without it, it is
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.  Strings that
    look like special tokens are ordinary text.  A null or empty text has no ids.
    """
    lines = _read(path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(lines)
        for batch in batches:
            yield pa.array([ids for part in _parts(batch) for ids in vocabulary.encode([x or "" for x in part])], pa.binary())
    return encode(text)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The bytes of the text that ``encode_text`` encoded.  Null ids give no bytes.

    An id that is not in the vocabulary fails the job.
    """
    lines = _read(path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _tokens(lines).__getitem__  # merging needs far more memory than this
        for batch in batches:
            yield pa.array([b"".join(map(token, np.frombuffer(value.as_py() or b"", dtype="<u4").tolist()))
                            for value in batch], pa.binary())
    return decode(ids)
