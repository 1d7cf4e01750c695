"""Packing of tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut.  The pieces are then placed by the sum-of-squares
rule: each goes where the squared numbers of open sequences, counted by the room left in
them, become smallest.  That keeps sequences with every amount of room at hand.

Only lengths take part in the packing.  They are dealt at random into groups of about
``GROUP`` pieces, one for a task, so the work spreads however large the corpus is, and a
group wastes less than a few sequences.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Pieces that one task packs.
GROUP = 100_000
#: Share of the pieces, the shortest ones, that fill up the rest in random order.
FILLERS = 0.3
#: Characters tokenized at once, and words whose ids a task remembers.
CHUNK, REMEMBERED = 1 << 22, 400_000


class _Words:
    """Token ids of texts, by a tokenizer that never joins what white space separates.

    Each distinct word goes to the library once, and the ids of a text are put together
    from those of its words.  To have fewer distinct words, ASCII letters are made small, as
    the tokenizer does itself, and punctuation after a letter, which always begins a
    token of its own, is set apart.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            found = self.library.encode_batch_fast(some, add_special_tokens=False)
            self.known.update((word, np.array(one.ids, dtype="<u4").tobytes()) for word, one in zip(some, found))
        return [self.known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,;:!?*)])", r"\1 \2")
        words = pc.ascii_split_whitespace(apart)
        places = words.flatten().dictionary_encode()
        found = self._ids(places.dictionary.to_pylist())
        sizes = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        place = places.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[place])))
        at = np.repeat(starts[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy())))
        return np.frombuffer(b"".join(found), dtype="<u4")[at], ends[bounds]


@cache
def _words(path: str) -> _Words:
    """The same tokenizer, and its remembered words, for all tasks of a worker."""
    return _Words(path)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        last = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHUNK, side="right"))
        yield batch.slice(start, max(1, last - start))
        start = max(start + 1, last)


def tokenized_pieces(docs: DataFrame, vocabulary: str, limit: int, end: int) -> DataFrame:
    """Each document's token ids and the id ``end``, cut into pieces of at most ``limit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary)
        for batch in batches:
            for part in _chunks(batch):
                ids, bounds = words.encode(part.column("text"))
                rows = defaultdict(list)
                for row, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
                    whole = np.append(ids[first:last], np.uint32(end)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), limit)):
                        cut = whole[start:start + limit]
                        for name, value in zip(("row", "piece", "start", "length", "ids"),
                                               (row, piece, start, len(cut), cut.tobytes())):
                            rows[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows["row"])), pa.array(rows["piece"], pa.int32()),
                     pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
                     pa.array(rows["ids"], pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def place_pieces(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length, by the sum-of-squares rule.

    Most pieces come longest first; the shortest follow in the given order, which should
    be random, and fill the gaps.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(limit + 1, np.int64)  # open sequences by the room left in them
    open_: dict[int, list[int]] = defaultdict(list)
    short = lengths <= np.quantile(lengths, FILLERS) if len(lengths) else lengths > 0
    order = np.lexsort((np.where(short, 0, -lengths), short))
    used = 0
    for at in order:
        length = int(lengths[at])
        # how the sum of squares changes, for each amount of room from ``length`` up
        change = 2 * (count[:limit - length + 1] - count[length:]) + 2
        change[0] = 1 - 2 * count[length]  # a full sequence isn't open any more
        change[count[length:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        fresh = 2 * count[limit - length] + 1 if length < limit else 0
        if change[best] <= fresh:
            room = best + length
            chosen = open_[room].pop()
            count[room] -= 1
        else:
            room, chosen, used = limit, used, used + 1
        sequence[at], offset[at] = chosen, limit - room
        if room > length:
            open_[room - length].append(chosen)
            count[room - length] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str | None = None, limit: int = 4096, end: int = 1) -> DataFrame:
    """All documents as token ids, packed into few sequences of at most ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``vocabulary`` is the
    file of a tokenizer that keeps words apart which white space separates; by default it is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  Every document ends
    with the id ``end``, so a null or empty text is that id alone.  Only documents of more
    than ``limit`` tokens are cut.  Repeated rows are packed each, null ids stay, and an
    empty table stays empty.

    Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset``, its place in that sequence.  Sequences have no gaps.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, vocabulary, limit, end)
    pieces = materialize(pieces.withColumn("key", F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-pieces.count() // GROUP))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        sequence, offset = place_pieces(table.column("length").to_numpy(), limit)
        first = table.column("group")[0].as_py() << 40
        return pa.table({"key": table.column("key"), "sequence_id": first + sequence, "offset": offset})

    order = F.xxhash64("key")
    lengths = pieces.select("key", "length", order.alias("order"), F.pmod(order, F.lit(groups)).alias("group"))
    places = lengths.groupBy("group").applyInArrow(pack, "key bigint, sequence_id bigint, offset bigint")
    return pieces.join(materialize(places, "packing"), "key").drop("key")
