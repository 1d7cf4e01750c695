"""Toxicity scores by a sparse linear model over words, pairs of words and word beginnings.

The features of a text are its distinct words, pairs of neighbouring words, and pairs
with one word between them.  Where insults are inflected or compounded, no two may be
equal, so the beginnings of words count too, each by its share of the text.  All are
hashed to places in a fixed table.  FTRL-proximal learning gives every place a rate of
its own, and its L1 penalty keeps the weights of uninformative places at zero.  What
remains is small enough to go along with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import ALPHANUMERIC, WordHasher, Words, mix

#: Places for words and pairs, as a power of two.  Word beginnings have as many of their own.
BITS = 20
#: Places in all; the one after them is the weight of every text.
PLACES = 2 << BITS
#: Lengths of word beginnings in bytes.
HEADS = (4, 5, 6, 7)
#: A beginning that is one in so many words, or more frequent, has the value 1.
SHARE = 64
#: Words added to each text's length, so that a single word of a short text counts little.
PADDING = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Places with a weight, their weights, and the weight of every text."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of the words and pairs of some texts, and the text that each belongs to."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    hashes, owners = [words.hashes], [text]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = text[gap:] == text[:-gap]
        hashes.append(mix(words.hashes[:-gap][same] * np.uint64(factor) + words.hashes[gap:][same]))
        owners.append(text[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int32), np.concatenate(owners)


def _heads(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of all word beginnings, a row for each length, and what one adds to its value in each text."""
    places = [mix(head + np.uint64(size)) >> np.uint64(64 - BITS) for size, head in zip(HEADS, words.heads)]
    return np.array(places, dtype=np.int32) + (1 << BITS), SHARE / (np.diff(words.bounds) + PADDING)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(ALPHANUMERIC, HEADS)
    for batch in batches:
        rows, values = [], []
        for words in hasher.chunks(batch.column("text")):
            places, owners = _features(words)
            ends = np.searchsorted(np.sort(owners), np.arange(len(words.bounds)))
            places = places[np.argsort(owners, kind="stable")]
            heads, shares = _heads(words)
            for a, b, start, end, share in zip(ends[:-1], ends[1:], words.bounds[:-1], words.bounds[1:], shares):
                whole = np.unique(places[a:b])
                begun, counts = np.unique(heads[:, start:end], return_counts=True)
                rows.append(np.concatenate([whole, begun]))
                values.append(np.minimum(counts * share, 1).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(rows, pa.list_(pa.int32())),
             pa.array(values, pa.list_(pa.float32()))], names=["doc_id", "toxic", "places", "amounts"])


def _fit(epochs: int, rate: float, l1: float, l2: float):
    """FTRL-proximal logistic regression, one text at a time in the order of a hash."""
    def run(table: pa.Table) -> pa.Table:
        order = np.lexsort((table.column("doc_id").to_numpy(), table.column("turn").to_numpy())).tolist()
        labels = table.column("toxic").to_pylist()
        # views of the table, so that its texts are in memory once
        texts, heads = [[row.values.to_numpy() for row in table.column(name)] for name in ("places", "amounts")]
        pull, squares = np.zeros(PLACES + 1), np.zeros(PLACES + 1)
        penalty = np.full(PLACES + 1, l1)
        penalty[-1] = 0.0  # the weight of every text

        def weights(at: np.ndarray) -> np.ndarray:
            z = pull[at]
            shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty[at], 0)
            return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

        for _ in range(epochs):
            for i in order:
                at = np.append(texts[i], PLACES)
                amount = np.ones(len(at))
                amount[len(at) - 1 - len(heads[i]):-1] = heads[i]  # word beginnings come last
                weight = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(weight @ amount, -30, 30))) - labels[i]) * amount
                grown = squares[at] + slope * slope
                pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weight
                squares[at] = grown
        final = weights(np.arange(PLACES + 1))
        kept = np.flatnonzero(final)
        return pa.table({"place": pa.array(kept, pa.int32()), "weight": final[kept]})
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 16_000, epochs: int = 6, rate: float = 2.0,
                   l1: float = 4.0, l2: float = 0.0) -> ToxicityModel:
    """Learns from documents that ``labels`` marks with ``toxic`` 0 or 1.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  At
    most ``sample`` labelled documents are used, picked by a hash of ``doc_id``, as one
    task learns from them in turn.  A document with several labels counts as toxic if
    any says so; null ids and labels are left out.  Without labelled documents, the
    model has no weights and every score is 0.5.
    """
    marked = (labels.where("doc_id is not null and toxic in (0, 1)")
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(marked), "doc_id")
    examples = texts.select("doc_id", "toxic", "text").mapInArrow(
        _examples, "doc_id bigint, toxic int, places array<int>, amounts array<float>").withColumns(
        {"turn": F.xxhash64("doc_id"), "all": F.lit(0)})
    found = examples.groupBy("all").applyInArrow(
        _fit(epochs, rate, l1, l2), "place int, weight double").toPandas()
    every = found.place == PLACES
    return ToxicityModel(found.place[~every].to_numpy(), found.weight[~every].to_numpy(), float(found.weight[every].sum()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1.

    The whole text counts.  A text without words, null and empty ones included, has
    the score that the model gives to any text.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(ALPHANUMERIC, HEADS)
        table = np.zeros(PLACES)
        table[model.places] = model.weights
        for batch in batches:
            sums = []
            for words in hasher.chunks(batch):
                places, owners = _features(words)
                told = np.flatnonzero(table[places])  # each place counts once in a text
                told = np.unique(owners[told].astype(np.int64) << BITS | places[told])
                whole = np.bincount(told >> BITS, table[told & ((1 << BITS) - 1)], len(words.bounds) - 1)
                heads, shares = _heads(words)
                sizes, at = np.nonzero(table[heads])
                owners = np.searchsorted(words.bounds, at, side="right") - 1
                told, counts = np.unique(owners * PLACES + heads[sizes, at], return_counts=True)
                owners = told // PLACES
                begun = np.minimum(counts * shares[owners], 1) * table[told % PLACES]
                sums.append(whole + np.bincount(owners, begun, len(words.bounds) - 1))
            total = model.bias + np.concatenate([np.empty(0), *sums])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))
    return score(text)
