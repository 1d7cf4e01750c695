"""How text filters interact: what each removes in every order they may be applied in.

Texts are read once, to note which filters each document fails.  From then on only counts
matter: documents of one part that fail the same filters form a cell, at most 32 of them.
SQL folds take each cell through all orders, and sums over the cells give the report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize

#: The letters stand for: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
_MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _failed(text: bytes, length: int) -> int:
    """The filters that a text of ``length`` characters fails by itself, as bits: A is 1, B is 2 and so on."""
    words = text.split()
    tests = [len(words) < 50,
             100 * len(set(words)) < 65 * len(words),
             100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * length,
             len(text) > len(text.translate(None, SYMBOLS))]
    return sum(test << place for place, test in enumerate(tests))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the failed filters and a digest in place of each text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        failed = [_failed(text.as_py(), length) for text, length in zip(texts, pc.utf8_length(batch.column("text")).to_pylist())]
        same = [hashlib.sha256(text.as_py()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(same, pa.binary())],
            names=["doc_id", "part", "failed", "same"])


def _cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents``, ``good`` and ``toxic`` counts of each ``part`` and set of ``failed`` filters.

    The first document with a text passes the filter for copies, and all others fail it.  So
    the cells follow from two sums, over all rows and over one row of each text, and no join
    meets a text with very many copies.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.mapInArrow(_mark, "doc_id bigint, part string, failed int, same binary")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    marked = materialize(marked.join(known, "doc_id", "left"), "filter-audit")

    kind = ["part", "failed", "good", "bad"]
    rows = marked.groupBy(*kind).agg(F.count("*").alias("rows"))
    first = marked.groupBy("same").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    first = first.groupBy(*kind).agg(F.count("*").alias("rows"))
    copy = F.col("failed").bitwiseOR(_COPY)
    counts = (rows.withColumn("failed", copy).unionByName(first)
              .unionByName(first.withColumns({"failed": copy, "rows": -F.col("rows")})))
    return counts.groupBy("part", "failed").agg(
        F.sum("rows").alias("documents"),
        *[F.sum(F.when(F.col(flag), F.col("rows")).otherwise(0)).alias(name)
          for flag, name in (("good", "good"), ("bad", "toxic"))])


def _fold(order: Column) -> Column:
    """One cell's way through the filters of ``order``: a struct of counts for each step."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(F.lit(True).alias("there"), F.array().cast(
        f"array<struct<filter_order:string,step:int,{','.join(f'{name}:bigint' for name in _MEASURES)}>>").alias("steps"))

    def apply(state: Column, step: Column) -> Column:
        bit = F.element_at(F.create_map(*[F.lit(x) for i, letter in enumerate(FILTERS) for x in (letter, 1 << i)]),
                           F.substr(order, step, F.lit(1)))
        fails = F.col("failed").bitwiseAND(bit) > 0
        removed = state["there"] & fails
        weights = {"kept": (state["there"] & ~fails, "documents"), "removed": (removed, "documents"),
                   "redundant": (~state["there"] & fails, "documents"),
                   "unique_fails": (F.col("failed") == bit, "documents"),
                   "good_lost": (removed, "good"), "toxic_lost": (removed, "toxic")}
        counts = [F.when(test, F.col(weight)).otherwise(zero).alias(name) for name, (test, weight) in weights.items()]
        return F.struct((state["there"] & ~fails).alias("there"), F.concat(state["steps"], F.array(
            F.struct(order.alias("filter_order"), step.alias("step"), *counts))).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, apply, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each source, step by step, for all 120 orders.

    A document fails filter A with under 50 words, B if under 65 percent of its words are
    distinct, C if over 5 percent of its characters are capitals A-Z, D with any of
    ``#$%&*|``, and E if a document with a smaller ``doc_id`` has the same text, removed or
    not.  Words are what ASCII white space separates.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (1 or not) for some of them.  Other columns are ignored.  A null text is an
    empty one, a null source an empty name.  Rows that repeat both id and text are copies of
    one another; a null id counts as the smallest.  A document with several labels is good or
    toxic if any says so.  Without documents the report is empty.

    Returns a row per ``part`` (source), ``filter_order`` and ``step`` from 1: the documents
    ``kept`` after the step and ``removed`` by it, those that its filter would remove but an
    earlier one has (``redundant``) and those that fail no other filter (``unique_fails``);
    the good and the toxic ones among the removed; and ``shapley``, the documents that its
    filter removes summed over all orders, which shares out the losses fairly.
    """
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = _cells(docs, labels).select("part", F.explode(F.flatten(F.transform(orders, _fold))).alias("at"))
    place = ["part", "filter_order", "step"]
    report = steps.select("part", "at.*").groupBy(*place).agg(*[F.sum(name).alias(name) for name in _MEASURES])
    filter_ = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return report.select(*place, *_MEASURES, F.sum("removed").over(filter_).alias("shapley"))
