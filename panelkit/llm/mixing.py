"""Repeating and leaving out documents so that their sources reach target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def _poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson distribution from 0 up to where it is 1 in double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean / k)  # of the chance of exactly k
        return F.struct(log.alias("log"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, power: float = 0.5,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """A shuffled corpus in which each source has its target share of the documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weights`` names the target
    share of each source up to a common factor; sources that it leaves out go.
    Without it, a source's share follows its number of documents to the power
    ``power``: 1 keeps the shares, 0 makes them equal.  The result has about
    ``epochs`` times as many rows as ``docs``.

    Each document is repeated by a Poisson count whose mean is the repetition rate
    of its source.  A hash of the document and ``seed`` picks the count, so a rerun
    or a recomputed task gives the same rows.  Another hash deals the copies out over
    all partitions and orders them there.

    Returns the columns of ``docs`` and ``copy``, which counts the copies of a row
    from 1; a column of that name is replaced.  Documents without a source form a
    source of their own, which ``weights`` can't name.  Rows that are equal in id
    and text get the same count.  An empty table stays empty.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("size"))
    if weights is None:
        weight = F.pow(F.col("size"), F.lit(power))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(share))).otherwise(weight)
    sizes = materialize(sizes.withColumn("weight", weight), "mixing")
    total = sizes.agg(F.sum("size").alias("documents"), F.sum("weight").alias("weights")).first()
    rate = F.col("weight") / F.lit(total.weights or 1.0) * F.lit(epochs * (total.documents or 0)) / F.col("size")
    # stored, so that Spark knows the size and broadcasts the table only if it is small
    rates = materialize(sizes.select(F.col("source").alias("origin"), _poisson_steps(rate).alias("steps")), "mixing")

    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    chance = F.shiftrightunsigned("key", 11) * F.lit(2.0 ** -53)
    copies = F.size(F.filter("steps", lambda step: step <= chance))
    rows = (rows.join(rates, F.col("from").eqNullSafe(F.col("origin"))).where("steps is not null")
            .select("row", "key", copies.alias("copies")).where("copies > 0")
            .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("number"))
            .withColumn("place", F.xxhash64("key", "number", F.lit(seed))))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() != "copy"]
    return rows.repartition("place").sortWithinPartitions("place").select(*kept, F.col("number").alias("copy"))
