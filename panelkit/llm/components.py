"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links``.

    ``links`` has two bigint columns, ``a`` and ``b``, in any direction and with
    any repeats; links with a null end are left out.  Returns ``node`` and
    ``component``, one row for each node that is linked with another one.  An
    empty table gives an empty table.

    Every pass hangs the neighbours of each node under the smallest of them,
    first the larger ones, then the smaller ones, until only stars around the
    smallest nodes remain.  A pass shuffles the links a few times, and the number
    of passes grows with the logarithm of the longest chain.  Hubs are reduced
    before the shuffle, and the joins leave their splitting to adaptive execution.
    """
    a, b = F.col("a"), F.col("b")
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = materialize(links, "components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            stars = links.select(a.alias("node"), b.alias("component"))
            return stars.union(links.select(b, b).distinct())
        seen = state
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        low = _nearest(both).select("a", F.least("a", "low").alias("low"))
        larger = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = _nearest(larger)
        smaller = larger.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = materialize(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "components")
