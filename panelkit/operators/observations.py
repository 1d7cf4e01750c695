"""Authoritative observations: one value per provider, country, year and measure.

A delivery outranks another by ``(release, received_at, report_id)``.  Picking
the winner is a ``max`` over a struct that leads with those three fields, which
Spark aggregates partially on each map task: many re-deliveries of one hot cell
collapse before the shuffle, and applying batches in any order, or twice,
yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config

CELL = ["provider", "country", "year", "measure"]
OBSERVATION_TABLE = ["provider", "country", "year", "measure", "value", "unit", "release", "report_id"]


def _ranked() -> F.Column:
    return F.struct("release", "received_at", "report_id", "value", "unit")


def latest_observations(accepted: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """Winning delivery per cell; its value is kept even when it is NULL.

    Spark sorts the deliveries by the grouping columns in their order.  Countries come
    first because they differ early; there are only a few providers, so they come last.
    """
    best = accepted.groupBy("country", "year", "measure", "provider").agg(F.max(_ranked()).alias("w"))
    cols = [*CELL, "w.value", "w.unit", "w.release", "w.report_id"]
    if keep_received_at:
        cols.append("w.received_at")
    return best.select(*cols)


def observations_as_of(accepted: DataFrame, moment: F.Column) -> DataFrame:
    """The observation table as it stood at ``moment`` (deliveries received later are ignored)."""
    return latest_observations(accepted.where(F.col("received_at") <= moment))


def release_revisions(accepted: DataFrame) -> DataFrame:
    """Changes of each cell's value from one provider release to the next.

    Within a release the latest delivery counts.  A release is compared with
    the immediately preceding release of the same cell; rows are emitted where
    the values differ (NULL against a number differs, two NULLs do not).
    """
    per_release = accepted.groupBy(*CELL, "release").agg(
        F.max(F.struct("received_at", "report_id", "value")).alias("w")
    ).select(*CELL, "release", F.col("w.value").alias("value"))
    w = Window.partitionBy(*CELL).orderBy("release")
    return (
        per_release.withColumn("previous_release", F.lag("release").over(w))
        .withColumn("previous_value", F.lag("value").over(w))
        .where(F.col("previous_release").isNotNull()
               & ~F.col("value").eqNullSafe(F.col("previous_value")))
        .select(*CELL, "release", "previous_release", "previous_value", "value",
                (F.col("value") - F.col("previous_value")).alias("change"))
    )


def wide_panel(observations: DataFrame) -> DataFrame:
    """One row per ``(country, year)`` with a column per measure.

    Every key any provider reports is kept, even when all its values are NULL.
    Each measure comes from the one provider that delivers it.
    """
    aggs = [
        F.max(F.when(F.col("measure") == m, F.col("value"))).alias(col)
        for m, col in config.MEASURE_COLUMNS.items()
    ]
    return observations.groupBy(config.ENTITY, config.TIME).agg(*aggs)


def panel_changes(accepted: DataFrame, before: F.Column, after: F.Column) -> DataFrame:
    """Panel values that differ between two moments of delivery.

    Both observation states are computed in one aggregation over the
    deliveries (a conditional max per moment), so the comparison needs no join;
    deliveries received after both moments are filtered out at the scan.
    """
    ranked = F.struct("release", "received_at", "report_id", "value")
    seen = accepted.where(F.col("received_at") <= F.greatest(before, after))
    cells = seen.groupBy(*CELL).agg(
        F.max(F.when(F.col("received_at") <= before, ranked)).alias("b"),
        F.max(F.when(F.col("received_at") <= after, ranked)).alias("a"),
    )
    names = F.create_map(*[x for m, c in config.MEASURE_COLUMNS.items() for x in (F.lit(m), F.lit(c))])
    per_key = cells.where(F.col("measure").isin(list(config.MEASURE_COLUMNS))).groupBy(
        "country", "year", "measure").agg(
        F.max("b.value").alias("before"), F.max("a.value").alias("after"))
    return per_key.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "country", "year", names[F.col("measure")].alias("column"), "before", "after")
