"""Summary reports over the panel and the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config


def peak_emissions(panel: DataFrame) -> DataFrame:
    """Each location's peak CO2 year and how far its latest value lies below the peak.

    One aggregation: the peak is the max of ``(co2, -year)`` (earliest year on
    ties) and the latest is the max of ``(year, co2)`` over rows with CO2.
    """
    with_co2 = panel.where(F.col("co2").isNotNull())
    agg = with_co2.groupBy(config.ENTITY).agg(
        F.max(F.struct(F.col("co2"), (-F.col(config.TIME)).alias("neg_year"))).alias("peak"),
        F.max(F.struct(F.col(config.TIME), F.col("co2"))).alias("latest"),
    )
    peak, latest = F.col("peak.co2"), F.col("latest.co2")
    return agg.select(
        config.ENTITY,
        (-F.col("peak.neg_year")).cast("int").alias("peak_year"),
        peak.alias("peak_co2"),
        F.col(f"latest.{config.TIME}").alias("latest_year"),
        latest.alias("latest_co2"),
        F.try_divide(F.lit(100.0) * (peak - latest), peak).alias("pct_below_peak"),
    )


def top_by_year(rows: DataFrame, value: str, k: int = 10) -> DataFrame:
    """The ``k`` largest rows per year by ``value``; ties by entity name ascending.

    ``row_number() <= k`` plans a partial per-partition limit before the
    shuffle, so each map task forwards at most ``k`` rows per year.
    """
    w = Window.partitionBy(config.TIME).orderBy(F.col(value).desc(), F.col(config.ENTITY))
    top = rows.where(F.col(value).isNotNull()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k)
    total = Window.partitionBy(config.TIME)
    return top.select(
        config.TIME, F.col("rank").cast("int").alias("rank"), config.ENTITY, value,
        F.try_divide(F.lit(100.0) * F.col(value), F.sum(value).over(total)).alias("share_of_top"),
    )


def latest_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per entity, the values of ``columns`` in its latest year with CO2."""
    with_co2 = rows.where(F.col("co2").isNotNull())
    agg = with_co2.groupBy(config.ENTITY).agg(
        F.max(F.struct(F.col(config.TIME), *[F.col(c) for c in columns])).alias("l"))
    return agg.select(config.ENTITY, F.col(f"l.{config.TIME}").alias("latest_year"),
                      *[F.col(f"l.{c}").alias(c) for c in columns])


def provider_coverage(observations: DataFrame) -> DataFrame:
    """Per provider and measure: cells, missing cells, locations and year span with values."""
    has = F.col("value").isNotNull()
    return observations.groupBy("provider", "measure").agg(
        F.count("*").alias("cells"),
        F.count(F.when(~has, 1)).alias("null_cells"),
        F.countDistinct(F.when(has, F.col(config.ENTITY))).alias("locations"),
        F.min(F.when(has, F.col(config.TIME))).alias("first_year"),
        F.max(F.when(has, F.col(config.TIME))).alias("last_year"),
    )
