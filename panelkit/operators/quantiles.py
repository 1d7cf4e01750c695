"""How indicators spread over countries, from summaries that are stored once and merged at will."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch.  At 800 a rank is off by about half a percentage point.
SKETCH_SIZE = 800
PERCENTILES = (10, 25, 50, 75, 90)


def yearly_summaries(panel: DataFrame, columns: list[str]) -> DataFrame:
    """One quantile sketch (KLL) for each indicator and year with a value.

    Sketches have a bounded size and are built before the shuffle, however many rows a year has.
    """
    long = panel.unpivot(["year"], columns, "indicator", "value").where("value is not null")
    return long.groupBy("indicator", "year").agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def span_quantiles(summaries: DataFrame, spans: list[tuple[int, int]]) -> DataFrame:
    """The spread of each indicator over spans of years, from ``yearly_summaries`` alone.

    Both end years count.  Every value weighs the same, and each percentile is one of them.
    An indicator without a value in a span has no row.
    """
    asked = summaries.sparkSession.createDataFrame(spans, "first_year int, last_year int").distinct()
    years = asked.withColumn("year", F.explode(F.sequence("first_year", "last_year")))
    merged = (summaries.join(years, "year").groupBy("indicator", "first_year", "last_year")
              .agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    return merged.select(
        "indicator", "first_year", "last_year", F.kll_sketch_get_n_double("sketch").alias("reported"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100.0)).alias(f"p{p}") for p in PERCENTILES])
