"""Observations delivered in the wrong unit, recognised by their distance from the series' other values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config

#: What mixing up million tonnes of carbon, tonnes of carbon and million tonnes of CO2 multiplies a value by.
MISTAKES = [factor for up in (config.CO2_PER_CARBON, 1e6, config.CO2_PER_CARBON * 1e6) for factor in (up, 1 / up)]


def misstated_units(observations: DataFrame, years: int = 10, fewest: int = 3, slack: float = 1.25) -> DataFrame:
    """Observations that fit their series only after a conversion of units.

    ``observations`` has one row per provider, country, year and measure, of which those in million
    tonnes of CO2 and above zero take part.  ``expected`` is the median of the series' other values
    at most ``years`` years away; with fewer than ``fewest`` of them a row can't be judged.  A row is
    returned if its value is one of the factors of ``MISTAKES`` times the expected one, give or take
    the factor ``slack``.  ``corrected`` is the value divided by that factor.

    A window holds one value a year, so none grows with the deliveries.
    """
    series = ["provider", "country", "measure"]
    near = Window.partitionBy(*series).orderBy("year").rangeBetween(-years, years)
    rows = observations.where((F.col("unit") == "MtCO2") & (F.col("value") > 0)).withColumn(
        "near", F.collect_list(F.struct("year", "value")).over(near))
    others = F.sort_array(F.transform(F.filter("near", lambda x: x["year"] != F.col("year")), lambda x: x["value"]))
    rows = rows.withColumn("near", others).where(F.size("near") >= fewest)
    lower, upper = F.floor((F.size("near") - 1) / 2).cast("int"), F.floor(F.size("near") / 2).cast("int")
    rows = rows.withColumn("expected", (F.get("near", lower) + F.get("near", upper)) / 2)
    share = F.col("value") / F.col("expected")
    factor = F.coalesce(*[F.when(share.between(f / slack, f * slack), F.lit(f)) for f in MISTAKES])
    return rows.withColumn("factor", factor).where("factor is not null").select(
        "provider", "country", "year", "measure", "report_id", "value", "expected", "factor",
        (F.col("value") / F.col("factor")).alias("corrected"))
