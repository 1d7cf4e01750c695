"""Ingest raw deliveries: harmonise names, convert units, set aside unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.numeric import nan_to_null
from panelkit.operators.harmonize import distinct_spellings, harmonize, name_map
from panelkit.operators.observations import latest_observations

OBSERVATION_COLUMNS = [
    "report_id", "provider", "release", "country", "iso_code", "year",
    "measure", "value", "unit", "received_at",
]

QUARANTINE_COLUMNS = ["report_id", "provider", "location", "year", "measure", "reason"]


def rejection_reason() -> F.Column:
    """First reason that makes a harmonised delivery unusable, NULL when it is usable."""
    return (
        F.when(F.col("via") == "none", F.lit("unmatched_name"))
        .when(~F.col("unit").isin(config.ACCEPTED_UNITS), F.lit("unknown_unit"))
        .when(~F.col("year").between(config.FIRST_YEAR, config.LAST_YEAR),
              F.lit("year_out_of_range"))
    )


def converted_value() -> F.Column:
    """Value in the stored unit; NaN becomes NULL."""
    factor = F.lit(None).cast("double")
    for unit, f in config.UNIT_FACTORS.items():
        if f != 1.0:
            factor = F.when(F.col("unit") == unit, F.lit(f)).otherwise(factor)
    value = nan_to_null(F.col("value"))
    return F.when(factor.isNull(), value).otherwise(value * factor)


def stored_unit() -> F.Column:
    unit = F.col("unit")
    for raw, stored in config.UNIT_RENAMES.items():
        unit = F.when(F.col("unit") == raw, F.lit(stored)).otherwise(unit)
    return unit


def with_usable_value(reports: DataFrame) -> DataFrame:
    """Deliveries whose unit and year are acceptable, whatever their name."""
    unit, year = F.col("unit").isin(config.ACCEPTED_UNITS), F.col("year").between(config.FIRST_YEAR, config.LAST_YEAR)
    return reports.where(F.coalesce(unit, F.lit(True)) & F.coalesce(year, F.lit(True)))


def winning_reports(reports: DataFrame, locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """The winning delivery per cell with its rank.

    Names are resolved first, from a scan of the spellings alone, so that all spellings
    of a country compete in one aggregation.
    """
    usable = with_usable_value(reports)
    names = name_map(distinct_spellings(usable), locations, aliases)
    matched = harmonize(usable, names).where(F.col("via") != "none")
    return latest_observations(matched.select(
        "provider", "country", "year", "measure", converted_value().alias("value"), stored_unit().alias("unit"),
        "release", "report_id", "received_at"), keep_received_at=True)


def classify_reports(reports: DataFrame, locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every delivery with its harmonised ``country`` and its ``reason`` (NULL when accepted)."""
    names = name_map(distinct_spellings(reports), locations, aliases)
    return harmonize(reports, names).withColumn("reason", rejection_reason())


def accepted_reports(classified: DataFrame) -> DataFrame:
    """Usable deliveries, converted to the stored unit; repeats are kept."""
    return classified.where(F.col("reason").isNull()).select(
        "report_id", "provider", "release", "country", "iso_code", "year", "measure",
        converted_value().alias("value"), stored_unit().alias("unit"), "received_at",
    )


def rejected_reports(classified: DataFrame) -> DataFrame:
    """Unusable deliveries with the first reason that applies; ``location`` as delivered."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_energy(energy: DataFrame, locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Primary-energy deliveries once per ``record_id``, with harmonised names.

    Rows repeated by a double load are identical, so one row per ``record_id``
    is kept.  ``matched`` says whether the name resolved; unmatched rows keep
    the trimmed spelling.
    """
    once = energy.dropDuplicates(["record_id"])
    names = name_map(distinct_spellings(energy), locations, aliases)
    return harmonize(once, names).select(
        "record_id", "provider", "country", (F.col("via") != "none").alias("matched"),
        "year", nan_to_null(F.col("primary_energy_twh")).alias("primary_energy_twh"), "release",
    )


def ingest_denominators(denominators: DataFrame) -> DataFrame:
    """One population and GDP pair per ``(location, year)``.

    The greatest non-null value of each is kept; ``conflicting`` flags keys whose
    copies carry more than one distinct non-null population or GDP.  NaN GDP is
    missing.
    """
    def differ(value):
        return F.coalesce(F.min(value) < F.max(value), F.lit(False))

    gdp = nan_to_null(F.col("gdp"))
    return denominators.groupBy("location", "year").agg(
        F.max("population").alias("population"),
        F.max(gdp).alias("gdp"),
        (differ("population") | differ(gdp)).alias("conflicting"),
    )
