"""Bring a published release up to date with later deliveries, without reading the earlier ones.

A release keeps the observations that it was built from.  Later deliveries are merged into
these, which shows the years in which some value changed.  Only for those years are special
emitters, groups and World added up again; all other rows come from the stored panel.
Growth, running totals and shares are then derived anew, since a change reaches every later
year and, through World, every country.  The work grows with the later deliveries and the
panel, not with the history of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators import indicators
from panelkit.operators.history import same_value
from panelkit.operators.ingest import winning_reports
from panelkit.operators.observations import CELL
from panelkit.plans import release as rel
from panelkit.plans.build import DENOMINATOR_COLUMNS, KEYS, PanelBuild, by_entity, finished_panel
from panelkit.session import materialize, run_id
from panelkit.sources.tables import RawTables

#: What indicators are derived from.
_BASE = [*KEYS, *config.MEASURES, "iso_code", *DENOMINATOR_COLUMNS]


def merged_observations(stored: DataFrame, later: DataFrame) -> DataFrame:
    """The winning delivery per cell of both tables, and whether it ``changed`` the stored value."""
    ranked = F.struct("release", "received_at", "report_id", "value", "unit")
    both = stored.withColumn("stored", F.lit(True)).unionByName(later.withColumn("stored", F.lit(False)))
    cells = both.groupBy(*CELL).agg(F.max(ranked).alias("now"), F.max(F.when(F.col("stored"), ranked)).alias("before"))
    changed = F.col("before").isNull() | ~F.col("now.value").eqNullSafe(F.col("before.value"))
    return cells.select(*CELL, "now.*", changed.alias("changed"))


def changed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per country, its years that only ``new`` has, that only ``old`` has, and whose measures differ.

    Numbers at most a billionth apart are equal.  Countries without a difference have no row.
    """
    def side(panel: DataFrame, name: str) -> DataFrame:
        return panel.select(*KEYS, F.array(*config.MEASURES).alias(name))

    added, removed = F.col("old").isNull(), F.col("new").isNull()
    equal = F.forall(F.zip_with("old", "new", same_value), lambda same: same)
    rows = side(old, "old").join(side(new, "new"), KEYS, "full")
    counts = {"added": added, "changed": ~added & ~removed & ~equal, "removed": removed}
    found = rows.groupBy(config.ENTITY).agg(*[F.count(F.when(test, 1)).alias(name) for name, test in counts.items()])
    return found.where("added + changed + removed > 0")


def refresh(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Replace the current release under ``root`` by one that holds all deliveries, and return what changed.

    The release must have been published with its observations, and all tables other than
    the emission deliveries must be those that it was built from.  Deliveries received
    before the newest one in the release are taken as known.  Without a changed value the
    release stays as it is, so a second run changes nothing.  The new release becomes current
    once it is complete; after a failure the old one stays readable and the job can be
    repeated.  Returns ``country, added, changed, removed`` (see ``changed_records``).
    """
    current = rel.latest_release(spark, root)
    stored = spark.read.parquet(rel.observations_path(current))
    old = spark.read.parquet(f"{current}/data_parquet")
    tables = RawTables(spark, tables_dir)
    reports, since = tables.emission_reports, stored.agg(F.max("received_at")).first()[0]
    if since is not None:
        reports = reports.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    later = winning_reports(reports, tables.locations, tables.name_aliases)
    observations = materialize(merged_observations(stored, later), "refresh")
    # at most as many as the span of accepted years
    years = [row[0] for row in observations.where("changed").select(config.TIME).distinct().collect()]
    observations = observations.drop("changed")
    if not years:
        return changed_records(old.limit(0), old.limit(0))

    in_years = F.col(config.TIME).isin(years)
    yearly = {name: getattr(tables, name).where(in_years) for name in ("energy_use", "denominators")}
    renewed = PanelBuild(spark, tables_dir, replaced=yearly, observations=observations.where(in_years)).denominated
    base = old.where(~in_years).select(*_BASE).unionByName(renewed.select(*_BASE))
    rows = indicators.all_indicators(by_entity(materialize(indicators.with_co2_including_luc(base), "refresh")))
    codebook = PanelBuild(spark, tables_dir, observations=observations).published_codebook()
    release = run_id()
    rel.keep_observations(observations, root, release)
    rel.publish(finished_panel(rows), codebook.withColumn("table_name", F.lit(rel.PANEL_TABLE)), root, release)

    new = spark.read.parquet(f"{rel.latest_release(spark, root)}/data_parquet")
    return changed_records(old.where(in_years), new.where(in_years))
