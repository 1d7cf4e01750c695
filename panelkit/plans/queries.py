"""Named jobs over a folder of raw tables.

Each function takes ``(spark, tables_dir)`` (plus optional parameters with
defaults) and returns a DataFrame.  Jobs that write files (ingest, exports,
releases) write into a fresh folder under the session's shared checkpoint
folder unless the caller passes one, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators import balance, checks, energy, groups, history, indicators, metadata, observations, reports
from panelkit.operators import gaps, units
from panelkit.operators.harmonize import name_map, spelling_stats
from panelkit.operators.quantiles import span_quantiles, yearly_summaries
from panelkit.operators.shape import distinct_entities as _distinct_entities
from panelkit.operators.shape import entity_slice, first_attribute, latest_year as _latest_year, ordered_columns
from panelkit.operators.suggestions import suggest_names
from panelkit.operators.trends import trend_periods
from panelkit.plans import release as rel
from panelkit.plans.build import KEYS, PanelBuild
from panelkit.plans.refresh import refresh
from panelkit.session import many_columns, materialize, run_id, work_dir
from panelkit.sources import files
from panelkit.sources.catalog import (
    column_summary, documented_table, latest_version, moved_below, picked_path, scan_with_metadata)
from panelkit.sources.store import ObservationStore, write_release_commit
from panelkit.sources.tables import read_table
from panelkit.streaming import completeness
from panelkit.streaming import lateness as lateness_stream
from panelkit.streaming import observations as observation_stream

DEFAULT_AS_OF = "2023-07-01 00:00:00"
DEFAULT_CHANGES_FROM = "2023-01-01 00:00:00"
DEFAULT_CHANGES_TO = "2024-06-30 00:00:00"


def _ts(text: str) -> F.Column:
    return F.to_timestamp_ntz(F.lit(text))


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, purpose)


# -- names and ingest ---------------------------------------------------------

def harmonize_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling per provider, its canonical name and how it matched."""
    names = PanelBuild(spark, tables_dir).spellings
    return names.select("provider", F.col("location").alias("raw_name"), "country", "via")


def unmapped_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings that match no canonical name or alias, with rows and years affected.

    Rows and years come from the pre-aggregated spellings, so the deliveries
    are never joined back.
    """
    t = PanelBuild(spark, tables_dir).tables
    parts = []
    for table in ("emission_reports", "energy_use"):
        stats = name_map(spelling_stats(getattr(t, table)), t.locations, t.name_aliases)
        parts.append(
            stats.where(F.col("via") == "none")
            .groupBy(F.lit(table).alias("source_table"), "provider", "name")
            .agg(F.sum("rows").alias("rows"), F.min("first_year").alias("first_year"),
                 F.max("last_year").alias("last_year"))
        )
    return parts[0].unionByName(parts[1])


def suggested_location_names(spark: SparkSession, tables_dir: str, names: DataFrame | None = None) -> DataFrame:
    """Canonical names that unmatched spellings may stand for, so that new aliases can rescue their rows.

    ``names`` (``provider, name``) replaces the spellings that ``unmapped_location_names`` finds.
    """
    t = PanelBuild(spark, tables_dir).tables
    names = unmapped_location_names(spark, tables_dir) if names is None else names
    return suggest_names(names, t.locations, t.name_aliases)


def ingest_emission_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest deliveries: accepted rows to the observation input table, rejects to quarantine.

    Both tables are written as a new version under ``out``; the accepted rows
    are returned as read back from the written table.
    """
    b = PanelBuild(spark, tables_dir)

    def write(path):
        b.accepted.write.parquet(f"{path}/accepted")
        b.rejected.write.parquet(f"{path}/quarantine")

    return _export(spark, out, "ingest", write, lambda p, _: spark.read.parquet(f"{p}/accepted"))


def quarantined_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries ingest rejects, with the first reason that applies."""
    return PanelBuild(spark, tables_dir).rejected


def upsert_observations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the accepted deliveries into an observation store and return the stored table."""
    b = PanelBuild(spark, tables_dir)
    store = ObservationStore(spark, f"{_out(spark, out, 'upsert_observations')}/observations")
    store.merge(b.accepted, 0)
    return store.read().select(*observations.OBSERVATION_TABLE)


def observations_as_of(spark: SparkSession, tables_dir: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """The observation table as it stood at ``moment``."""
    b = PanelBuild(spark, tables_dir)
    return observations.observations_as_of(b.accepted, _ts(moment))


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each value of an observation was the authoritative one."""
    return history.observation_history(PanelBuild(spark, tables_dir).accepted)


def release_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each cell's value changed from one provider release to the next."""
    return observations.release_revisions(PanelBuild(spark, tables_dir).accepted)


def ingest_energy_use(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Primary-energy deliveries once per record, harmonised, written per provider and read back."""
    energy = PanelBuild(spark, tables_dir).energy
    columns = ["record_id", "provider", "country", "matched", "year", "primary_energy_twh", "release"]
    return _export(spark, out, "energy", lambda p: energy.write.partitionBy("provider").parquet(p),
                   lambda p, _: spark.read.parquet(p).select(*columns))


def ingest_denominators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One population and GDP pair per location and year, conflicts flagged."""
    return PanelBuild(spark, tables_dir).denominators


def first_iso_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's ISO code from its earliest delivered row (kept when NULL)."""
    accepted = PanelBuild(spark, tables_dir).accepted
    return first_attribute(accepted, "iso_code", ["year", "report_id"]).select(
        config.ENTITY, "first_year", "iso_code")


def iso_code_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries delivered both with and without an ISO code."""
    return checks.iso_code_gaps(PanelBuild(spark, tables_dir).accepted)


def provider_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each provider covers per measure."""
    return reports.provider_coverage(PanelBuild(spark, tables_dir).observations)


# -- panel --------------------------------------------------------------------

def merged_emissions_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per location and year from the authoritative observations."""
    return PanelBuild(spark, tables_dir).merged


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations of the merged panel with their rank in code-point order."""
    return _distinct_entities(PanelBuild(spark, tables_dir).merged)


def latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest year of the merged panel and its row count."""
    return _latest_year(PanelBuild(spark, tables_dir).merged)


def panel_changes_between(spark: SparkSession, tables_dir: str, before: str = DEFAULT_CHANGES_FROM,
                          after: str = DEFAULT_CHANGES_TO) -> DataFrame:
    """Panel values that differ between two moments of delivery."""
    accepted = PanelBuild(spark, tables_dir).accepted
    return observations.panel_changes(accepted, _ts(before), _ts(after))


def negative_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative values in emission columns that cannot legitimately be negative."""
    merged = PanelBuild(spark, tables_dir).merged
    return checks.negative_values(merged, KEYS, config.NON_NEGATIVE)


def combine_energy_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One primary-energy series, the first listed provider taking precedence."""
    return PanelBuild(spark, tables_dir).combined_energy


def energy_provider_disagreement(spark: SparkSession, tables_dir: str,
                                 threshold: float = 0.05) -> DataFrame:
    """Keys where both energy providers report and differ by more than ``threshold``."""
    return energy.provider_disagreement(PanelBuild(spark, tables_dir).energy, threshold)


# -- groups -------------------------------------------------------------------

def fold_special_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged panel with special emitters added to their hosts."""
    return PanelBuild(spark, tables_dir).folded


def region_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent and World totals per year from member locations."""
    return PanelBuild(spark, tables_dir).aggregates(groups.CONTINENT, groups.WORLD_GROUP)


def income_group_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income-group totals per year from member locations."""
    return PanelBuild(spark, tables_dir).aggregates(groups.INCOME)


def exclusion_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of groups defined as a base group minus named members."""
    return PanelBuild(spark, tables_dir).aggregates(groups.EXCLUSION)


def group_totals_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations plus computed group rows (provider-sent group totals replaced)."""
    return PanelBuild(spark, tables_dir).group_totals


def world_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-reported World totals against the sum of leaf locations."""
    b = PanelBuild(spark, tables_dir)
    leaves = b.leaves(b.folded)
    sums = leaves.groupBy(config.TIME).agg(*[F.sum(c).alias(f"s_{c}") for c in config.MEASURES])
    world = b.folded.where(F.col(config.ENTITY) == config.WORLD).select(
        config.TIME, *[F.col(c).alias(f"r_{c}") for c in config.MEASURES])
    pairs = groups.unpivot_pairs(world.join(sums, config.TIME), [config.TIME], config.MEASURES,
                                 "r_", "s_", "reported", "leaf_sum")
    return pairs.where(F.col("reported").isNotNull() & F.col("leaf_sum").isNotNull()).select(
        config.TIME, "measure", "reported", "leaf_sum",
        (F.col("reported") - F.col("leaf_sum")).alias("difference"),
        F.try_divide(F.lit(100.0) * (F.col("reported") - F.col("leaf_sum")), F.col("reported"))
        .alias("pct_difference"))


def regional_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-sent continent totals against the totals computed from members."""
    b = PanelBuild(spark, tables_dir)
    continents = b.tables.group_members.where(F.col("group_kind") == groups.CONTINENT).select(
        F.col("group_name").alias(config.ENTITY)).distinct()
    sent = b.folded.join(continents, config.ENTITY, "left_semi").select(
        *KEYS, *[F.col(c).alias(f"r_{c}") for c in config.MEASURES])
    computed = b.aggregates(groups.CONTINENT).select(
        *KEYS, *[F.col(c).alias(f"c_{c}") for c in config.MEASURES])
    pairs = groups.unpivot_pairs(sent.join(computed, KEYS, "left"), KEYS, config.MEASURES,
                                 "r_", "c_", "reported", "computed")
    return pairs.where(F.col("reported").isNotNull()).select(
        *KEYS, "measure", "reported", "computed",
        (F.col("reported") - F.col("computed")).alias("difference"))


def balanced_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations' emissions, adjusted as little as possible to add up to the totals that providers report."""
    b = PanelBuild(spark, tables_dir)
    return balance.balance_totals(b.folded, b.leaves(b.folded), b.tables.group_members, config.NON_NEGATIVE)


def conflicting_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years and columns whose reported totals contradict each other or their members."""
    return balance.conflicting_totals(balanced_totals(spark, tables_dir))


def unassigned_emitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf locations with CO2 that belong to no continent or no income group."""
    b = PanelBuild(spark, tables_dir)
    return groups.unassigned_emitters(b.leaves(b.folded), b.tables.group_members)


def group_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, kind and year: listed members, reporting members and CO2 coverage."""
    b = PanelBuild(spark, tables_dir)
    return groups.group_coverage(b.leaves(b.folded), b.membership)


def top_emitters_by_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest emitting countries and territories per year."""
    b = PanelBuild(spark, tables_dir)
    countries = b.tables.locations.where(F.col("kind").isin(config.COUNTRY_KINDS)).select(
        F.col("name").alias(config.ENTITY))
    rows = b.folded.join(countries, config.ENTITY, "left_semi").select(*KEYS, "co2")
    return reports.top_by_year(rows, "co2", k)


# -- denominators and indicators ----------------------------------------------

def attach_denominators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group-totals panel with ISO code, population, GDP and primary energy."""
    return PanelBuild(spark, tables_dir).denominated


def empty_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with no value besides keys and ISO code."""
    panel = PanelBuild(spark, tables_dir).denominated
    values = [*config.MEASURES, "population", "gdp", "primary_energy_consumption"]
    return checks.empty_rows(panel, values).select(*KEYS)


def _derived(spark: SparkSession, tables_dir: str, columns: dict, emissions_only: bool = False) -> DataFrame:
    """Indicators by name; ``emissions_only`` leaves population, GDP and energy unread."""
    b = PanelBuild(spark, tables_dir)
    base = b.emission_base if emissions_only else b.indicator_base()
    return base.select(*KEYS, *[c.alias(n) for n, c in columns.items()])


def co2_including_luc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual CO2 including land-use change."""
    return PanelBuild(spark, tables_dir).emission_base.select(*KEYS, "co2_including_luc")


def per_capita_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions per person (tonnes) and energy per person (kWh)."""
    return _derived(spark, tables_dir, indicators.per_capita_columns())


def per_gdp_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions (kg) and energy (kWh) per international dollar."""
    return _derived(spark, tables_dir, indicators.per_gdp_columns())


def per_unit_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilograms of CO2 per kWh of primary energy."""
    return _derived(spark, tables_dir, indicators.per_unit_energy_columns())


def trade_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net CO2 embedded in trade (consumption minus production)."""
    return _derived(spark, tables_dir, {"trade_co2": indicators.trade_columns()["trade_co2"]}, True)


def trade_co2_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net CO2 embedded in trade as a percentage of production emissions."""
    return _derived(spark, tables_dir, {"trade_co2_share": indicators.trade_columns()["trade_co2_share"]}, True)


def co2_growth_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year absolute change of CO2, with and without land-use change."""
    g = indicators.growth_columns()
    return _derived(spark, tables_dir, {k: v for k, v in g.items() if k.endswith("_abs")}, True)


def co2_growth_prct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year percentage change of CO2, with and without land-use change."""
    g = indicators.growth_columns()
    return _derived(spark, tables_dir, {k: v for k, v in g.items() if k.endswith("_prct")}, True)


def cumulative_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of CO2 by source."""
    return _derived(spark, tables_dir, indicators.cumulative_columns(), True)


def _shares(spark: SparkSession, tables_dir: str, shares: dict[str, str],
            cumulative: bool = False) -> DataFrame:
    base = materialize(PanelBuild(spark, tables_dir).emission_base)
    if cumulative:
        base = indicators.add_columns(base, indicators.cumulative_columns())
    world = indicators.world_of(base, sorted(set(shares.values())))
    return indicators.with_world_shares(base, world, shares).select(*KEYS, *shares)


def share_of_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual CO2 by source as a percentage of the World total of the same year."""
    return _shares(spark, tables_dir, indicators.share_global_inputs())


def share_of_global_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative CO2 by source as a percentage of World's cumulative total."""
    return _shares(spark, tables_dir, indicators.share_global_cumulative_inputs(), cumulative=True)


def share_of_warming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution to warming as a percentage of World's temperature change."""
    return _shares(spark, tables_dir, indicators.WARMING_SHARE)


def country_latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's latest year with CO2 and its headline indicators that year."""
    b = PanelBuild(spark, tables_dir)
    full = b.full_panel
    countries = b.tables.locations.where(F.col("kind").isin(config.COUNTRY_KINDS)).select(
        F.col("name").alias(config.ENTITY))
    rows = full.where(~F.col("is_aggregate")).join(countries, config.ENTITY, "left_semi")
    return reports.latest_profile(
        rows, ["co2", "co2_per_capita", "share_global_co2", "cumulative_co2", "population"])


def peak_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's peak CO2 year and how far its latest value lies below it."""
    return reports.peak_emissions(PanelBuild(spark, tables_dir).group_totals)


def trend_breaks(spark: SparkSession, tables_dir: str, penalty: float = 0.2, shortest: int = 5) -> DataFrame:
    """The periods of steady growth of each location's CO2, and how far its level jumps between them."""
    return trend_periods(PanelBuild(spark, tables_dir).group_totals, "co2", penalty, shortest)


def country_series(spark: SparkSession, tables_dir: str, column: str = "co2") -> DataFrame:
    """``country, year, value`` of one merged column above zero, for countries and territories."""
    b = PanelBuild(spark, tables_dir)
    countries = b.tables.locations.where(F.col("kind").isin(config.COUNTRY_KINDS)).select(F.col("name").alias(config.ENTITY))
    return b.merged.where(F.col(column) > 0).join(countries, config.ENTITY, "left_semi").select(
        *KEYS, F.col(column).alias("value"))


def emission_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, column, year, value`` of the merged emission columns that can't be negative."""
    return PanelBuild(spark, tables_dir).merged.unpivot(KEYS, config.NON_NEGATIVE, "column", "value").select(
        "country", "column", "year", "value")


def estimated_gaps(spark: SparkSession, tables_dir: str, values: DataFrame | None = None) -> DataFrame:
    """Estimates and their ranges for the missing years of every emission series.

    ``values`` (``country, column, year, value``) replaces those of the merged panel.
    """
    return gaps.estimated_gaps(materialize(emission_values(spark, tables_dir) if values is None else values, "series"))


def misstated_units(spark: SparkSession, tables_dir: str, reports: DataFrame | None = None) -> DataFrame:
    """Observations that fit their series only after a conversion of units.

    ``reports`` replaces the stored emission deliveries.
    """
    b = PanelBuild(spark, tables_dir, replaced=None if reports is None else {"emission_reports": reports})
    return units.misstated_units(b.observations)


#: Every decade, and all years as a whole.
DEFAULT_SPANS = [*[(year, year + 9) for year in range(1750, 2030, 10)], (1750, 2023)]


def indicator_quantiles(spark: SparkSession, tables_dir: str, spans: list[tuple[int, int]] | None = None) -> DataFrame:
    """How per-capita indicators spread over countries in any span of years, from stored yearly summaries."""
    b = PanelBuild(spark, tables_dir)
    countries = b.tables.locations.where(F.col("kind").isin(config.COUNTRY_KINDS)).select(
        F.col("name").alias(config.ENTITY))
    columns = indicators.per_capita_columns()
    rows = b.indicator_base().join(countries, config.ENTITY, "left_semi").select(
        config.TIME, *[c.alias(n) for n, c in columns.items()])
    return span_quantiles(materialize(yearly_summaries(rows, list(columns)), "summaries"), spans or DEFAULT_SPANS)


def build_emissions_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published panel: 79 columns, empty rows removed, pinned columns first."""
    full = PanelBuild(spark, tables_dir).full_panel.drop("is_aggregate")
    values = [c for c in full.columns if c not in ("country", "year", "iso_code")]
    return checks.drop_empty_rows(full, values).select(*ordered_columns(full.columns))


def country_records(spark: SparkSession, tables_dir: str, country: str = config.WORLD) -> DataFrame:
    """The published yearly records of one location, without its name and code."""
    return entity_slice(PanelBuild(spark, tables_dir).published, country)


def emission_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes in CO2, split into the effects of population, income, energy and carbon intensity."""
    return indicators.emission_drivers(PanelBuild(spark, tables_dir).denominated)


# -- metadata -----------------------------------------------------------------

def strip_detail_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short descriptions with detail-on-demand links removed."""
    return metadata.stripped_short_descriptions(PanelBuild(spark, tables_dir).unique_indicators)


def apply_metadata_overrides(spark: SparkSession, tables_dir: str,
                             publisher: str = config.DEFAULT_PUBLISHER) -> DataFrame:
    """Indicator metadata with the key-column overrides applied."""
    return PanelBuild(spark, tables_dir).overridden(publisher)


def describe_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator's one-line codebook description."""
    return metadata.descriptions(PanelBuild(spark, tables_dir).overridden(dated=False))


def source_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable label for every origin of every indicator."""
    return metadata.source_labels(PanelBuild(spark, tables_dir).overridden())


def distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator's distinct source labels, first-seen order, joined by '; '."""
    return metadata.sources(PanelBuild(spark, tables_dir).overridden())


def build_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One codebook row per column of every documented table, in data order."""
    return PanelBuild(spark, tables_dir).codebook


def rejected_codebook_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented tables left out of the codebook and the key columns they lack."""
    return metadata.rejected_tables(PanelBuild(spark, tables_dir).unique_indicators)


def export_codebook(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one codebook CSV per table and read the files back."""
    codebook = PanelBuild(spark, tables_dir).codebook
    return _export(spark, out, "codebook", lambda p: files.write_codebook(codebook, p),
                   lambda p, _: files.read_codebook(spark, p))


def metadata_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata problems the codebook cannot use cleanly."""
    b = PanelBuild(spark, tables_dir)
    return metadata.metadata_warnings(b.unique_indicators, b.overridden())


def whitespace_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented column names containing white space."""
    names = PanelBuild(spark, tables_dir).unique_indicators.select(*metadata.INDICATOR_KEY)
    return checks.whitespace_names(names)


def uppercase_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented column names that are not entirely lower case."""
    names = PanelBuild(spark, tables_dir).unique_indicators.select(*metadata.INDICATOR_KEY)
    return checks.non_lowercase_names(names)


def published_columns() -> list[str]:
    """Column order of the published panel's data file."""
    return ordered_columns(config.PUBLISHED_COLUMNS)


def panel_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The codebook of the published panel: what each column means, its unit and all its sources."""
    return PanelBuild(spark, tables_dir).published_codebook()


def undocumented_columns(spark: SparkSession, tables_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Published data columns that a codebook does not list.

    ``columns`` (by default those of the published panel) are checked against the
    panel's own codebook, as table ``published_panel``, and that of every documented table.
    """
    b = PanelBuild(spark, tables_dir)
    own = b.published_codebook(dated=False).select(F.lit(rel.PANEL_TABLE).alias("table_name"), "column")
    others = metadata.build_codebook(b.overridden(dated=False)).select("table_name", "column")
    tables = others.select("table_name").union(spark.createDataFrame([(rel.PANEL_TABLE,)], "table_name string"))
    names = F.array(*[F.lit(c) for c in columns or published_columns()])
    data = tables.distinct().select("table_name", F.explode(names).alias("column_name"))
    return checks.undocumented_columns(data, own.union(others))


def codebook_order_mismatches(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                              columns: list[str] | None = None) -> DataFrame:
    """Positions where a codebook's order and the data order disagree.

    By default the published panel's own codebook is compared with its columns;
    ``table_name`` picks the codebook of a documented table instead.
    """
    b = PanelBuild(spark, tables_dir)
    if table_name is None:
        codebook = b.published_codebook(dated=False)
    else:
        codebook = metadata.build_codebook(b.overridden(dated=False)).where(F.col("table_name") == table_name)
    return checks.order_mismatches(rel.column_positions(spark, columns or published_columns()), codebook)


def deprecated_names_in_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that still use deprecated location names."""
    t = PanelBuild(spark, tables_dir).tables
    parts = []
    for table in ("emission_reports", "energy_use"):
        rows = getattr(t, table).select("provider", "location")
        parts.append(checks.deprecated_names(rows, t.deprecated_names).groupBy(
            F.lit(table).alias("source_table"), "provider", "location").agg(F.count("*").alias("rows")))
    return parts[0].unionByName(parts[1])


def duplicate_denominator_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-years delivered more than once and whether the copies disagree."""
    dens = read_table(spark, tables_dir, "denominators")
    return checks.duplicate_keys(dens, ["location", "year"], ["population", "gdp"]).select(
        "location", "year", "rows", "distinct_values", "conflicting")


def select_latest_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog entry the build should load, per name, namespace and channel."""
    return latest_version(read_table(spark, tables_dir, "dataset_catalog"))


# -- exports and releases -----------------------------------------------------

def _export_panel(b: PanelBuild) -> DataFrame:
    return b.denominated.drop("is_aggregate")


def _export(spark: SparkSession, out: str | None, purpose: str, write, read) -> DataFrame:
    """Write one export as a new version under ``out`` and make it current.

    The previous version stays readable until the commit row of the new one
    is appended; nothing is deleted.
    """
    root = _out(spark, out, purpose)
    version = run_id()
    path = f"{root}/{version}/{purpose}"
    token = write(path)
    result = read(path, token)
    write_release_commit(spark, root, version, result.agg(F.count("*").alias("rows")))
    return result


def export_panel_csv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the panel CSV and read it back as text, one row per data line."""
    panel = _export_panel(PanelBuild(spark, tables_dir))
    return _export(spark, out, "panel_csv", lambda p: files.write_panel_csv(panel, p),
                   lambda p, columns: files.read_panel_csv(spark, p, columns))


def export_entity_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one JSON document per location and read the documents back."""
    panel = _export_panel(PanelBuild(spark, tables_dir))
    return _export(spark, out, "entity_json", lambda p: files.write_entity_json(panel, p),
                   lambda p, _: files.read_entity_json(spark, p))


def load_documented_panel(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the published panel with its column metadata, load both, and list the loaded columns."""
    b = PanelBuild(spark, tables_dir)
    path = f"{_out(spark, out, 'documented_panel')}/{run_id()}"
    panel = rel.with_column_metadata(b.published, b.published_codebook())
    with many_columns(spark):
        panel.write.parquet(path)
    return column_summary(*scan_with_metadata(spark, path))


def release_inputs(b: PanelBuild, table_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The published panel and the codebook that gates it.

    That is the panel's own codebook, or with ``table_name`` that of a documented table.
    """
    if table_name is not None:
        return b.published, b.codebook.where(F.col("table_name") == table_name)
    return b.published, b.published_codebook().withColumn("table_name", F.lit(rel.PANEL_TABLE))


def publish_release(spark: SparkSession, tables_dir: str, out: str | None = None,
                    table_name: str | None = None, reports: DataFrame | None = None) -> DataFrame:
    """Gate the finished panel on its codebook, then write the whole release.

    ``reports`` replaces the stored emission deliveries, for example by those received
    up to some moment.
    """
    rel.require_order(codebook_order_mismatches(spark, tables_dir, table_name))
    root, release = _out(spark, out, "releases"), run_id()
    replaced = None if reports is None else {"emission_reports": reports}
    stored = rel.keep_observations(PanelBuild(spark, tables_dir, replaced=replaced).observations, root, release)
    panel, codebook = release_inputs(PanelBuild(spark, tables_dir, observations=stored), table_name)
    return rel.publish(panel, codebook, root, release)


def refresh_release(spark: SparkSession, tables_dir: str, release_root: str) -> DataFrame:
    """Apply the deliveries received since the current release to it, and count the changed years of each country."""
    return refresh(spark, tables_dir, release_root)


def release_from_catalog(spark: SparkSession, catalog: DataFrame, dataset: tuple[str, str, str],
                         store: str | None = None, out: str | None = None) -> DataFrame:
    """Load the version of a dataset that the catalog selects, and publish its data and codebook in every format.

    ``dataset`` is its name, namespace and channel.  ``store`` is a folder that holds a copy of the
    catalog's files; without it they are read from their own paths.  Fails before anything is written if the catalog or the store lacks the dataset.
    Returns the artifacts with the path that they were made from.
    """
    path = picked_path(catalog, dataset)
    panel, codebook = documented_table(spark, path if store is None else moved_below(store, path))
    report = rel.publish(panel, codebook.withColumn("table_name", F.lit(rel.PANEL_TABLE)), _out(spark, out, "releases"))
    return report.select("artifact", F.lit(path).alias("path"), "row_count")


def validate_release(spark: SparkSession, tables_dir: str, release_root: str | None = None) -> DataFrame:
    """Re-read the current release and count the violations of the five release checks.

    Without ``release_root`` a release is first published into a fresh folder.
    """
    if release_root is None:
        release_root = _out(spark, None, "releases")
        publish_release(spark, tables_dir, release_root)
    deprecated = read_table(spark, tables_dir, "deprecated_names")
    return rel.validate(spark, rel.latest_release(spark, release_root), deprecated)


# -- streaming ----------------------------------------------------------------

EMISSION_FILES = "emission_reports*.parquet"


def stream_observations_latest(spark: SparkSession, tables_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Consume the emission deliveries as a stream and return the maintained table."""
    work = work_dir(spark, "stream_observations_latest")
    stored = observation_stream.run_observation_stream(
        spark, tables_dir, tables_dir, work, EMISSION_FILES, files_per_batch)
    return stored.select(*observations.OBSERVATION_TABLE)


def stream_release_lateness(spark: SparkSession, tables_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Rows and late rows per provider release, counted as the deliveries stream in."""
    work = work_dir(spark, "stream_release_lateness")
    stream = observation_stream.delivery_stream(spark, tables_dir, EMISSION_FILES, files_per_batch)
    return lateness_stream.run_lateness_stream(spark, stream, work)


def stream_quarantine(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Consume the emission deliveries as a stream and return the rejected ones, each once."""
    work = work_dir(spark, "stream_quarantine")
    observation_stream.run_observation_stream(spark, tables_dir, tables_dir, work, EMISSION_FILES, files_per_batch)
    return observation_stream.read_quarantine(spark, f"{work}/quarantine")


def stream_missing_measures(spark: SparkSession, tables_dir: str, days: int = 7,
                            files_per_batch: int | None = None) -> DataFrame:
    """Which releases still lacked measures some days after they began to arrive, as deliveries stream in."""
    stream = observation_stream.delivery_stream(spark, tables_dir, EMISSION_FILES, files_per_batch)
    work = work_dir(spark, "stream_missing_measures")
    return completeness.missing_measures(completeness.run_arrival_stream(spark, stream, work), days)
