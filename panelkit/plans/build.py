"""The panel build as a chain of lazily built stages.

``PanelBuild(spark, root)`` wires the operators from raw deliveries to the
published panel.  Each stage is built once per ``PanelBuild`` and reused by
later stages, so one job is one Catalyst plan.  Stages that several branches
of one plan read (the panel with denominators, for the World join) can be
materialised to cut the lineage.

Order of work (ratios are not additive, so they come last)::

    harmonise names -> convert units -> latest observation per cell
      -> wide panel -> fold special emitters -> group totals
      -> denominators and energy -> growth, running totals, shares -> ratios
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators import energy as energy_ops
from panelkit.operators import checks, groups, indicators, ingest, metadata, observations
from panelkit.operators.harmonize import distinct_spellings, name_map, spelling_stats
from panelkit.operators.shape import ordered_columns
from panelkit.session import many_columns, materialize
from panelkit.sources.tables import RawTables

KEYS = [config.ENTITY, config.TIME]
DENOMINATOR_COLUMNS = ["population", "gdp", "primary_energy_consumption"]


def by_entity(rows: DataFrame) -> DataFrame:
    """Deal out rows by ranges of countries before the many derived columns are added.

    Windows, the order of rows and documents per country then need no further shuffle.
    """
    return rows.repartitionByRange(F.asc_nulls_last(config.ENTITY))


def stored(panel: DataFrame) -> DataFrame:
    """A panel-sized stage written once and read back by the stages that reuse it."""
    with many_columns(panel.sparkSession):
        return materialize(panel)


def finished_panel(indicator_rows: DataFrame) -> DataFrame:
    """The published panel: its documented columns in order, without rows that hold no value."""
    panel = checks.drop_empty_rows(indicator_rows, [*config.MEASURES, *DENOMINATOR_COLUMNS])
    return panel.select(*ordered_columns(config.PUBLISHED_COLUMNS))


class PanelBuild:
    """Stages of one panel build over the raw tables under ``root``.

    ``replaced`` gives DataFrames to use instead of stored tables.  ``observations``, in the
    form of ``winning_reports``, spares the build from reading the emission deliveries.
    """

    def __init__(self, spark: SparkSession, root: str, energy_providers: list[str] | None = None,
                 replaced: dict[str, DataFrame] | None = None, observations: DataFrame | None = None):
        self.spark = spark
        self.tables = RawTables(spark, root, replaced)
        self.energy_providers = energy_providers or config.ENERGY_PROVIDERS
        self.given_observations = observations

    # -- names and ingest ---------------------------------------------------

    @cached_property
    def spellings(self) -> DataFrame:
        """Every ``(provider, location)`` spelling with its resolution."""
        t = self.tables
        return name_map(distinct_spellings(t.emission_reports, t.energy_use), t.locations, t.name_aliases)

    @cached_property
    def classified(self) -> DataFrame:
        t = self.tables
        return ingest.classify_reports(t.emission_reports, t.locations, t.name_aliases)

    @cached_property
    def accepted(self) -> DataFrame:
        return ingest.accepted_reports(self.classified)

    @cached_property
    def rejected(self) -> DataFrame:
        return ingest.rejected_reports(self.classified)

    @cached_property
    def energy(self) -> DataFrame:
        t = self.tables
        return ingest.ingest_energy(t.energy_use, t.locations, t.name_aliases)

    @cached_property
    def denominators(self) -> DataFrame:
        return ingest.ingest_denominators(self.tables.denominators)

    # -- observations and the wide panel ------------------------------------

    @cached_property
    def observations(self) -> DataFrame:
        """The winning delivery per cell."""
        if self.given_observations is not None:
            return self.given_observations
        t = self.tables
        return ingest.winning_reports(t.emission_reports, t.locations, t.name_aliases)

    @cached_property
    def merged(self) -> DataFrame:
        return observations.wide_panel(self.observations)

    @cached_property
    def folded(self) -> DataFrame:
        """The merged panel with special emitters folded into their hosts.

        Group totals, reconciliations and denominators all read it, so it is
        materialised once instead of being re-derived from the deliveries by
        every branch.
        """
        return stored(groups.fold_special_entities(self.merged, self.tables.entity_folds))

    @cached_property
    def combined_energy(self) -> DataFrame:
        return energy_ops.combine_providers(self.energy, self.energy_providers)

    # -- groups -------------------------------------------------------------

    @cached_property
    def membership(self) -> DataFrame:
        t = self.tables
        return groups.memberships(t.group_members, t.group_exclusions)

    def leaves(self, panel: DataFrame) -> DataFrame:
        t = self.tables
        return groups.leaf_rows(panel, t.locations, t.entity_folds)

    def group_rows(self, panel: DataFrame, extra: list[str] | None = None,
                   by_kind: bool = False) -> DataFrame:
        """Computed rows of every group (continents, World, income, exclusions) over ``panel``.

        With ``by_kind`` each kind of group is summed over its own member list
        (``group_type`` tells which); otherwise a group has one row per year
        over all the members any kind lists for it, as the panel needs.
        """
        extra = extra or []
        leaves = self.leaves(panel)
        membership = self.membership if by_kind else groups.panel_memberships(self.membership)
        sums = groups.group_sums(leaves, membership, config.MEASURES + extra)
        world = groups.world_rows(leaves, panel, config.MEASURES, extra)
        return sums.unionByName(world)

    def aggregates(self, *types: str) -> DataFrame:
        rows = self.group_rows(self.folded, by_kind=True)
        return rows.where(F.col("group_type").isin(*types)).select(*KEYS, *config.MEASURES)

    def _location_rows(self, panel: DataFrame) -> DataFrame:
        """Rows that are not groups: provider-sent group totals and World are dropped."""
        t = self.tables
        names = groups.group_names(t.group_members, t.group_exclusions)
        return panel.where(F.col(config.ENTITY) != config.WORLD).join(names, config.ENTITY, "left_anti")

    @cached_property
    def group_totals(self) -> DataFrame:
        """Locations plus computed group rows, with ``is_aggregate``."""
        plain = self._location_rows(self.folded).select(
            *KEYS, *config.MEASURES, F.lit(False).alias("is_aggregate"))
        computed = self.group_rows(self.folded).select(
            *KEYS, *config.MEASURES, F.lit(True).alias("is_aggregate"))
        return plain.unionByName(computed)

    # -- denominators -------------------------------------------------------

    @cached_property
    def denominated(self) -> DataFrame:
        """The group-totals panel with ISO code, population, GDP and primary energy.

        Location rows take their own denominators; group rows take sums over the
        same member rows as their emissions, except that a group's own primary
        energy series wins when it has one.
        """
        t = self.tables
        dens = self.denominators.select(
            F.col("location").alias(config.ENTITY), config.TIME, "population", "gdp")
        own_energy = stored(self.combined_energy.select(*KEYS, "primary_energy_consumption"))
        base = stored(self.folded.join(dens, KEYS, "left").join(own_energy, KEYS, "left"))
        plain = self._location_rows(base).withColumn("is_aggregate", F.lit(False))
        computed = (
            self.group_rows(base, DENOMINATOR_COLUMNS)
            .drop("group_type")
            .withColumnRenamed("primary_energy_consumption", "_members_energy")
            .join(own_energy, KEYS, "left")
            .withColumn("primary_energy_consumption",
                        F.coalesce(F.col("primary_energy_consumption"), F.col("_members_energy")))
            .drop("_members_energy")
            .withColumn("is_aggregate", F.lit(True))
        )
        iso = t.locations.select(F.col("name").alias(config.ENTITY), "iso_code")
        rows = plain.unionByName(computed).join(iso, config.ENTITY, "left")
        return rows.select(*KEYS, *config.MEASURES, "is_aggregate", "iso_code",
                           F.col("population").cast("long").alias("population"), "gdp",
                           "primary_energy_consumption")

    @cached_property
    def emission_base(self) -> DataFrame:
        """The group-totals panel plus ``co2_including_luc``: all that indicators of emissions alone need."""
        return indicators.with_co2_including_luc(self.group_totals)

    def indicator_base(self, reuse: bool = False) -> DataFrame:
        """The denominated panel plus ``co2_including_luc``; materialised when ``reuse``."""
        df = indicators.with_co2_including_luc(self.denominated)
        return stored(df) if reuse else df

    @cached_property
    def full_panel(self) -> DataFrame:
        """Every published column: inputs plus all derived indicators."""
        return indicators.all_indicators(by_entity(self.indicator_base(reuse=True)))

    @cached_property
    def published(self) -> DataFrame:
        """The published panel, see ``finished_panel``."""
        return finished_panel(self.full_panel)

    # -- metadata -----------------------------------------------------------

    @cached_property
    def unique_indicators(self) -> DataFrame:
        return metadata.unique_indicators(self.tables.indicators)

    @cached_property
    def latest_year_value(self) -> int | None:
        """Greatest year of the merged panel, from the years of each usable spelling.

        Observations that were given, or a folded panel that is already stored, hold the same years.
        """
        known = self.given_observations if self.given_observations is not None else vars(self).get("folded")
        if known is not None:
            return known.agg(F.max(config.TIME)).first()[0]
        t = self.tables
        years = name_map(spelling_stats(ingest.with_usable_value(t.emission_reports)), t.locations, t.name_aliases)
        return years.where(F.col("via") != "none").agg(F.max("last_year").alias("year")).first()["year"]

    def _apply_overrides(self, indicators: DataFrame, publisher: str, dated: bool) -> DataFrame:
        year = self.latest_year_value if dated else None
        return metadata.apply_overrides(indicators, F.lit(None if year is None else str(year)), publisher)

    def overridden(self, publisher: str = config.DEFAULT_PUBLISHER, dated: bool = True) -> DataFrame:
        """Column metadata with the fixed texts of the key columns.

        Their synthetic origin bears the panel's latest year.  Jobs that don't show
        origins leave out the date and so read no deliveries.
        """
        return self._apply_overrides(self.unique_indicators, publisher, dated)

    @cached_property
    def codebook(self) -> DataFrame:
        return metadata.build_codebook(self.overridden())

    def published_codebook(self, dated: bool = True) -> DataFrame:
        """The codebook of the published panel's own columns; ``dated`` as in ``overridden``."""
        documented = metadata.published_metadata(self.tables.panel_indicators, self.unique_indicators)
        return metadata.panel_codebook(documented, self._apply_overrides(documented, config.DEFAULT_PUBLISHER, dated))
