"""Special-entity folds and group totals (continents, World, income and exclusion groups).

Group totals are sums over *leaf* rows: countries, territories and special
emitters, minus the special emitters that are folded into a host (they count
through the host).  Summing leaves only keeps every emitter counted once even
though groups and countries share the entity column.

All groups go through one membership table and one join-then-aggregate, so
continents, income groups and exclusion groups cost a single shuffle of the
partially aggregated ``(group, year)`` sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config

CONTINENT = "continent"
INCOME = "income"
EXCLUSION = "exclusion"
WORLD_GROUP = "world"


def fold_special_entities(panel: DataFrame, folds: DataFrame,
                          measures: list[str] | None = None) -> DataFrame:
    """Add each special emitter's values to its host, keeping the special row itself.

    Each row of a special emitter is emitted twice, once as itself and once
    relabelled as its host, and rows are then summed per key: a NULL counts as
    zero unless every summand is NULL, and a host without a row in a year where
    its special emitter has one gets a row holding the special emitter's
    values.  The panel is read once; ``folds`` is a short fixed list.
    Only ``measures`` are carried.
    """
    measures = measures or config.MEASURES
    pairs = folds.select(
        F.col("special_entity").alias(config.ENTITY), F.col("host_entity"))
    tagged = panel.join(pairs, config.ENTITY, "left")
    keys = F.when(
        F.col("host_entity").isNull(), F.array(F.col(config.ENTITY))
    ).otherwise(F.array(F.col(config.ENTITY), F.col("host_entity")))
    copies = tagged.select(F.explode(keys).alias(config.ENTITY), config.TIME, *measures)
    return copies.groupBy(config.ENTITY, config.TIME).agg(*[F.sum(c).alias(c) for c in measures])


def leaf_names(locations: DataFrame, folds: DataFrame) -> DataFrame:
    """Names of the locations whose rows are summed into group totals."""
    specials = folds.select(F.col("special_entity").alias(config.ENTITY))
    return (
        locations.where(F.col("kind").isin(config.LEAF_KINDS))
        .select(F.col("name").alias(config.ENTITY))
        .join(specials, config.ENTITY, "left_anti")
    )


def leaf_rows(panel: DataFrame, locations: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows of leaf locations."""
    return panel.join(leaf_names(locations, folds), config.ENTITY, "left_semi")


def memberships(members: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Distinct ``(group_name, group_type, member_name)`` for every computed group.

    Continents and income groups come straight from ``group_members``; an
    exclusion group has its base group's members (of any kind) minus the
    members excluded for it.
    """
    direct = members.where(F.col("group_kind").isin(CONTINENT, INCOME)).select(
        "group_name", F.col("group_kind").alias("group_type"), "member_name")
    base = members.select(F.col("group_name").alias("base_group"), "member_name")
    defs = exclusions.select("group_name", "base_group").distinct()
    dropped = exclusions.select("group_name", F.col("excluded_member").alias("member_name"))
    excl = (
        defs.join(base, "base_group")
        .join(dropped, ["group_name", "member_name"], "left_anti")
        .select("group_name", F.lit(EXCLUSION).alias("group_type"), "member_name")
    )
    return direct.unionByName(excl).distinct()


def panel_memberships(typed: DataFrame) -> DataFrame:
    """One membership per ``(group_name, member_name)``, whatever kinds list it.

    A panel has one row per group and year, so a name listed under two kinds
    is one group whose members are the union of both lists (each counted once).
    World is always computed from every leaf and is never a listed group.
    """
    return (
        typed.where(F.col("group_name") != config.WORLD)
        .select("group_name", F.lit("group").alias("group_type"), "member_name").distinct()
    )


def group_sums(leaves: DataFrame, membership: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``(group, group_type, year)`` the sum of each column over member leaf rows.

    Only groups with at least one member row that year get a row; a column is
    NULL when no member has a value.  ``country`` holds the group name and
    ``group_type`` tells the kind of group.
    """
    m = membership.select("group_name", "group_type",
                          F.col("member_name").alias(config.ENTITY))
    return (
        leaves.join(m, config.ENTITY)
        .groupBy(F.col("group_name").alias(config.ENTITY), "group_type", config.TIME)
        .agg(*[F.sum(c).alias(c) for c in columns])
    )


def world_rows(leaves: DataFrame, panel: DataFrame, measures: list[str],
               extra: list[str] | None = None) -> DataFrame:
    """World per year: the reported World value when present, else the leaf sum.

    ``extra`` columns (population, GDP, energy of members) are always leaf sums.
    """
    extra = extra or []
    sums = leaves.groupBy(config.TIME).agg(*[F.sum(c).alias(c) for c in measures + extra])
    reported = panel.where(F.col(config.ENTITY) == config.WORLD).select(
        config.TIME, *[F.col(c).alias(f"r_{c}") for c in measures])
    joined = sums.join(reported, config.TIME, "full")
    return joined.select(
        F.lit(config.WORLD).alias(config.ENTITY),
        F.lit(WORLD_GROUP).alias("group_type"),
        config.TIME,
        *[F.coalesce(F.col(f"r_{c}"), F.col(c)).alias(c) for c in measures],
        *[F.col(c) for c in extra],
    )


def group_names(members: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Every name of a group in ``group_members`` or ``group_exclusions``."""
    return (
        members.select(F.col("group_name").alias(config.ENTITY))
        .unionByName(exclusions.select(F.col("group_name").alias(config.ENTITY)))
        .distinct()
    )


def unpivot_pairs(df: DataFrame, keys: list[str], columns: list[str],
                  left: str, right: str, left_name: str, right_name: str) -> DataFrame:
    """Long form of two wide column families: one row per key and column name.

    ``left``/``right`` are prefixes of the two families (``f"{left}{c}"``).
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{left}{c}").alias(left_name),
                 F.col(f"{right}{c}").alias(right_name))
        for c in columns
    ])
    return df.select(*keys, F.inline(pairs))


def unassigned_emitters(leaves: DataFrame, members: DataFrame) -> DataFrame:
    """Leaf locations with CO2 that no continent (or no income group) lists as a member."""
    emitting = leaves.where(F.col("co2").isNotNull()).groupBy(config.ENTITY).agg(
        F.count("*").alias("years"), F.sum("co2").alias("total_co2"))
    kinds = emitting.select("*", F.explode(F.array(F.lit(CONTINENT), F.lit(INCOME))).alias("group_kind"))
    listed = members.select("group_kind", F.col("member_name").alias(config.ENTITY)).distinct()
    return kinds.join(listed, ["group_kind", config.ENTITY], "left_anti").select(
        config.ENTITY, "group_kind", "years", "total_co2")


def group_coverage(leaves: DataFrame, membership: DataFrame) -> DataFrame:
    """How completely each group's members report, per year.

    For every ``(group, kind, year)`` with at least one member row: the
    members listed, those with a row that year, those with CO2, and the share
    of listed members with CO2.  A total summed over few reporting members is
    a weak total; this report says how weak.
    """
    m = membership.select("group_name", "group_type", F.col("member_name").alias(config.ENTITY)).distinct()
    listed = m.groupBy("group_name", "group_type").agg(F.count("*").alias("members"))
    present = leaves.select(config.ENTITY, config.TIME, "co2").join(m, config.ENTITY).groupBy(
        "group_name", "group_type", config.TIME).agg(
        F.count("*").alias("reporting_members"), F.count("co2").alias("members_with_co2"))
    return present.join(listed, ["group_name", "group_type"]).select(
        "group_name", "group_type", config.TIME, "members", "reporting_members", "members_with_co2",
        F.try_divide(F.lit(100.0) * F.col("members_with_co2"), F.col("members")).alias("coverage_pct"))
