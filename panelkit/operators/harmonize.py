"""Map raw location spellings to canonical names.

Matching happens once per distinct ``(provider, raw name)`` rather than once per
delivery: spellings are reduced before anything is shuffled, so the joins
against ``locations`` and ``name_aliases`` stay small.

The resolved spellings are stored before they are joined back to the
deliveries.  Spark then knows their size: it broadcasts them while they are
few, and beyond that splits the partitions of frequent spellings such as "World".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import name_key, normalise_name
from panelkit.session import materialize

SPELLING = ["provider", "location"]
RESOLVED = ["name", "country", "via"]


def spelling_stats(deliveries: DataFrame) -> DataFrame:
    """Per ``(provider, location)``: delivered rows and the first and last year.

    A partially aggregated ``groupBy``, so a hot spelling collapses on each map
    task before the shuffle.
    """
    return deliveries.groupBy(*SPELLING).agg(
        F.count("*").alias("rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def distinct_spellings(*deliveries: DataFrame) -> DataFrame:
    """Every ``(provider, location)`` of any number of delivery tables, once."""
    return reduce(DataFrame.union, [d.select(*SPELLING) for d in deliveries]).distinct()


def alias_keys(aliases: DataFrame) -> DataFrame:
    """Aliases keyed by normalised, case-folded raw name; repeated rows count once."""
    return (
        aliases.select(
            "provider",
            name_key(normalise_name(F.col("raw_name"))).alias("key"),
            F.col("canonical_name"),
        )
        .groupBy("provider", "key")
        .agg(F.min("canonical_name").alias("canonical_name"))
    )


def name_map(spellings: DataFrame, locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each ``(provider, location)`` spelling.

    Adds ``name`` (the normalised spelling), ``country`` (the canonical name,
    or the normalised spelling when unmatched) and ``via``: ``name`` for a
    canonical-name match, ``alias`` for an alias match (this provider's alias
    first, then a provider-independent one), ``none`` otherwise.  Other
    columns of ``spellings`` are kept.
    """
    keyed = spellings.withColumn("name", normalise_name(F.col("location"))).withColumn(
        "key", name_key(F.col("name")))
    canon = locations.select(name_key(F.col("name")).alias("key"), F.col("name").alias("canon"))
    akeys = alias_keys(aliases)
    own = akeys.where(F.col("provider").isNotNull()).select(
        "provider", "key", F.col("canonical_name").alias("own_alias"))
    shared = akeys.where(F.col("provider").isNull()).select(
        "key", F.col("canonical_name").alias("shared_alias"))
    resolved = (
        keyed.join(canon, "key", "left")
        .join(own, ["provider", "key"], "left")
        .join(shared, "key", "left")
    )
    via = (
        F.when(F.col("canon").isNotNull(), F.lit("name"))
        .when(F.col("own_alias").isNotNull() | F.col("shared_alias").isNotNull(), F.lit("alias"))
        .otherwise(F.lit("none"))
    )
    extra = [c for c in spellings.columns if c not in SPELLING]
    return resolved.select(
        *SPELLING,
        "name",
        F.coalesce("canon", "own_alias", "shared_alias", "name").alias("country"),
        via.alias("via"),
        *extra,
    )


def harmonize(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``name``, ``country`` and ``via`` to each delivery row by its exact spelling.

    ``names`` comes from ``name_map``.  Spellings that it lacks get nulls.
    """
    names = materialize(names.select(*SPELLING, *RESOLVED), "spellings")
    return deliveries.join(names, SPELLING, "left")
