"""Likely canonical names for location spellings that match none.

Names are compared by edit distance, but never all with all.  A candidate name is cut
into three parts.  Two edits can't touch all three, so at least one part stands unchanged
in any spelling of it, at most two characters from its place.  An equal join on the parts'
text finds every such pair, and the edit distance is worked out for these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import name_key, normalise_name

#: Most characters to insert, delete or replace between a spelling and a name that it may mean.
MOST_EDITS = 2
PARTS = MOST_EDITS + 1


def _allowed_edits(name: Column) -> Column:
    """Edits below a third of the length, ``MOST_EDITS`` at most."""
    return F.least(F.floor((F.length(name) - 1) / 3), F.lit(MOST_EDITS)).cast("int")


def _part_bounds(length: Column, part: Column) -> tuple[Column, Column]:
    """Where a part of a name of this length starts, from 0, and how long it is."""
    start = F.floor(part * length / PARTS).cast("int")
    return start, F.floor((part + 1) * length / PARTS).cast("int") - start


def _pieces(candidates: DataFrame) -> DataFrame:
    """Every candidate three times, with the length, number and text of one of its parts."""
    rows = candidates.select("key", F.length("key").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    start, length = _part_bounds(F.col("size"), F.col("part"))
    return rows.where(length > 0).select("key", "size", "part", F.substr("key", start + 1, length).alias("text"))


def _probes(names: DataFrame) -> DataFrame:
    """The texts that a candidate's part may have if it fits, for each length and part."""
    edits = F.col("edits")
    rows = (names.select("looked_up", edits, F.explode(F.sequence(F.length("looked_up") - edits, F.length("looked_up") + edits)).alias("size"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
            .select("*", F.explode(F.sequence(-edits, edits)).alias("shift")))
    start, length = _part_bounds(F.col("size"), F.col("part"))
    at = start + F.col("shift")
    inside = (length > 0) & (at >= 0) & (at + length <= F.length("looked_up"))
    return rows.where(inside).select("looked_up", "edits", "size", "part", F.substr("looked_up", at + 1, length).alias("text")).distinct()


def suggest_names(names: DataFrame, locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical names that each spelling may stand for, with their edit distance.

    ``names`` has ``provider`` and ``name``.  Candidates are the canonical names and all
    aliases, of any provider; white space at the ends and case don't count.  A candidate
    fits if at most two characters, and fewer than a third of the spelling's, must be
    inserted, deleted or replaced.  Returns ``provider, name, country, distance`` with the
    least distance for each country; a spelling that nothing fits has no row.
    """
    wanted = names.select("provider", "name").distinct().withColumn("looked_up", name_key(normalise_name(F.col("name"))))
    known = (locations.select(name_key(normalise_name(F.col("name"))).alias("key"), F.col("name").alias("country"))
             .union(aliases.select(name_key(normalise_name(F.col("raw_name"))), "canonical_name")).distinct())
    looked_up = wanted.select("looked_up").distinct().withColumn("edits", _allowed_edits(F.col("looked_up"))).where("edits >= 0")
    pairs = (_probes(looked_up).join(_pieces(known.select("key").distinct()), ["size", "part", "text"])
             .select("looked_up", "edits", "key").distinct())
    fitting = (pairs.withColumn("distance", F.levenshtein("looked_up", "key")).where("distance <= edits")
               .join(known, "key").groupBy("looked_up", "country").agg(F.min("distance").alias("distance")))
    return wanted.join(fitting, "looked_up").select("provider", "name", "country", "distance")
