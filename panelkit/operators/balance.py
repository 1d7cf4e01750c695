"""Locations' emissions, adjusted as little as possible until they add up to reported totals.

A location's value is multiplied by one factor for each total it counts towards.  Locations
that count towards the same totals therefore share their adjustment, so a year's problem is
solved over one sum for each such set of totals.  Those sums are added up by Spark; one small
solution for each year and column remains, whatever the number of locations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config

#: Largest relative gap between a total and its members' balanced sum.
TOLERANCE = 1e-9
STEPS = 200


def balancing_factors(sums: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """A factor for each of ``sums`` so that they add up to ``totals``, or None if nothing does.

    ``counts[i, j]`` is 1 if sum ``i`` counts towards total ``j``.  A sum's factor is the
    product of one positive number for each of its totals.  The numbers' logarithms are the
    lowest point of a convex function, which Newton steps find.  If the totals conflict it
    has none, and the gaps stay.
    """
    logs = np.zeros(len(totals))

    def height(logs: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(sums @ np.exp(counts @ logs) - totals @ logs)

    for _ in range(STEPS):
        balanced = sums * np.exp(counts @ logs)
        gaps = counts.T @ balanced - totals
        if np.all(np.abs(gaps) <= TOLERANCE * totals):
            return balanced / sums
        # scaled by the totals, since members may be millions of times apart
        scale = np.sqrt(totals)
        curve = (counts.T * balanced) @ counts / np.outer(scale, scale)
        step = -np.linalg.lstsq(curve, gaps / scale, rcond=1e-13)[0] / scale
        size, slope = 1.0, float(gaps @ step)
        while height(logs + size * step) > height(logs) + 1e-4 * size * slope + 1e-12 * abs(height(logs)):
            size /= 2
            if size < 1e-10:
                return None
        logs = logs + size * step
        if np.abs(logs).max() > 100:  # factors beyond any meaning: the totals can't be met
            return None
    return None


def _solve(table: pa.Table) -> pa.Table:
    """The factor of each set of totals in one year and column; null throughout if these conflict."""
    patterns = table.column("totals").to_pylist()
    reported = {total["name"]: total["total"] for pattern in patterns for total in pattern}
    names = sorted(reported)
    counts = np.array([[float(any(total["name"] == name for total in pattern)) for name in names] for pattern in patterns])
    factors = balancing_factors(table.column("sum").to_numpy(), counts.reshape(len(patterns), len(names)),
                                np.array([reported[name] for name in names]))
    found = pa.nulls(len(patterns), pa.float64()) if factors is None else pa.array(factors)
    return table.select([config.TIME, "column", "pattern"]).append_column("factor", found)


def balance_totals(panel: DataFrame, leaves: DataFrame, members: DataFrame, columns: list[str]) -> DataFrame:
    """Every location's reported value and the balanced one, per year and column.

    ``panel`` holds the reported totals, of World and of the groups that ``members`` lists,
    and ``leaves`` its rows of locations.  Only values above zero take part.  All locations
    count towards World, and each once towards the groups that list it.  Balanced values are
    in proportion to the reported ones wherever the same totals apply.  Where no positive
    values meet all totals, ``balanced`` is null for the whole year and column.
    """
    def long(rows: DataFrame) -> DataFrame:
        return rows.unpivot([config.ENTITY, config.TIME], columns, "column", "reported").where("reported > 0")

    groups = members.select(F.col("group_name").alias("name"), F.col("member_name").alias(config.ENTITY)).where(
        F.col("name") != config.WORLD).distinct()
    world = leaves.select(F.lit(config.WORLD).alias("name"), config.ENTITY).distinct()
    values = long(leaves)
    totals = long(panel).withColumnsRenamed({config.ENTITY: "name", "reported": "total"})
    key = [config.ENTITY, config.TIME, "column"]
    counted = (values.join(groups.union(world), config.ENTITY).join(totals, ["name", config.TIME, "column"])
               .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("name", "total"))).alias("totals"))
               .withColumn("pattern", F.to_json("totals.name")))
    values = values.join(counted, key, "left")
    sums = (values.where("totals is not null").groupBy(config.TIME, "column", "pattern")
            .agg(F.first("totals").alias("totals"), F.sum("reported").alias("sum")))
    factors = sums.groupBy(config.TIME, "column").applyInArrow(
        _solve, f"{config.TIME} int, column string, pattern string, factor double")
    conflicts = factors.where("factor is null").select(config.TIME, "column", F.lit(True).alias("conflict")).distinct()
    balanced = F.when(F.col("conflict").isNull(), F.col("reported") * F.coalesce("factor", F.lit(1.0)))
    return (values.join(factors, [config.TIME, "column", "pattern"], "left").join(conflicts, [config.TIME, "column"], "left")
            .select(*key, "reported", balanced.alias("balanced")))


def conflicting_totals(balanced: DataFrame) -> DataFrame:
    """The years and columns whose reported totals can't all be met, with the number of locations concerned."""
    return (balanced.where("balanced is null").groupBy(config.TIME, "column")
            .agg(F.count("*").alias("members")))
