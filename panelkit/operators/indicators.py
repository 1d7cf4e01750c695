"""Derived indicators: ratios, year-on-year growth, running totals and shares of the world.

Window families share one window specification per entity ordered by year, so
growth and running totals for all inputs plan as one shuffle and one Window
operator.  An entity has at most one row per year, so a window partition is
bounded by the span of years however much the data grows.

Shares divide by the World row of the same year.  World has at most one row
per year and years are bounded by the accepted span, so that side is a
provably small broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.numeric import (
    including_luc, per_capita, per_gdp, per_unit_energy, percent, ratio, trade_balance,
)

KEYS = [config.ENTITY, config.TIME]


def _by_entity() -> Window:
    return Window.partitionBy(config.ENTITY).orderBy(config.TIME)


def with_co2_including_luc(df: DataFrame) -> DataFrame:
    """Add ``co2_including_luc`` (CO2 plus land-use change)."""
    return df.withColumn("co2_including_luc",
                         including_luc(F.col("co2"), F.col("land_use_change_co2")))


def per_capita_columns() -> dict[str, F.Column]:
    return {out: per_capita(F.col(src), F.col("population"), scale)
            for out, (src, scale) in config.PER_CAPITA.items()}


def per_gdp_columns() -> dict[str, F.Column]:
    return {out: per_gdp(F.col(src), F.col("gdp")) for out, src in config.PER_GDP.items()}


def per_unit_energy_columns() -> dict[str, F.Column]:
    return {out: per_unit_energy(F.col(src), F.col("primary_energy_consumption"))
            for out, src in config.PER_UNIT_ENERGY.items()}


def trade_columns() -> dict[str, F.Column]:
    trade = trade_balance(F.col("consumption_co2"), F.col("co2"))
    return {"trade_co2": trade, "trade_co2_share": percent(trade, F.col("co2"))}


def growth_columns() -> dict[str, F.Column]:
    """Absolute and percentage change against the previous calendar year.

    The previous row counts only when it is exactly one year earlier, so a gap
    in years gives NULL.
    """
    w = _by_entity()
    is_next = F.lag(config.TIME).over(w) == F.col(config.TIME) - 1
    out = {}
    for src, stem in config.GROWTH_INPUTS.items():
        prev = F.when(is_next, F.lag(src).over(w))
        out[f"{stem}_growth_abs"] = F.col(src) - prev
        out[f"{stem}_growth_prct"] = ratio(F.col(src) - prev, prev, 100.0)
    return out


def cumulative_columns() -> dict[str, F.Column]:
    """Running totals since the first year with data; NULL where the input is NULL."""
    w = _by_entity().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {f"cumulative_{stem}": F.when(F.col(src).isNotNull(), F.sum(src).over(w))
            for src, stem in config.SHARE_INPUTS.items()}


def add_columns(df: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    return df.withColumns(columns)


def world_of(df: DataFrame, columns: list[str], prefix: str = "world_") -> DataFrame:
    """World's values per year, renamed with ``prefix``, marked for broadcast.

    The World row is at most one per year and years are bounded, so this side
    never grows with the data.
    """
    return F.broadcast(df.where(F.col(config.ENTITY) == config.WORLD).select(
        config.TIME, *[F.col(c).alias(f"{prefix}{c}") for c in columns]))


def share_columns(columns: dict[str, str], prefix: str = "world_") -> dict[str, F.Column]:
    """``100 * x / World x`` for each ``output -> input`` pair."""
    return {out: percent(F.col(src), F.col(f"{prefix}{src}")) for out, src in columns.items()}


def with_world_shares(df: DataFrame, world: DataFrame, shares: dict[str, str],
                      prefix: str = "world_") -> DataFrame:
    """Join World's values of the same year and add share columns; drops the helpers."""
    joined = df.join(world, config.TIME, "left")
    helpers = [c for c in world.columns if c != config.TIME]
    return joined.withColumns(share_columns(shares, prefix)).drop(*helpers)


def share_global_inputs() -> dict[str, str]:
    return {f"share_global_{stem}": src for src, stem in config.SHARE_INPUTS.items()}


def share_global_cumulative_inputs() -> dict[str, str]:
    return {f"share_global_cumulative_{stem}": f"cumulative_{stem}"
            for stem in config.SHARE_INPUTS.values()}


WARMING_SHARE = {"share_of_temperature_change_from_ghg": "temperature_change_from_ghg"}


def all_indicators(panel: DataFrame) -> DataFrame:
    """Every derived indicator of the published panel, added to ``panel``.

    ``panel`` must already hold ``co2_including_luc``; World must be one of its
    rows for the share columns to be defined.
    """
    windowed = add_columns(panel, {**growth_columns(), **cumulative_columns()})
    shares = {**share_global_inputs(), **share_global_cumulative_inputs(), **WARMING_SHARE}
    world = world_of(windowed, sorted(set(shares.values())))
    shared = with_world_shares(windowed, world, shares)
    return add_columns(shared, {
        **per_capita_columns(), **per_gdp_columns(),
        **per_unit_energy_columns(), **trade_columns(),
    })


def emission_drivers(panel: DataFrame) -> DataFrame:
    """Each change in CO2 between complete years, split into the effects of its four factors.

    CO2 is the product of population, GDP per person, energy per GDP and CO2 per
    energy.  A factor's effect is the logarithm of its growth, weighted by the
    logarithmic mean of both CO2 values, so the effects add up to the change.  A year
    is complete if all four inputs are above zero; it is compared with the latest
    complete year before it.
    """
    co2, people, gdp, energy = map(F.col, ["co2", "population", "gdp", "primary_energy_consumption"])
    factors = {"population": people.cast("double"), "income": gdp / people,
               "energy_intensity": energy / gdp, "carbon_intensity": co2 / energy}
    complete = panel.where((co2 > 0) & (people > 0) & (gdp > 0) & (energy > 0)).select(
        config.ENTITY, config.TIME, "co2", *[value.alias(name) for name, value in factors.items()])
    earlier = _by_entity()
    pairs = complete.withColumns(
        {f"previous_{c}": F.lag(c).over(earlier) for c in (config.TIME, "co2", *factors)}).where("previous_year is not null")
    change = co2 - F.col("previous_co2")
    mean = F.when(change == 0, co2).otherwise(change / F.log1p(change / F.col("previous_co2")))
    return pairs.select(
        config.ENTITY, config.TIME, "previous_year", change.alias("co2_change"),
        *[(mean * F.log(F.col(name) / F.col(f"previous_{name}"))).alias(f"{name}_effect") for name in factors])
