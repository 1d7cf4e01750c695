"""Derived indicators on a hand-worked, made-up panel.

The panel has a gap in years, a zero base, a zero denominator, a late ISO code
and an empty row.  World is 10, 20, NULL and 20 for 2000 to 2003.
"""

from __future__ import annotations

import math

import pytest

from panelkit import config
from panelkit.operators import indicators

COLUMNS = ["country", "year", "iso_code", "population", "gdp", "co2", "land_use_change_co2",
           "consumption_co2", "primary_energy_consumption"]

ROWS = [
    ("Arcadia", 2000, "ARC", 2000000, 4e10, 10.0, 2.0, 12.0, 50.0),
    ("Arcadia", 2001, "ARC", 2000000, 5e10, 15.0, -1.0, 12.0, 60.0),
    ("Arcadia", 2003, "ARC", 2500000, None, 20.0, None, None, 0.0),
    ("Borealia", 2000, None, 1000000, 1e10, 0.0, 1.0, None, 10.0),
    ("Borealia", 2001, "BOR", 1000000, 1e10, 5.0, 1.0, None, 10.0),
    ("Borealia", 2002, "BOR", None, None, None, None, None, None),
    ("World", 2000, None, None, None, 10.0, None, None, None),
    ("World", 2001, None, None, None, 20.0, None, None, None),
    ("World", 2002, None, None, None, None, None, None, None),
    ("World", 2003, None, None, None, 20.0, None, None, None),
]

SCHEMA = ("country string, year int, iso_code string, population bigint, gdp double, co2 double, "
          "land_use_change_co2 double, consumption_co2 double, primary_energy_consumption double")

N = None
# country, year: per capita, per gdp, per unit energy, incl. luc, trade, trade share,
# growth abs, growth %, cumulative, share of world, share of world cumulative
EXPECTED = {
    ("Arcadia", 2000): (5, 0.25, 0.2, 12, 2, 20, N, N, 10, 100, 100),
    ("Arcadia", 2001): (7.5, 0.3, 0.25, 14, -3, -20, 5, 50, 25, 75, 83.333),
    ("Arcadia", 2003): (8, N, N, N, N, N, N, N, 45, 100, 90),
    ("Borealia", 2000): (0, 0, 0, 1, N, N, N, N, 0, 0, 0),
    ("Borealia", 2001): (5, 0.5, 0.5, 6, N, N, 5, N, 5, 25, 16.667),
    ("Borealia", 2002): (N, N, N, N, N, N, N, N, N, N, N),
}

OUTPUTS = ["co2_per_capita", "co2_per_gdp", "co2_per_unit_energy", "co2_including_luc", "trade_co2",
           "trade_co2_share", "co2_growth_abs", "co2_growth_prct", "cumulative_co2",
           "share_global_co2", "share_global_cumulative_co2"]


@pytest.fixture(scope="module")
def derived(spark):
    panel = spark.createDataFrame(ROWS, SCHEMA)
    for c in config.MEASURES + ["primary_energy_consumption"]:
        if c not in panel.columns:
            panel = panel.withColumn(c, panel["co2"] * 0 + None)
    full = indicators.all_indicators(indicators.with_co2_including_luc(panel))
    return {(r["country"], r["year"]): r for r in full.collect()}


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_hand_worked_panel(derived, key):
    row = derived[key]
    for name, want in zip(OUTPUTS, EXPECTED[key]):
        got = row[name]
        if want is None:
            assert got is None, (key, name, got)
        else:
            assert got is not None and round(got, 3) == pytest.approx(want), (key, name, got)


def test_world_shares_are_100(derived):
    for year in (2000, 2001, 2003):
        assert derived[("World", year)]["share_global_co2"] == pytest.approx(100.0)
    assert derived[("World", 2002)]["share_global_co2"] is None


def test_last_cumulative_equals_total(derived):
    assert derived[("Arcadia", 2003)]["cumulative_co2"] == pytest.approx(45.0)
    assert derived[("World", 2003)]["cumulative_co2"] == pytest.approx(50.0)


def test_windows_plan_one_exchange(spark):
    panel = spark.createDataFrame(ROWS, SCHEMA)
    panel = indicators.with_co2_including_luc(panel.withColumn("oil_co2", panel["co2"]))
    for c in config.SHARE_INPUTS:
        if c not in panel.columns:
            panel = panel.withColumn(c, panel["co2"])
    out = indicators.add_columns(panel, {**indicators.growth_columns(), **indicators.cumulative_columns()})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_emission_drivers_add_up(spark):
    # made-up years: 2001 lacks GDP, and CO2 stays the same from 2002 to 2003
    rows = [("A", 2000, 10.0, 100, 1000.0, 50.0), ("A", 2001, 11.0, 100, None, 50.0),
            ("A", 2002, 20.0, 200, 1000.0, 50.0), ("A", 2003, 20.0, 100, 1000.0, 50.0), ("B", 2000, 1.0, 1, 1.0, 1.0)]
    panel = spark.createDataFrame(
        rows, "country string, year int, co2 double, population long, gdp double, primary_energy_consumption double")
    first, second = indicators.emission_drivers(panel).orderBy("year").collect()
    assert (first.year, first.previous_year, first.co2_change) == (2002, 2000, 10.0)
    # population doubles, so its effect is the whole change; income halves; carbon intensity doubles
    effects = [first.population_effect, first.income_effect, first.energy_intensity_effect, first.carbon_intensity_effect]
    assert effects == pytest.approx([10.0, -10.0, 0.0, 10.0])
    assert (second.previous_year, second.co2_change) == (2002, 0.0)
    assert second.population_effect == pytest.approx(-20 * math.log(2)) == pytest.approx(-second.income_effect)
