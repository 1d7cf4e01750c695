"""Column metadata and warming shares against rows worked out by hand.  All metadata is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit.operators import indicators, metadata
from panelkit.sources.tables import SCHEMAS


def origin(producer="Lab", title="Data", date="2021-05-01", attribution=None, url=None, snapshot=None):
    return (producer, title, snapshot, date, attribution, url)


ROWS = [
    # table, column, title, public title, short description, legacy description, unit, origins
    ("full", "zinc", "Zinc", None, "Metal in [air](#dod:air)", "old text", None, [origin(), origin(), origin(attribution="Lab, 2020")]),
    ("full", "GDP per head", "Income", "", None, None, "$", []),
    ("full", "gdp", "Output", "Public output", "", None, "int-$", [origin(title=None)]),
    ("full", "population", "People", None, None, "to be cleared", "people", [origin(url="https://example.org")]),
    ("full", "iso_code", "Code", None, None, None, "", [origin(title=None, snapshot="Codes")]),
    ("full", "year", "y", None, "y", "y", "years", [origin()]),
    ("full", "country", "c", "Place", "c", "c", "name", []),
    ("partial", "country", "", None, None, None, None, []), ("partial", "population", "", None, None, None, "people", []),
]


@pytest.fixture(scope="module")
def tables(spark):
    given = spark.createDataFrame(ROWS, SCHEMAS["indicators"])
    return given, metadata.apply_overrides(given, F.lit("2022"), "Publisher")


def test_overrides_set_the_key_columns_and_leave_the_others(tables):
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in tables[1].collect()}
    key = [("Publisher", "Regions", None, "2022", None, None)]
    assert rows["full", "country"] == ("Country", "Place", "Geographic location.", None, "", key)
    assert rows["full", "year"] == ("Year", None, "Year of observation.", None, "", key)
    assert rows["full", "population"] == ("People", None, None, None, "people", [origin(url="https://example.org")])
    assert rows["full", "zinc"] == ROWS[0][2:]
    assert len(rows) == len(ROWS)


def test_codebook_has_a_row_per_column_in_data_order(tables):
    rows = metadata.build_codebook(tables[1]).orderBy("table_name", "position").collect()
    assert [tuple(r) for r in rows] == [
        ("full", 1, "country", "Place - Geographic location.", "", "Publisher - Regions (2022)"),
        ("full", 2, "year", "Year - Year of observation.", "", "Publisher - Regions (2022)"),
        ("full", 3, "iso_code", "Code", "", "Lab - Codes (2021)"),
        ("full", 4, "population", "People", "people", "Lab - Data (2021) [https://example.org]"),
        ("full", 5, "gdp", "Public output", "int-$", ""),
        ("full", 6, "GDP per head", "", "$", ""),
        ("full", 7, "zinc", "Zinc - Metal in air", "", "Lab - Data (2021); Lab, 2020")]
    assert [tuple(r) for r in metadata.rejected_tables(tables[0]).collect()] == [("partial", ["gdp", "iso_code", "year"])]


def test_each_warning(tables):
    found = {tuple(r) for r in metadata.metadata_warnings(*tables).collect()}
    assert found == {
        ("full", "zinc", "null_unit", 1), ("full", "zinc", "legacy_description", 1),
        ("full", "gdp", "incomplete_origin", 1), ("partial", "population", "missing_title", 1),
        ("partial", "population", "nothing_to_clear", 1)}


def test_share_of_warming_needs_a_world_value(spark):
    rows = [("A", 2000, 0.5), ("World", 2000, 2.0), ("A", 2001, None), ("World", 2001, 2.0), ("A", 2002, 0.5), ("World", 2002, 0.0),
            ("A", 2003, 0.5), ("A", 2004, 0.0), ("World", 2004, 4.0), ("A", 2005, 0.5), ("World", 2005, None)]
    panel = spark.createDataFrame(rows, "country string, year int, temperature_change_from_ghg double")
    world = indicators.world_of(panel, ["temperature_change_from_ghg"])
    found = indicators.with_world_shares(panel, world, indicators.WARMING_SHARE).where("country = 'A'").orderBy("year").collect()
    assert [r.share_of_temperature_change_from_ghg for r in found] == [25.0, None, None, None, 0.0, None]
