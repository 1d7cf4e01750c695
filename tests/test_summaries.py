"""Summary queries against rows worked out by hand.  All deliveries are made up for the tests."""

from __future__ import annotations

import pytest

from panelkit.plans import queries as q
from tests.tables import location, report, write_tables

CLP = "Carbon Ledger Project"
ERB, IEO = "Energy Review Board", "Intl Energy Office"
OLD, NEW, LATE = "2022-06-01 00:00:00", "2024-02-01 00:00:00", "2024-07-01 00:00:00"


@pytest.fixture(scope="module")
def root(spark):
    def total(rid, name, year, value, release="2022-01-15", received=OLD):
        return report(rid, CLP, release, name, year, "fossil_total", value, received=received)

    return write_tables(spark, {
        "locations": [location(1, "Tavon"), location(2, "Pell Harbor"), location(3, "Quill Isle", "territory")],
        "emission_reports": [
            total(1, "Tavon", 2000, 10.0), total(2, "Tavon", 2001, 10.0), total(3, "Tavon", 2002, 5.0),
            total(4, "Tavon", 2002, 6.0, "2024-01-15", NEW), total(5, "Tavon", 2003, None),
            total(6, "Tavon", 2003, None, "2024-01-15", NEW), total(7, "Pell Harbor", 2000, 0.0),
            total(8, "Quill Isle", 2000, None), total(9, "Quill Isle", 2001, 10.0),
            report(10, CLP, "2024-01-15", "Pell Harbor", 2001, "coal", 3.0, received=NEW),
            report(11, CLP, "2022-01-15", "Tavon", 2000, "oil", 1.0, received=OLD),
            report(12, CLP, "2024-06-15", "Tavon", 2000, "oil", 2.0, received=LATE),
            report(13, CLP, "2022-01-15", " Atlantis\t", 1999, "gas", 1.0, received=OLD),
            report(13, CLP, "2022-01-15", " Atlantis\t", 1999, "gas", 1.0, received=OLD),
            report(14, CLP, "2022-01-15", "Atlantis", 2005, "gas", None, received=OLD),
            report(15, CLP, "2022-01-15", "atlantis", 2001, "gas", 1.0, received=OLD),
        ],
        "energy_use": [
            (1, ERB, "Tavon", 2000, 10.0, "r"), (2, ERB, "Tavon", 2000, None, "r"), (3, IEO, "Tavon", 2000, 9.0, "r"),
            (4, ERB, "Tavon", 2001, None, "r"), (5, IEO, "Tavon", 2001, 7.0, "r"), (6, ERB, "Pell Harbor", 2000, None, "r"),
            (7, ERB, "Pell Harbor", 2001, 100.0, "r"), (8, IEO, "Pell Harbor", 2001, 95.0, "r"),
            (9, ERB, "Pell Harbor", 2002, 0.0, "r"), (10, IEO, "Pell Harbor", 2002, 0.0, "r"),
            (11, IEO, "Nowhere Land", 2001, 1.0, "r"),
        ],
    })


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_peak_is_the_earliest_of_equal_years(spark, root):
    found = q.peak_emissions(spark, root).where("country != 'World'")
    assert rows(found, "country", "peak_year", "peak_co2", "latest_year", "latest_co2", "pct_below_peak") == [
        ("Pell Harbor", 2000, 0.0, 2000, 0.0, None),
        ("Quill Isle", 2001, 10.0, 2001, 10.0, 0.0),
        ("Tavon", 2000, 10.0, 2002, 6.0, 40.0)]


def test_equal_emitters_are_ranked_by_name(spark, root):
    found = q.top_emitters_by_year(spark, root).where("year = 2001")
    assert rows(found, "rank", "country", "co2", "share_of_top") == [
        (1, "Quill Isle", 10.0, 50.0), (2, "Tavon", 10.0, 50.0)]


def test_coverage_counts_null_cells_but_not_their_years(spark, root):
    found = q.provider_coverage(spark, root).where("measure = 'fossil_total'")
    assert rows(found, "provider", "cells", "null_cells", "locations", "first_year", "last_year") == [
        (CLP, 7, 2, 3, 2000, 2002)]


def test_changes_between_two_moments(spark, root):
    assert rows(q.panel_changes_between(spark, root), "country", "year", "column", "before", "after") == [
        ("Pell Harbor", 2001, "coal_co2", None, 3.0), ("Tavon", 2002, "co2", 5.0, 6.0)]


def test_entities_and_latest_year_count_rows_without_values(spark, root):
    assert rows(q.distinct_entities(spark, root), "position", "country") == [
        (1, "Pell Harbor"), (2, "Quill Isle"), (3, "Tavon")]
    assert rows(q.latest_year(spark, root), "latest_year", "rows") == [(2003, 8)]


def test_unmapped_names_keep_their_case(spark, root):
    found = q.unmapped_location_names(spark, root)
    assert rows(found, "source_table", "provider", "name", "rows", "first_year", "last_year") == [
        ("emission_reports", CLP, "Atlantis", 3, 1999, 2005), ("emission_reports", CLP, "atlantis", 1, 2001, 2001),
        ("energy_use", IEO, "Nowhere Land", 1, 2001, 2001)]


def test_first_energy_provider_with_a_value_wins(spark, root):
    found = q.combine_energy_providers(spark, root)
    assert rows(found, "country", "year", "primary_energy_consumption", "provider") == [
        ("Pell Harbor", 2000, None, None), ("Pell Harbor", 2001, 100.0, ERB), ("Pell Harbor", 2002, 0.0, ERB),
        ("Tavon", 2000, 10.0, ERB), ("Tavon", 2001, 7.0, IEO)]


def test_disagreement_must_exceed_the_threshold(spark, root):
    found = q.energy_provider_disagreement(spark, root)
    assert rows(found, "country", "year", "value_a", "value_b", "relative_difference") == [
        ("Tavon", 2000, 10.0, 9.0, 0.1)]
