"""Folds, group totals and denominators on a small made-up world.

Tavon hosts a special emitter (its well fires).  Merrow belongs to two
continents.  Shipping is a special emitter of no continent.  A provider also
sends its own Caldris total, which the panel replaces.
"""

from __future__ import annotations

import pytest

from panelkit.plans import queries as q
from tests.tables import location, report, write_tables

CLP = "Carbon Ledger Project"
FIRES = "Tavon Well Fires"


@pytest.fixture(scope="module")
def root(spark):
    def co2(rid, name, year, value, measure="fossil_total"):
        return report(rid, CLP, "2022-01-15", name, year, measure, value)

    return write_tables(spark, {
        "locations": [
            location(1, "World", "aggregate"), location(2, "Caldris", "aggregate"),
            location(3, "Aravel", "aggregate"), location(4, "High income", "aggregate"),
            location(5, "Caldris (excl. Tavon)", "aggregate"),
            location(10, "Tavon", iso="TVN"), location(11, "Merrow", iso="MRW"),
            location(12, "Quessa", "territory"), location(13, FIRES, "special"),
            location(14, "Shipping", "special"),
        ],
        "emission_reports": [
            co2(1, "Tavon", 1991, 10.0), co2(2, FIRES, 1991, 5.0), co2(3, FIRES, 1992, 1.0),
            co2(4, "Merrow", 1991, 2.0), co2(5, "Quessa", 1991, None), co2(6, "Shipping", 1991, 3.0),
            co2(7, "Caldris", 1991, 99.0), co2(8, "World", 1992, 50.0),
            co2(9, "Tavon", 1991, 4.0, "coal"), co2(10, "Quessa", 1991, 1.5, "oil"),
        ],
        "group_members": [
            ("Caldris", "continent", "Tavon"), ("Caldris", "continent", "Merrow"),
            ("Caldris", "continent", "Merrow"), ("Caldris", "continent", FIRES),
            ("Aravel", "continent", "Merrow"), ("Aravel", "continent", "Quessa"),
            ("High income", "income", "Tavon"), ("High income", "income", "Quessa"),
        ],
        "group_exclusions": [("Caldris (excl. Tavon)", "Caldris", "Tavon")],
        "entity_folds": [(FIRES, "Tavon")],
        "denominators": [("Tavon", 1991, 100, 1000.0), ("Merrow", 1991, 50, None),
                         ("Merrow", 1991, 50, None), ("Caldris", 1991, 7, 7.0)],
        "energy_use": [(1, "Intl Energy Office", "Tavon", 1991, 8.0, "r"),
                       (2, "Energy Review Board", "Merrow", 1991, 2.0, "r"),
                       (3, "Energy Review Board", "Aravel", 1991, 30.0, "r")],
    })


def _rows(df, *cols):
    return {(r.country, r.year): tuple(r[c] for c in cols) for r in df.collect()}


def test_fold_adds_special_emitter_to_host(spark, root):
    folded = _rows(q.fold_special_entities(spark, root), "co2", "coal_co2")
    assert folded[("Tavon", 1991)] == (15.0, 4.0)
    assert folded[("Tavon", 1992)] == (1.0, None)
    assert folded[(FIRES, 1991)] == (5.0, None)


def test_region_totals_count_every_emitter_once(spark, root):
    regions = _rows(q.region_aggregates(spark, root), "co2", "oil_co2")
    # Caldris: Tavon with its fires folded in, plus Merrow; the fires count only through Tavon
    assert regions[("Caldris", 1991)] == (17.0, None)
    assert regions[("Aravel", 1991)] == (2.0, 1.5)
    # World: every leaf, shipping included; a reported World value wins
    assert regions[("World", 1991)] == (20.0, 1.5)
    assert regions[("World", 1992)] == (50.0, None)
    assert ("Caldris", 1992) in regions and regions[("Caldris", 1992)] == (1.0, None)


def test_income_and_exclusion_groups(spark, root):
    income = _rows(q.income_group_aggregates(spark, root), "co2")
    assert income == {("High income", 1991): (15.0,), ("High income", 1992): (1.0,)}
    excl = _rows(q.exclusion_aggregates(spark, root), "co2")
    assert excl == {("Caldris (excl. Tavon)", 1991): (2.0,)}


def test_group_totals_replace_provider_totals(spark, root):
    rows = q.group_totals_panel(spark, root).collect()
    keys = [(r.country, r.year) for r in rows]
    assert len(keys) == len(set(keys))
    caldris = {(r.country, r.year): (r.co2, r.is_aggregate) for r in rows}
    assert caldris[("Caldris", 1991)] == (17.0, True)
    assert caldris[("Tavon", 1991)] == (15.0, False)
    assert caldris[("Shipping", 1991)] == (3.0, False)


def test_denominators_for_locations_and_groups(spark, root):
    panel = _rows(q.attach_denominators(spark, root), "iso_code", "population", "gdp",
                  "primary_energy_consumption")
    assert panel[("Tavon", 1991)] == ("TVN", 100, 1000.0, 8.0)
    assert panel[("Merrow", 1991)] == ("MRW", 50, None, 2.0)
    # group rows: sums over the same members as their emissions, not the source's own row
    assert panel[("Caldris", 1991)] == (None, 150, 1000.0, 10.0)
    # a group's own energy series wins over the members' sum
    assert panel[("Aravel", 1991)] == (None, 50, None, 30.0)
    assert panel[("World", 1991)][1] == 150


def test_reconciliations(spark, root):
    world = {(r.year, r.measure): (r.reported, r.leaf_sum) for r in q.world_total_reconciliation(spark, root).collect()}
    assert world == {(1992, "co2"): (50.0, 1.0)}
    regional = {(r.country, r.year, r.measure): (r.reported, r.computed, r.difference)
                for r in q.regional_total_reconciliation(spark, root).collect()}
    assert regional == {("Caldris", 1991, "co2"): (99.0, 17.0, 82.0)}


def test_unassigned_emitters(spark, root):
    rows = {(r.country, r.group_kind): (r.years, r.total_co2) for r in q.unassigned_emitters(spark, root).collect()}
    assert rows[("Shipping", "continent")] == (1, 3.0)
    assert rows[("Merrow", "income")] == (1, 2.0)
    assert ("Tavon", "continent") not in rows


def test_group_coverage(spark, root):
    rows = {(r.group_name, r.group_type, r.year): (r.members, r.reporting_members, r.members_with_co2)
            for r in q.group_coverage(spark, root).collect()}
    # the folded special emitter is listed but never reports on its own
    assert rows[("Caldris", "continent", 1991)] == (3, 2, 2)
    assert rows[("Aravel", "continent", 1991)] == (2, 2, 1)
    assert rows[("High income", "income", 1992)] == (2, 1, 1)
