"""Name harmonisation, ingest, the observation table and its history."""

from __future__ import annotations

import pytest

from panelkit.operators.ingest import ingest_denominators
from panelkit.plans import queries as q
from panelkit.plans.build import PanelBuild
from panelkit.sources.store import ObservationStore
from tests.tables import location, report, write_tables

CLP = "Carbon Ledger Project"
SIL = "Sector Inventory Lab"


@pytest.fixture(scope="module")
def root(spark):
    # made-up deliveries with dirty names, mixed units, NaN, repeats and revisions
    return write_tables(spark, {
        "locations": [location(1, "World", "aggregate"), location(2, "Tavon", iso="TVN"),
                      location(3, "Pell Harbor"), location(4, "Lépenivu")],
        "name_aliases": [("Tavonia", "Tavon", None), ("Tavonia", "Tavon", None),
                         ("Pell Harbour", "Pell Harbor", CLP), ("World total", "World", SIL)],
        "emission_reports": [
            report(1, CLP, "2022-01-15", "  TAVON\t", 2000, "coal", 1.0, "MtC"),
            report(2, CLP, "2022-01-15", "Tavonia", 2000, "oil", 1e6, "tC"),
            report(3, CLP, "2022-01-15", "Pell Harbour", 2000, "gas", 2.0),
            report(4, SIL, "2022-01-15", "Pell Harbour", 2000, "methane", 2.0, "MtCO2e"),
            report(5, SIL, "2022-01-15", "World total", 2000, "methane", float("nan"), "MtCO2e"),
            report(6, CLP, "2022-01-15", "LÉPENIVU", 1749, "coal", 1.0, "MtC"),
            report(7, CLP, "2022-01-15", "Tavon", 2000, "coal", 1.0, "GtC"),
            report(8, CLP, "2022-01-15", "Atlantis", 2000, "coal", 1.0, "GtC"),
            report(9, CLP, "2023-01-15", "Tavon", 2000, "coal", 5.0, "MtCO2", "2023-01-20 00:00:00"),
            report(10, CLP, "2023-01-15", "Tavon", 2000, "coal", 6.0, "MtCO2", "2023-01-19 00:00:00"),
            report(11, CLP, "2024-01-15", "Tavon", 2000, "coal", None, "MtCO2", "2024-03-01 00:00:00"),
            report(12, CLP, "2023-01-15", "Tavon", 2000, "coal", 5.0, "MtCO2", "2023-01-20 00:00:00"),
        ],
        "energy_use": [(100, "Energy Review Board", "Pell Harbor", 2000, 1.0, "2024-06-30"),
                       (100, "Energy Review Board", "Pell Harbor", 2000, 1.0, "2024-06-30")],
    })


def test_harmonize_rules(spark, root):
    rows = {(r.provider, r.raw_name): (r.country, r.via) for r in q.harmonize_location_names(spark, root).collect()}
    assert rows[(CLP, "  TAVON\t")] == ("Tavon", "name")
    assert rows[(CLP, "Tavonia")] == ("Tavon", "alias")
    assert rows[(CLP, "Pell Harbour")] == ("Pell Harbor", "alias")
    # the alias belongs to another provider, so this one does not match
    assert rows[(SIL, "Pell Harbour")] == ("Pell Harbour", "none")
    assert rows[(SIL, "World total")] == ("World", "alias")
    assert rows[(CLP, "LÉPENIVU")] == ("Lépenivu", "name")
    assert rows[("Energy Review Board", "Pell Harbor")] == ("Pell Harbor", "name")


def test_ingest_converts_and_rejects(spark, root):
    accepted = {r.report_id: r for r in q.ingest_emission_reports(spark, root).collect()}
    rejected = {r.report_id: r.reason for r in q.quarantined_reports(spark, root).collect()}
    assert accepted[1].value == pytest.approx(3.664) and accepted[1].unit == "MtCO2"
    assert accepted[2].value == pytest.approx(3.664) and accepted[2].unit == "MtCO2"
    assert accepted[5].unit == "MtCO2e" and accepted[5].value is None and accepted[5].country == "World"
    assert rejected == {4: "unmatched_name", 6: "year_out_of_range", 7: "unknown_unit", 8: "unmatched_name"}
    assert set(accepted) | set(rejected) == set(range(1, 13))
    assert not set(accepted) & set(rejected)


def test_upsert_later_release_wins_even_when_null(spark, root):
    obs = {(r.provider, r.country, r.measure): r for r in q.upsert_observations(spark, root).collect()}
    tavon_coal = obs[(CLP, "Tavon", "coal")]
    assert tavon_coal.report_id == 11 and tavon_coal.value is None and tavon_coal.release == "2024-01-15"


def test_as_of_and_ties(spark, root):
    obs = {r.report_id: r for r in q.observations_as_of(spark, root, "2023-06-01 00:00:00").collect()
           if r.country == "Tavon" and r.measure == "coal"}
    # within the 2023 release the later receipt wins; an exact repeat loses on report_id
    assert list(obs) == [12]


def test_release_revisions(spark, root):
    rev = [r for r in q.release_revisions(spark, root).collect() if r.country == "Tavon" and r.measure == "coal"]
    by_release = {r.release: r for r in rev}
    assert by_release["2023-01-15"].previous_release == "2022-01-15"
    assert by_release["2023-01-15"].change == pytest.approx(5.0 - 3.664)
    assert by_release["2024-01-15"].value is None and by_release["2024-01-15"].change is None


def test_store_merge_is_idempotent_and_order_free(spark, root, scratch):

    accepted = PanelBuild(spark, root).accepted
    early = accepted.where("release < '2023-06-01'")
    late = accepted.where("release >= '2023-06-01'")
    a = ObservationStore(spark, f"{scratch}/a")
    a.merge(early, 1)
    a.merge(late, 2)
    a.merge(late, 2)
    b = ObservationStore(spark, f"{scratch}/b")
    b.merge(late, 1)
    b.merge(early, 2)
    one = ObservationStore(spark, f"{scratch}/c")
    one.merge(accepted, 1)
    def rows(store):
        return sorted(tuple(r) for r in store.read().drop("received_at").collect())

    assert rows(a) == rows(b) == rows(one)


def test_energy_loaded_twice_counts_once(spark, root):
    rows = q.ingest_energy_use(spark, root).collect()
    assert len(rows) == 1 and rows[0].country == "Pell Harbor" and rows[0].matched


def test_first_iso_code_keeps_null(spark):
    root = write_tables(spark, {
        "locations": [location(1, "Tavon")],
        "emission_reports": [
            report(2, CLP, "2022-01-15", "Tavon", 1990, "coal", 1.0, iso=None),
            report(1, CLP, "2022-01-15", "Tavon", 1991, "coal", 1.0, iso="TVN"),
            report(3, CLP, "2022-01-15", "Tavon", 1990, "oil", 1.0, iso="TVN"),
        ],
    })
    (row,) = q.first_iso_code(spark, root).collect()
    assert (row.first_year, row.iso_code) == (1990, None)
    (gap,) = q.iso_code_gaps(spark, root).collect()
    assert (gap.null_rows, gap.coded_rows, gap.first_coded_year, gap.codes) == (1, 2, 1990, 1)


def test_names_are_joined_whether_or_not_they_fit_a_broadcast(spark, sf0001):
    names = q.quarantined_reports(spark, sf0001).collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, q.quarantined_reports(spark, sf0001).collect())) == sorted(map(tuple, names))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_spellings_of_one_country_compete_for_a_cell(spark):
    # made-up deliveries: the later release wins, but not with an unknown unit
    root = write_tables(spark, {
        "locations": [location(1, "Tavon")], "name_aliases": [("Tavonia", "Tavon", None)],
        "emission_reports": [report(1, CLP, "2022-01-15", "Tavon", 2000, "coal", 1.0),
                             report(2, CLP, "2023-01-15", "Tavonia", 2000, "coal", 2.0),
                             report(3, CLP, "2023-06-15", "TAVON", 2000, "coal", 3.0, "GtC"),
                             report(4, CLP, "2023-06-15", "Nowhere", 2010, "coal", 4.0)]})
    assert [(r.country, r.year, r.coal_co2) for r in q.merged_emissions_panel(spark, root).collect()] == [("Tavon", 2000, 2.0)]
    assert PanelBuild(spark, root).latest_year_value == 2000


def test_store_compaction_keeps_the_table(spark, root, scratch):

    accepted = PanelBuild(spark, root).accepted
    store = ObservationStore(spark, f"{scratch}/store")
    store.merge(accepted.where("release < '2023-06-01'"), 1)
    store.merge(accepted.where("release >= '2023-06-01'"), 2)
    before = sorted(map(tuple, store.read().collect()))
    store.compact()
    store.merge(accepted.where("release >= '2023-06-01'"), 3)
    after = sorted(map(tuple, store.read().collect()))
    assert before == after
    assert [name.split("-")[0] for name in store.live_batches()] == ["3", "snapshot"]


def test_store_keeps_deliveries_merged_after_a_compaction(spark, root, scratch):

    accepted = PanelBuild(spark, root).accepted
    early, late = accepted.where("release < '2023-06-01'"), accepted.where("release >= '2023-06-01'")
    assert early.count() and late.count()
    whole = ObservationStore(spark, f"{scratch}/whole")
    whole.merge(accepted, 0)
    want = sorted(map(tuple, whole.read().collect()))
    store = ObservationStore(spark, f"{scratch}/store")
    store.merge(early, 0)
    store.compact()
    store.merge(late, 0)  # a batch id that the snapshot covers already
    assert sorted(map(tuple, store.read().collect())) == want
    store.compact()
    assert len(store.live_batches()) == 1  # what the first snapshot covered stays covered
    store.merge(late, 0)  # a batch retried after a compaction
    assert sorted(map(tuple, store.read().collect())) == want


def test_denominators_take_one_shuffle_of_unrepeated_rows(spark):
    # made-up copies: one pair disagrees, one is missing in part
    rows = [("Tavon", 2000, 5, 1.0), ("Tavon", 2000, 6, 1.0), ("Pell", 2000, 5, None), ("Pell", 2000, 5, float("nan")),
            ("Orn", 2000, None, None)]
    found = ingest_denominators(spark.createDataFrame(rows, "location string, year int, population bigint, gdp double"))
    assert {tuple(r) for r in found.collect()} == {
        ("Tavon", 2000, 6, 1.0, True), ("Pell", 2000, 5, None, False), ("Orn", 2000, None, None, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and plan.count("Aggregate") == 1
