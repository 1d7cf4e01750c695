"""A refreshed release against a full rebuild."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelkit import config
from panelkit.plans import queries as q
from panelkit.plans import refresh as refresh_module
from panelkit.plans import release as rel
from panelkit.sources import files
from panelkit.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import location, report, write_tables

CLP = "Carbon Ledger Project"


def assert_same_release(spark, a, b):
    for read in (lambda p: spark.read.parquet(f"{p}/data_parquet"), lambda p: files.read_entity_json(spark, f"{p}/data_json"),
                 lambda p: files.read_codebook(spark, f"{p}/codebook_csv"),
                 lambda p: files.read_csv_text(spark, f"{p}/data_csv", q.published_columns())):
        one, two = read(a), read(b)
        keys = [c for c in ("country", "year", "line") if c in one.columns]
        assert_same_rows(one.columns, one.collect(), two.columns, two.collect(), keys=keys, text_tol=0.0011)


def test_refreshed_release_equals_a_rebuild(spark, sf0001, scratch, moment="2024-06-30 00:00:00"):
    reports = read_table(spark, sf0001, "emission_reports")
    early = reports.where(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz"))
    q.publish_release(spark, sf0001, f"{scratch}/kept", reports=early)
    old = rel.latest_release(spark, f"{scratch}/kept")
    changes = q.refresh_release(spark, sf0001, f"{scratch}/kept").collect()
    new = rel.latest_release(spark, f"{scratch}/kept")
    q.publish_release(spark, sf0001, f"{scratch}/whole")
    assert_same_release(spark, new, rel.latest_release(spark, f"{scratch}/whole"))

    def records(path):
        rows = spark.read.parquet(f"{path}/data_parquet").collect()
        return {(r.country, r.year): [r[c] for c in config.MEASURES] for r in rows}

    def same(a, b):
        return all(x is y or None not in (x, y) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))

    before, after = records(old), records(new)
    want = {}
    for key in before.keys() | after.keys():
        kind = 0 if key not in before else 2 if key not in after else 1
        if kind != 1 or not same(before[key], after[key]):
            want.setdefault(key[0], [0, 0, 0])[kind] += 1
    assert {r.country: [r.added, r.changed, r.removed] for r in changes} == want and want

    assert q.refresh_release(spark, sf0001, f"{scratch}/kept").count() == 0
    assert rel.latest_release(spark, f"{scratch}/kept") == new


@pytest.fixture()
def small(spark):
    """Made-up deliveries: one revised value, one new year, one repeated value, and a special emitter."""
    def total(rid, name, year, value, received):
        return report(rid, CLP, received[:10], name, year, "fossil_total", value, received=received)

    first, later = "2023-01-01 00:00:00", "2023-06-01 00:00:00"
    return write_tables(spark, {
        "locations": [location(1, "Tavon"), location(2, "Pell Harbor"), location(3, "Tavon Ships", "special")],
        "entity_folds": [("Tavon Ships", "Tavon")],
        "group_members": [("North", "continent", "Tavon")],
        "panel_indicators": [(c, c, None, None, None, None, [], []) for c in config.PUBLISHED_COLUMNS],
        "emission_reports": [
            total(1, "Tavon", 2000, 1.0, first), total(2, "Tavon", 2001, 2.0, first), total(3, "Pell Harbor", 2000, 3.0, first),
            total(4, "Pell Harbor", 2000, 3.0, later), total(5, "Tavon Ships", 2001, 4.0, later), total(6, "Pell Harbor", 2002, 5.0, later)],
    })


def test_a_change_reaches_hosts_groups_and_world(spark, small, scratch):
    q.publish_release(spark, small, scratch, reports=read_table(spark, small, "emission_reports").where("report_id <= 3"))
    found = {tuple(r) for r in q.refresh_release(spark, small, scratch).collect()}
    assert found == {("Tavon Ships", 1, 0, 0), ("Tavon", 0, 1, 0), ("North", 0, 1, 0), ("World", 1, 1, 0), ("Pell Harbor", 1, 0, 0)}


def test_a_failed_refresh_leaves_the_old_release_and_can_be_repeated(spark, small, scratch, monkeypatch):
    q.publish_release(spark, small, scratch, reports=read_table(spark, small, "emission_reports").where("report_id <= 3"))
    old = rel.latest_release(spark, scratch)

    def fail(*_):
        raise OSError("made-up failure while the release is written")

    with monkeypatch.context() as patch:
        patch.setattr(refresh_module.rel.files, "write_entity_json", fail)
        with pytest.raises(OSError):
            q.refresh_release(spark, small, scratch)
    assert rel.latest_release(spark, scratch) == old and spark.read.parquet(f"{old}/data_parquet").count() > 0
    assert q.refresh_release(spark, small, scratch).count() == 5
