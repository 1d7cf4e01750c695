"""Publishing and validating a release on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators.shape import ordered_columns
from panelkit.operators.shape import nest_by_entity
from panelkit.plans import build
from panelkit.plans import queries as q
from panelkit.plans import release as rel
from panelkit.plans.build import PanelBuild
from panelkit.sources import files
from panelkit.sources.catalog import scan_with_metadata
from panelkit.sources.store import current_release
from panelkit.sources.tables import read_table


def test_publish_then_validate(spark, sf0001, scratch):
    report = {r.artifact: r.row_count for r in q.publish_release(spark, sf0001, scratch).collect()}
    b = PanelBuild(spark, sf0001)
    panel, _ = q.release_inputs(b)
    assert report["data_csv"] == report["data_parquet"] == panel.count()
    assert report["data_json"] == panel.select("country").distinct().count()
    assert report["codebook_csv"] == len(panel.columns)
    _, meta = scan_with_metadata(spark, f"{current_release(spark, scratch)}/data_parquet")
    assert meta["year"]["description"] == "Year - Year of observation." and meta["year"]["unit"] == ""
    checks = {r.check: r.violations for r in q.validate_release(spark, sf0001, scratch).collect()}
    assert checks == {"columns_in_codebook": 0, "no_whitespace": 0, "lowercase": 0,
                      "no_empty_rows": 0, "no_deprecated_names": 0}


def test_rerun_replaces_the_release_and_a_failed_gate_writes_nothing(spark, sf0001, scratch):
    q.publish_release(spark, sf0001, scratch)
    first = current_release(spark, scratch)
    q.publish_release(spark, sf0001, scratch)
    second = current_release(spark, scratch)
    assert second != first and sorted(os.listdir(second)) == ["codebook_csv", "data_csv", "data_json",
                                                              "data_parquet"]
    b = PanelBuild(spark, sf0001)
    panel, codebook = q.release_inputs(b)
    swapped = codebook.withColumn("position", F.when(F.col("position") == 1, 2)
                                  .when(F.col("position") == 2, 1).otherwise(F.col("position")))
    before = sorted(os.listdir(scratch))
    with pytest.raises(rel.CodebookMismatch):
        rel.publish(panel, swapped, scratch)
    assert sorted(os.listdir(scratch)) == before
    assert current_release(spark, scratch) == second


def test_validate_reports_violations(spark, sf0001, scratch):
    # a made-up release whose header breaks three rules and whose rows break two
    base = f"{scratch}/bad"
    rows = [("Swaziland", "2000", None, None, None), ("Tavon", "2001", None, "1", None)]
    spark.createDataFrame(rows, "country string, year string, iso_code string, `GDP` string, `gas co2` string") \
        .coalesce(1).write.option("header", "true").csv(f"{base}/data_csv")
    spark.createDataFrame([("country", "", "", ""), ("year", "", "", "")],
                          "column string, description string, unit string, source string") \
        .coalesce(1).write.option("header", "true").csv(f"{base}/codebook_csv")
    deny = read_table(spark, sf0001, "deprecated_names").unionByName(
        spark.createDataFrame([("swaziland",)], "name string"))
    with pytest.raises(rel.ReleaseInvalid):
        rel.validate(spark, base, deny)
    checks = {r.check: r.violations for r in rel.validate(spark, base, deny, fail=False).collect()}
    assert checks == {"columns_in_codebook": 3, "no_whitespace": 1, "lowercase": 1,
                      "no_empty_rows": 1, "no_deprecated_names": 1}


def test_published_json_reads_back_and_an_empty_row_is_found(spark, scratch):
    # a made-up panel whose second row holds no value
    rows = [("Arden", 2000, "ARD", 10, 5.5, 1.25, False), ("Arden", 2001, "ARD", None, None, None, False),
            ("World", 2000, None, 20, None, 0.0, True)]
    panel = spark.createDataFrame(
        rows, "country string, year int, iso_code string, population long, gdp double, co2 double, is_aggregate boolean")
    names = ["country", "year", "iso_code", "population", "gdp", "co2", "is_aggregate"]
    codebook = spark.createDataFrame(
        [("panel", i + 1, name, "text", "", "") for i, name in enumerate(names)],
        "table_name string, position int, column string, description string, unit string, source string")
    rel.publish(panel, codebook, scratch)
    path = rel.latest_release(spark, scratch)
    documents = {r.country: r for r in files.read_entity_json(spark, f"{path}/data_json").collect()}
    assert documents["Arden"].iso_code == "ARD" and documents["World"].data == [{"year": 2000, "population": 20, "co2": 0.0}]
    assert documents["Arden"].data == [{"year": 2000, "population": 10, "gdp": 5.5, "co2": 1.25}, {"year": 2001}]
    assert spark.read.json(f"{path}/data_json").where("is_aggregate").count() == 1
    report = rel.validate(spark, path, spark.createDataFrame([], "name string"), fail=False).collect()
    assert {r.check: r.violations for r in report}["no_empty_rows"] == 1
    assert sum(r.violations for r in report) == 1


def test_panel_codebook_lists_the_sources_of_all_inputs(spark, sf0001):
    rows = {r.column: r for r in q.panel_codebook(spark, sf0001).collect()}
    panel = q.build_emissions_panel(spark, sf0001)
    assert sorted(rows) == sorted(panel.columns) == sorted(config.PUBLISHED_COLUMNS)
    assert [r.column for r in sorted(rows.values(), key=lambda r: r.position)] == ordered_columns(panel.columns)
    for column, inputs in {"co2_per_gdp": ["co2", "gdp"], "energy_per_capita": ["primary_energy_consumption", "population"]}.items():
        labels = [label for name in inputs for label in rows[name].source.split("; ")]
        assert rows[column].source == "; ".join(dict.fromkeys(labels))


def test_published_columns_are_those_of_the_data_file(spark, sf0001):
    assert q.published_columns() == PanelBuild(spark, sf0001).published.columns


def test_a_stored_panel_loads_with_its_metadata(spark, sf0001):
    loaded = {r.column: r for r in q.load_documented_panel(spark, sf0001).collect()}
    codebook = q.panel_codebook(spark, sf0001).collect()
    assert len(loaded) == len(codebook) == 79
    for row in codebook:
        found = loaded[row.column]
        assert (found.position, found.description, found.unit, found.source) == tuple(row[i] for i in (0, 2, 3, 4))
    panel = PanelBuild(spark, sf0001).published
    assert loaded["year"].non_null == panel.count()
    assert loaded["gdp"].non_null == panel.where("gdp is not null").count()


def test_records_of_one_country(spark, sf0001):
    records = q.country_records(spark, sf0001, "World")
    assert len(records.columns) == 77 and "country" not in records.columns
    assert records.count() == PanelBuild(spark, sf0001).published.where("country = 'World'").count() > 0


def test_the_picked_dataset_is_published(spark, scratch):
    names = "path string, name string, namespace string, channel string, version string, tier int"
    catalog = spark.createDataFrame([("https://files.example/old/panel", "panel", "energy", "main", "2023-01-15", 1),
                                     ("https://files.example/new/panel", "panel", "energy", "main", "2024-01-15", 1),
                                     ("/data/lost", "lost", "energy", "main", "latest", 0)], names)
    panel = spark.createDataFrame([("Tavon", 2000, "TAV", 5, 9.0, 1.5), ("Tavon", 2001, "TAV", 6, None, float("nan")),
                                   ("Pell\n\"Harbor\"", 2000, None, None, None, 2.0)],
                                  "country string, year int, iso_code string, population bigint, gdp double, co2 double")
    for column in panel.columns:
        panel = panel.withMetadata(column, {"description": f"About {column}", "unit": "", "source": "made up"})
    panel.write.parquet(f"{scratch}/store/files.example/new/panel")
    panel.limit(0).write.parquet(f"{scratch}/store/files.example/old/panel")

    def publish(name):
        return q.release_from_catalog(spark, catalog, (name, "energy", "main"), f"{scratch}/store", f"{scratch}/out")

    assert {(r.artifact, r.path, r.row_count) for r in publish("panel").collect()} == {
        (artifact, "https://files.example/new/panel", count)
        for artifact, count in (("data_csv", 3), ("data_json", 2), ("data_parquet", 3), ("codebook_csv", 6))}
    first = current_release(spark, f"{scratch}/out")
    nobody = spark.createDataFrame([], "name string")
    assert {r.violations for r in rel.validate(spark, first, nobody).collect()} == {0}
    with pytest.raises(LookupError):
        publish("unknown")
    with pytest.raises(AnalysisException):
        publish("lost")
    assert current_release(spark, f"{scratch}/out") == first


def test_published_rows_are_not_shuffled_again(spark, sf0001):
    panel = PanelBuild(spark, sf0001).published
    for rows in (panel.orderBy(F.asc_nulls_last("country"), F.asc_nulls_last("year")), nest_by_entity(panel)):
        shuffles = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines()
                    if "Exchange " in line and "BroadcastExchange" not in line]
        assert shuffles and all("REPARTITION_BY_COL" in line for line in shuffles)


def test_wide_panels_are_stored_without_overlong_methods(spark, sf0001, monkeypatch):
    setting, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(setting, None)
    monkeypatch.setattr(build, "materialize", lambda rows: seen.append(spark.conf.get(setting)) or rows)
    PanelBuild(spark, sf0001).folded
    assert seen == ["8000"] and spark.conf.get(setting, None) == before


def test_the_latest_year_comes_from_a_stored_panel(spark, sf0001):
    b = PanelBuild(spark, sf0001)
    assert b.folded.columns
    b.tables = None  # the deliveries must not be read again
    assert b.latest_year_value == PanelBuild(spark, sf0001).latest_year_value
