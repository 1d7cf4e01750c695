"""Round trips through the CSV and JSON sinks."""

from __future__ import annotations

from panelkit.sources import files


def test_codebook_round_trip_keeps_text(spark, scratch):
    # made-up codebook text with a comma, quotes, a newline, edge spaces and non-ASCII
    rows = [
        ("t1", 1, "country", "Country, or region", "", "Lab - \"Series\" (2020)"),
        ("t1", 2, "year", "Line one\nline two", "", ""),
        ("t1", 3, "co2", "  CO₂ emissions  ", "million tonnes", "Lab [https://example.org]"),
        ("t2", 1, "temp", "Change in °C", "°C", "A; B"),
    ]
    codebook = spark.createDataFrame(rows, "table_name string, position int, column string, "
                                           "description string, unit string, source string")
    path = f"{scratch}/codebook"
    files.write_codebook(codebook, path)
    back = sorted(tuple(r) for r in files.read_codebook(spark, path).collect())
    assert back == sorted(rows)


def test_panel_csv_round_trip(spark, scratch):
    rows = [
        ("B, the second", 2001, None, 5, 2.5, 0.0625, None),
        ("A", 2000, "AAA", 10, 1.0005, -0.0004, 123.0),
        ("A", 1999, "AAA", None, None, 0.0, 1e13 + 0.3),
    ]
    panel = spark.createDataFrame(rows, "country string, year int, iso_code string, population bigint, "
                                        "gdp double, co2 double, zeta double").repartition(3)
    path = f"{scratch}/panel"
    columns = files.write_panel_csv(panel, path)
    assert columns == ["country", "year", "iso_code", "population", "gdp", "co2", "zeta"]
    back = [tuple(r) for r in files.read_panel_csv(spark, path, columns).orderBy("row_number").collect()]
    assert back == [
        (1, "A", "1999", "AAA", "", "", "0.000", "%.3f" % (1e13 + 0.3)),
        (2, "A", "2000", "AAA", "10", "1.000", "-0.000", "123.000"),
        (3, "B, the second", "2001", "", "5", "2.500", "0.062", ""),
    ]


def test_entity_json_leaves_out_nulls(spark, scratch):
    rows = [
        ("A", 2001, "AAA", 2.0, None),
        ("A", 2000, None, 0.0, 1e10),
        ("B", 2000, "BBB", None, None),
    ]
    panel = spark.createDataFrame(rows, "country string, year int, iso_code string, co2 double, gdp double")
    path = f"{scratch}/json"
    files.write_entity_json(panel, path)
    docs = {r.country: r for r in files.read_entity_json(spark, path).collect()}
    assert docs["A"].iso_code is None
    assert docs["A"].data == [{"year": 2000.0, "co2": 0.0, "gdp": 1e10}, {"year": 2001.0, "co2": 2.0}]
    assert docs["B"].iso_code == "BBB" and docs["B"].data == [{"year": 2000.0}]


def test_export_rerun_replaces_the_current_version(spark, sf0001, scratch):
    import os

    from panelkit.plans import queries as q
    from panelkit.sources.store import current_release

    first = q.export_codebook(spark, sf0001, scratch).count()
    version_one = current_release(spark, scratch)
    second = q.export_codebook(spark, sf0001, scratch).count()
    version_two = current_release(spark, scratch)
    assert first == second and version_one != version_two
    assert os.listdir(version_two) == ["codebook"]
