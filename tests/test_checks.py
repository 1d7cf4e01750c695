"""Every check finds its seeded violation and nothing else.

All names, rows and catalog entries here are made up for the tests.
"""

from __future__ import annotations

from panelkit.operators import checks
from panelkit.sources.catalog import latest_version


def test_whitespace_names(spark):
    names = ["gas co2", "oil\tco2", "nbsp\u00a0name", "line\u2028sep", "thin\u2009space", "coal_co2", "co2"]
    df = spark.createDataFrame([("t", n) for n in names], "table_name string, column_name string")
    found = {r.column_name for r in checks.whitespace_names(df).collect()}
    assert found == {"gas co2", "oil\tco2", "nbsp\u00a0name", "line\u2028sep", "thin\u2009space"}


def test_non_lowercase_names(spark):
    df = spark.createDataFrame([("t", n) for n in ["GDP", "Coal_CO2", "co2", "co2_2020_x"]],
                               "table_name string, column_name string")
    found = {(r.column_name, r.lowered) for r in checks.non_lowercase_names(df).collect()}
    assert found == {("GDP", "gdp"), ("Coal_CO2", "coal_co2")}


def test_undocumented_columns(spark):
    data = spark.createDataFrame([("t", "co2"), ("t", "extra"), ("t", "extra")],
                                 "table_name string, column_name string")
    codebook = spark.createDataFrame([("t", "co2"), ("t", "documented_only")],
                                     "table_name string, column string")
    assert [tuple(r) for r in checks.undocumented_columns(data, codebook).collect()] == [("t", "extra")]


def test_empty_rows(spark):
    rows = [("A", 2000, "AAA", None, None), ("A", 2001, None, 5, None), ("A", 2002, None, None, 0.0)]
    df = spark.createDataFrame(rows, "country string, year int, iso_code string, population bigint, co2 double")
    assert [r.year for r in checks.empty_rows(df, ["population", "co2"]).collect()] == [2000]


def test_deprecated_names(spark):
    names = spark.createDataFrame([(n,) for n in ["Swaziland", " BURMA\t", "North Macedonia", "macedonia."]],
                                  "location string")
    deny = spark.createDataFrame([("burma",), ("macedonia",), ("swaziland",)], "name string")
    found = {r.location for r in checks.deprecated_names(names, deny).collect()}
    assert found == {"Swaziland", " BURMA\t"}


def test_order_mismatches(spark):
    data = spark.createDataFrame([(1, "country"), (2, "year"), (3, "co2")], "position int, data_column string")
    same = spark.createDataFrame([(1, "country"), (2, "year"), (3, "co2")], "position int, column string")
    swapped = spark.createDataFrame([(1, "year"), (2, "country"), (3, "co2"), (4, "extra")],
                                    "position int, column string")
    assert checks.order_mismatches(data, same).count() == 0
    found = {tuple(r) for r in checks.order_mismatches(data, swapped).collect()}
    assert found == {(1, "country", "year"), (2, "year", "country"), (4, None, "extra")}


def test_negative_values(spark):
    df = spark.createDataFrame([("A", 2000, -1.0, -5.0), ("A", 2001, 0.0, 1.0)],
                               "country string, year int, co2 double, land_use_change_co2 double")
    found = [tuple(r) for r in checks.negative_values(df, ["country", "year"], ["co2"]).collect()]
    assert found == [("A", 2000, "co2", -1.0)]


def test_duplicate_keys(spark):
    rows = [("A", 2000, 1, None), ("A", 2000, 1, None), ("B", 2000, 1, 2.0), ("B", 2000, 1, 3.0),
            ("C", 2000, 1, 1.0), ("C", 2001, 1, 1.0)]
    df = spark.createDataFrame(rows, "location string, year int, population bigint, gdp double")
    found = {(r.location, r.rows, r.distinct_values, r.conflicting)
             for r in checks.duplicate_keys(df, ["location", "year"], ["population", "gdp"]).collect()}
    assert found == {("A", 2, 1, False), ("B", 2, 2, True)}


def test_latest_version(spark):
    rows = [
        ("p1", "a", "ns", "ch", "latest", 0), ("p2", "a", "ns", "ch", "2024-06-20", 1),
        ("p3", "b", "ns", "ch", "2023-12-12", 1), ("p4", "b", "ns", "ch", "2024-06-20", 1),
        ("p6", "c", "ns", "ch", "2024-01-01", 1), ("p5", "c", "ns", "ch", "2024-01-01", 1),
        ("p7", "c", "NS", "ch", "2020-01-01", 1),
    ]
    cat = spark.createDataFrame(rows, "path string, name string, namespace string, channel string, "
                                      "version string, tier int")
    picked = {(r.name, r.namespace): r.path for r in latest_version(cat).collect()}
    assert picked == {("a", "ns"): "p1", ("b", "ns"): "p4", ("c", "ns"): "p5", ("c", "NS"): "p7"}


def test_plans_stay_in_the_jvm(spark, sf001):
    from panelkit.plans import queries as q

    for name in ["merged_emissions_panel", "quarantined_reports", "build_codebook", "top_emitters_by_year"]:
        plan = getattr(q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_scan(spark, sf001):
    from panelkit.plans import queries as q

    plan = q.observations_as_of(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(received_at), LessThanOrEqual(received_at" in plan
    assert "remark" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_empty_rows_over_mixed_types(spark):
    rows = [("A", "2000", None, None), ("A", "2001", "true", None), ("A", "2002", None, "0.000")]
    df = spark.createDataFrame(rows, "country string, year string, is_aggregate string, co2 string")
    values = ["is_aggregate", "co2"]
    assert [r.year for r in checks.empty_rows(df, values).collect()] == ["2000"]
    assert sorted(r.year for r in checks.drop_empty_rows(df, values).collect()) == ["2001", "2002"]
