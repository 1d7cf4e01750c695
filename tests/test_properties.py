"""Properties that must hold for any made-up panel or delivery set."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit import config
from panelkit.operators import groups, indicators, observations
from panelkit.operators.shape import nest_by_entity

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False))
panels = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(1990, 1999), values),
    min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1]),
)


def _panel(spark, rows):
    df = spark.createDataFrame(rows, "country string, year int, co2 double")
    for c in config.MEASURES:
        if c != "co2":
            df = df.withColumn(c, F.lit(None).cast("double"))
    return df


@SETTINGS
@given(rows=panels)
def test_leaf_shares_of_world_sum_to_100(spark, rows):
    leaves = _panel(spark, rows)
    world = groups.world_rows(leaves, leaves.where("false"), config.MEASURES).drop("group_type")
    panel = leaves.unionByName(world)
    shares = indicators.with_world_shares(panel, indicators.world_of(panel, ["co2"]),
                                          {"share": "co2"})
    totals = {r.year: r.total for r in shares.where(F.col("country") != config.WORLD)
              .groupBy("year").agg(F.sum("share").alias("total")).collect()}
    by_year: dict[int, float] = {}
    for _, year, v in rows:
        if v is not None:
            by_year[year] = by_year.get(year, 0.0) + v
    for year, total in totals.items():
        if by_year.get(year):
            assert math.isclose(total, 100.0, rel_tol=1e-9)
        else:
            assert total is None or total == 0


@SETTINGS
@given(rows=panels)
def test_last_running_total_is_the_total(spark, rows):
    df = _panel(spark, rows)
    cum = indicators.add_columns(df, {"running": indicators.cumulative_columns()["cumulative_co2"]})
    got = {}
    for r in cum.orderBy("year").collect():
        if r.running is not None:
            got[r.country] = r.running
    want: dict[str, float] = {}
    for country, _, v in rows:
        if v is not None:
            want[country] = want.get(country, 0.0) + v
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(rows=panels)
def test_nesting_then_unnesting_restores_the_rows(spark, rows):
    df = spark.createDataFrame([(c, y, "ISO", v) for c, y, v in rows],
                               "country string, year int, iso_code string, co2 double")
    docs = nest_by_entity(df)
    back = docs.select("country", F.inline("data")).select("country", "year", "co2")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


deliveries = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2"]), st.sampled_from(["A", "B"]), st.integers(2000, 2002),
        st.sampled_from(["coal", "oil"]), values,
        st.sampled_from(["2022-01-15", "2023-01-15", "2024-01-15"]), st.integers(0, 5),
    ),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows=deliveries, parts=st.integers(1, 5))
def test_winning_deliveries_ignore_partitioning_and_order(spark, rows, parts):
    base = dt.datetime(2024, 1, 1)
    data = [(i, p, rel, c, y, m, v, "MtCO2", base + dt.timedelta(days=d))
            for i, (p, c, y, m, v, rel, d) in enumerate(rows)]
    schema = ("report_id bigint, provider string, release string, country string, year int, "
              "measure string, value double, unit string, received_at timestamp_ntz")
    df = spark.createDataFrame(data, schema)
    one = sorted(map(tuple, observations.latest_observations(df).collect()))
    shuffled = spark.createDataFrame(list(reversed(data)), schema).repartition(parts)
    assert sorted(map(tuple, observations.latest_observations(shuffled).collect())) == one
    twice = df.unionByName(df)
    assert sorted(map(tuple, observations.latest_observations(twice).collect())) == one
