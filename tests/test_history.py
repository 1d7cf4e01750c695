"""The history of observations: rows worked out by hand, and every past state.  All deliveries are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators.history import observation_history, values_at
from panelkit.operators.observations import CELL, observations_as_of
from panelkit.plans.build import PanelBuild

SCHEMA = ("report_id bigint, provider string, release string, country string, year int, measure string, "
          "value double, unit string, received_at timestamp_ntz")


def delivery(number, release, value, day, unit="MtCO2", country="Tavon"):
    return (number, "p", release, country, 2000, "coal", value, unit, day)


def day(month, number=1, hour=0):
    return dt.datetime(2023, month, number, hour)


def test_periods_by_hand(spark):
    rows = [
        delivery(1, "r1", 5.0, day(1)),
        delivery(2, "r1", 5.0 + 1e-12, day(1, 9)),  # the same value again
        delivery(3, "r2", 6.0, day(3)),
        delivery(4, "r1", 9.0, day(4)),             # outranked by the later release
        delivery(5, "r2", None, day(5)), delivery(6, "r2", None, day(6)),
        delivery(7, "r3", 6.0, day(7)), delivery(8, "r3", 7.0, day(7)),  # at once: the larger id counts
        delivery(9, "r3", 7.0, day(8), "°C"),
    ]
    found = observation_history(spark.createDataFrame(rows, SCHEMA)).orderBy("valid_from").collect()
    assert [tuple(r[4:]) for r in found] == [
        (day(1), day(3), 5.0, "MtCO2"), (day(3), day(5), 6.0, "MtCO2"), (day(5), day(7), None, "MtCO2"),
        (day(7), day(8), 7.0, "MtCO2"), (day(8), None, 7.0, "°C")]


def test_every_past_state_can_be_looked_up(spark):
    choose = random.Random(8)
    rows = [delivery(i, choose.choice(["r1", "r2", "r3"]), choose.choice([None, 1.0, 2.0, 3.0]),
                     day(choose.randrange(1, 13), choose.randrange(1, 4)), country=choose.choice("abcdef")) for i in range(400)]
    accepted = spark.createDataFrame(rows, SCHEMA)
    history = observation_history(accepted)
    moments = [day(1, 1) - dt.timedelta(1), day(1, 2), day(6, 2, 5), day(12, 3), day(12, 3) + dt.timedelta(800)]
    found = values_at(history, spark.createDataFrame([(m,) for m in moments], "moment timestamp_ntz")).collect()
    for moment in moments:
        want = observations_as_of(accepted, F.lit(moment).cast("timestamp_ntz")).select(*CELL, "value", "unit").collect()
        assert sorted(map(repr, (tuple(r[1:]) for r in found if r.moment == moment))) == sorted(repr(tuple(r)) for r in want)


@pytest.mark.parametrize("moment", ["2023-07-01 00:00:00", "2024-02-10 12:00:00"])
def test_history_of_the_given_tables(spark, sf0001, moment):
    accepted = PanelBuild(spark, sf0001).accepted
    at = F.to_timestamp_ntz(F.lit(moment))
    found = values_at(observation_history(accepted), spark.range(1).select(at.alias("moment"))).collect()
    want = {tuple(r[:4]): (r.value, r.unit) for r in observations_as_of(accepted, at).collect()}
    assert len(found) == len(want) > 100
    for row in found:
        value, unit = want[tuple(row[1:5])]
        assert row.unit == unit
        assert row.value is value if value is None else math.isclose(row.value, value, rel_tol=1e-6)


def test_deliveries_are_dealt_out_once(spark):
    history = observation_history(spark.createDataFrame([delivery(k, "r1", float(k), day(k)) for k in range(1, 9)], SCHEMA))
    history.collect()
    assert "ReusedExchange" in history._jdf.queryExecution().executedPlan().toString()
