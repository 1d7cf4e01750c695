"""The streaming jobs end where the batch jobs do, across restarts."""

from __future__ import annotations

import os

from panelkit.plans import queries as q
from panelkit.sources.store import ObservationStore
from panelkit.sources.tables import SCHEMAS, read_table
from panelkit.streaming import completeness, lateness, observations
from tests.tables import report, ts


def _land(spark, chunk, scratch, landing, i):
    """Deliver one chunk as one file named like the delivery table."""
    chunk.coalesce(1).write.parquet(f"{scratch}/staging{i}")
    (name,) = [f for f in os.listdir(f"{scratch}/staging{i}") if f.endswith(".parquet")]
    os.link(f"{scratch}/staging{i}/{name}", f"{landing}/emission_reports-{i}.parquet")


def test_stream_resumes_after_restart(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    reports = read_table(spark, sf0001, "emission_reports")
    chunks = reports.randomSplit([1.0] * 4, seed=3)
    work = f"{scratch}/work"
    for i in (3, 1):
        _land(spark, chunks[i], scratch, landing, i)
    first = observations.run_observation_stream(spark, landing, sf0001, work,
                                                "emission_reports*.parquet", files_per_batch=1)
    assert first.count() > 0
    for i in (0, 2):
        _land(spark, chunks[i], scratch, landing, i)
    observations.run_observation_stream(spark, landing, sf0001, work,
                                        "emission_reports*.parquet", files_per_batch=1)
    streamed = ObservationStore(spark, f"{work}/observations").read().drop("received_at")
    batch = q.upsert_observations(spark, sf0001)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    quarantined = observations.read_quarantine(spark, f"{work}/quarantine")
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, q.quarantined_reports(spark, sf0001).collect()))

    counts_work = f"{scratch}/lateness"
    stream = observations.delivery_stream(spark, landing, "emission_reports*.parquet", 2)
    counted = lateness.run_lateness_stream(spark, stream, counts_work)
    stream = observations.delivery_stream(spark, landing, "emission_reports*.parquet", 2)
    again = lateness.run_lateness_stream(spark, stream, counts_work)
    direct = q.stream_release_lateness(spark, sf0001)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, direct.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.collect()))


def test_streams_read_folder_tables(spark, sf0001, scratch):
    for name in ("emission_reports", "locations", "name_aliases"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for stream in (q.stream_observations_latest, q.stream_release_lateness, q.stream_quarantine):
        assert sorted(map(tuple, stream(spark, scratch).collect())) == sorted(map(tuple, stream(spark, sf0001).collect()))


def test_missing_measures_by_hand(spark):
    def row(provider, release, measure, received):
        return report(1, provider, release, "Tavon", 2000, measure, None, received=received)

    rows = [row("lab", "r1", "oil", "2023-01-01 00:00:00"), row("lab", "r1", "gas", "2023-01-08 00:00:00"),
            row("lab", "r2", "gas", "2023-02-01 00:00:00"), row("lab", "r2", "oil", "2023-02-08 00:00:01"),
            row("lab", "r3", "other", "2023-03-01 00:00:00"), row("lab", "r3", "gas", "2023-03-02 00:00:00"),
            row("lab", "r4", "gas", "2023-03-20 00:00:00"), row("else", "r1", "gas", "2023-03-26 23:59:59")]
    deliveries = spark.createDataFrame(rows, SCHEMAS["emission_reports"])
    parts = completeness.arrivals(deliveries.where("measure = 'gas'")).union(completeness.arrivals(deliveries))
    found = completeness.missing_measures(parts, 7, {"lab": ["oil", "gas"]}).orderBy("release").collect()
    # the seven days of r4 end a second after the last receipt
    assert [tuple(r) for r in found] == [
        ("lab", "r1", ts("2023-01-01 00:00:00"), ts("2023-01-08 00:00:00"), []),
        ("lab", "r2", ts("2023-02-01 00:00:00"), ts("2023-02-08 00:00:01"), ["oil"]),
        ("lab", "r3", ts("2023-03-01 00:00:00"), None, ["oil"])]


def test_missing_measures_survive_restarts(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    reports = read_table(spark, sf0001, "emission_reports")
    for i, chunk in enumerate(reports.randomSplit([1.0] * 3, seed=5)):
        _land(spark, chunk, scratch, landing, i)
        stream = observations.delivery_stream(spark, landing, "emission_reports*.parquet", 1)
        stored = completeness.run_arrival_stream(spark, stream, f"{scratch}/work")
    expected = completeness.missing_measures(completeness.arrivals(reports)).collect()
    assert sorted(map(str, completeness.missing_measures(stored).collect())) == sorted(map(str, expected))
    assert sorted(map(str, q.stream_missing_measures(spark, sf0001).collect())) == sorted(map(str, expected))
