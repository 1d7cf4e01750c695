"""Tell which provider releases still lack measures some days after they began to arrive.

Each micro-batch appends when every measure of a release was first received in it, and when
anything was last received.  These summaries merge by ``min`` and ``max``.  So deliveries may
arrive in any order, and a batch that is retried after a failure changes nothing.  The report is
computed from the summaries whenever it is read, hence a release is reported once its days
have passed even if no row of its own follows.  A batch adds a row per measure and release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import config


def arrivals(deliveries: DataFrame) -> DataFrame:
    """First and last receipt of each measure of each release."""
    return deliveries.groupBy("provider", "release", "measure").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))


def missing_measures(summaries: DataFrame, days: int = 7, expected: dict[str, list[str]] | None = None) -> DataFrame:
    """What each release lacked ``days`` days after its first row, and when it became complete.

    ``summaries`` are rows of ``arrivals``, any number for a measure.  ``expected`` names the measures of
    each provider; others are ignored.  Releases whose days end after the last receipt of all have no row.
    """
    names = [(p, sorted(set(m))) for p, m in (expected or config.EXPECTED_MEASURES).items()]
    wanted = summaries.sparkSession.createDataFrame(names, "provider string, expected array<string>")
    now = summaries.agg(F.max("last_at").alias("now"))
    firsts = (summaries.groupBy("provider", "release", "measure").agg(F.min("first_at").alias("first_at"))
              .groupBy("provider", "release").agg(F.min("first_at").alias("started_at"),
                                                  F.collect_list(F.struct("measure", "first_at")).alias("found")))
    due = F.col("started_at") + F.make_dt_interval(days=F.lit(days))
    found = F.filter("found", lambda x: F.array_contains("expected", x["measure"]))
    in_time = F.transform(F.filter(found, lambda x: x["first_at"] <= due), lambda x: x["measure"])
    complete = F.when(F.size(found) == F.size("expected"), F.array_max(F.transform(found, lambda x: x["first_at"])))
    return (firsts.join(wanted, "provider").join(F.broadcast(now)).where(due <= F.col("now"))  # one row
            .select("provider", "release", "started_at", complete.alias("completed_at"),
                    F.array_except("expected", in_time).alias("missing")))


def run_arrival_stream(spark: SparkSession, deliveries: DataFrame, work: str) -> DataFrame:
    """Consume all available deliveries and return the summaries stored under ``work`` so far."""
    def append(batch: DataFrame, batch_id: int) -> None:
        arrivals(batch).write.mode("append").parquet(f"{work}/arrivals")

    query = (deliveries.writeStream.foreachBatch(append).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/arrivals")
