"""Count, per provider release, how many deliveries arrived and how many arrived late.

A delivery is late when it is received more than 30 days after its release
date (midnight).  The running counts are a streaming aggregation whose state
lives in the checkpoint, so a restart neither loses nor double-counts rows.
Each batch appends the groups it updated under ``batch=<id>``; the current
result is, per group, the row of the latest batch.  The state holds one row
per provider release, a number that does not grow with the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LATE_AFTER_DAYS = 30


def lateness_counts(deliveries: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows and the last receipt time per ``(provider, release)``."""
    due = F.to_timestamp_ntz(F.col("release")) + F.make_dt_interval(days=F.lit(late_after_days))
    late = F.col("received_at") > due
    return deliveries.groupBy("provider", "release").agg(
        F.count("*").alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max("received_at").alias("last_received_at"),
    )


def start_lateness_stream(deliveries: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(out)

    writer = (
        lateness_counts(deliveries).writeStream.outputMode("update")
        .foreachBatch(append).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lateness(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: per group, the row written by the latest batch."""
    rows = spark.read.parquet(out)
    w = Window.partitionBy("provider", "release").orderBy(F.col("batch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "provider", "release", F.col("rows").cast("long").alias("rows"),
        F.col("late_rows").cast("long").alias("late_rows"), "last_received_at")


def run_lateness_stream(spark: SparkSession, deliveries: DataFrame, work: str) -> DataFrame:
    query = start_lateness_stream(deliveries, f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return read_lateness(spark, f"{work}/counts")
