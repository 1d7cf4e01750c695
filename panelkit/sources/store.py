"""Stored tables written as append-only batches, and whole releases.

Observation store
    Each merged batch appends, under ``batch=<id>``, the winning delivery of
    every cell the batch touches.  The stored table is the winner per cell over
    all batches, which one partially aggregated ``max`` yields on read.  A
    merge costs the size of its batch, not of the table; re-running a batch
    appends rows that lose or tie against themselves, so it changes nothing.

Releases
    A release is a fresh folder ``<root>/<run id>/`` holding every artifact.
    It becomes current only when a row naming it is appended to
    ``<root>/_releases``; readers resolve the newest committed row.  A failed
    run commits nothing, so the previous release stays readable, and no file
    of an older release ever sits beside the new one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.observations import CELL, latest_observations
from panelkit.session import run_id

STORED_COLUMNS = [*CELL, "value", "unit", "release", "report_id", "received_at"]


class ObservationStore:
    """Authoritative observations kept under ``root`` as append-only batches.

    Every merge writes a batch folder of its own, also when a batch is retried
    or its id is used again, so no delivery can hide behind an older one.

    ``compact`` bounds the read cost: it writes the current table as one
    snapshot batch and records which batches the snapshot covers, so readers
    skip those batches by partition pruning.  Nothing is deleted; covered
    batch folders can be expired by the storage's lifecycle rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def merge(self, accepted: DataFrame, batch_id: str | int | None = None) -> None:
        """Merge a batch of accepted deliveries into the store."""
        bid = run_id() if batch_id is None else f"{batch_id}-{run_id()}"
        winners = latest_observations(accepted, keep_received_at=True).select(*STORED_COLUMNS)
        winners.withColumn("batch", F.lit(bid)).write.mode("append").partitionBy("batch").parquet(self.root)

    def live_batches(self) -> list[str]:
        """Batches that no snapshot covers: the newest snapshot and the merges since."""
        batches = self.spark.read.parquet(self.root).select(F.col("batch").cast("string").alias("batch")).distinct()
        try:
            log = self.spark.read.parquet(f"{self.root}/_snapshots")
        except AnalysisException:
            log = None
        if log is not None:
            covered = log.select(F.explode("covered").alias("batch"))
            batches = batches.join(covered, "batch", "left_anti")
        return sorted(row["batch"] for row in batches.collect())

    def _rows(self, batches: list[str]) -> DataFrame:
        return self.spark.read.parquet(self.root).where(F.col("batch").cast("string").isin(batches))

    def read(self) -> DataFrame:
        """The stored table: one row per cell, the winner over every batch."""
        return latest_observations(self._rows(self.live_batches()).select(*STORED_COLUMNS), keep_received_at=True)

    def compact(self) -> str:
        """Write the current table as one snapshot batch and record what it covers."""
        covered = self.live_batches()
        sid = f"snapshot-{run_id()}"
        snapshot = latest_observations(self._rows(covered).select(*STORED_COLUMNS), keep_received_at=True)
        snapshot.withColumn("batch", F.lit(sid)).write.mode("append").partitionBy("batch").parquet(self.root)
        self.spark.createDataFrame([(sid, covered)], "snapshot string, covered array<string>") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/_snapshots")
        return sid


def write_release_commit(spark: SparkSession, root: str, release: str, artifacts: DataFrame) -> None:
    """Append the commit row that makes ``release`` the current one."""
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    row = artifacts.agg(F.to_json(F.collect_list(F.struct("*"))).alias("artifacts")).select(
        F.lit(release).alias("release"), F.lit(stamp).cast("timestamp_ntz").alias("committed_at"),
        "artifacts")
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_releases")


def current_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed release under ``root``, None when there is none."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/_releases")
    except AnalysisException:
        return None
    row = commits.agg(F.max("release").alias("r")).first()
    return f"{root.rstrip('/')}/{row['r']}" if row and row["r"] else None
