"""Keep the authoritative observation table up to date while deliveries stream in.

Deliveries land as Parquet files in a folder.  Each micro-batch is harmonised,
converted and filtered exactly as the batch ingest does (names are resolved
against the current ``locations`` and ``name_aliases`` for the batch's own
spellings), rejected rows go to a quarantine side output, and accepted rows
are merged into the observation store.

Restarts: the checkpoint records which files each batch consumed, so a
restarted query resumes after the last committed batch.  A batch that is
re-run after a failure writes the same winners again; merging is idempotent
and order-independent, so the final table neither loses nor double-counts a
delivery.  No watermark is used: a late delivery still wins if it ranks higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import ingest
from panelkit.sources.store import ObservationStore
from panelkit.sources.tables import SCHEMAS, read_table


def delivery_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Emission deliveries arriving in ``landing``, as Parquet files or folders of them.

    ``pattern`` names the files or folders that hold deliveries.
    """
    reader = spark.readStream.schema(SCHEMAS["emission_reports"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}")


def start_observation_stream(spark: SparkSession, deliveries: DataFrame, dimensions_root: str,
                             store_root: str, quarantine_root: str, checkpoint: str,
                             available_now: bool = True):
    """Start the streaming upsert; returns the running ``StreamingQuery``."""
    store = ObservationStore(spark, store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        locations = read_table(spark, dimensions_root, "locations")
        aliases = read_table(spark, dimensions_root, "name_aliases")
        classified = ingest.classify_reports(batch, locations, aliases).persist()
        try:
            ingest.rejected_reports(classified).write.mode("append").parquet(
                f"{quarantine_root.rstrip('/')}/batch={batch_id}")
            store.merge(ingest.accepted_reports(classified), batch_id)
        finally:
            classified.unpersist()

    writer = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Quarantined deliveries written by the stream, once per ``report_id``.

    A micro-batch that is retried after a failure appends its rejected rows
    again; they are exact copies, so one per ``report_id`` is kept.
    """
    return spark.read.parquet(quarantine_root).select(*ingest.QUARANTINE_COLUMNS).dropDuplicates(["report_id"])


def run_observation_stream(spark: SparkSession, landing: str, dimensions_root: str, work: str,
                           pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Consume everything available under ``landing`` and return the stored table."""
    stream = delivery_stream(spark, landing, pattern, files_per_batch)
    query = start_observation_stream(
        spark, stream, dimensions_root, f"{work}/observations", f"{work}/quarantine",
        f"{work}/checkpoint")
    query.awaitTermination()
    return ObservationStore(spark, f"{work}/observations").read()
