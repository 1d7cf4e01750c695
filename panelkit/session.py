"""Session helpers: a local session for tools and tests, and shared work folders.

Jobs that write intermediate tables or checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the running session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the panel jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("panelkit")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder the SparkContext already has, else ``spark.checkpoint.dir``.
    A local session with neither gets a fresh private folder; a cluster session
    with neither is a configuration error, because executors cannot share a
    machine-local folder.  A session without a SparkContext (Spark Connect)
    must name the folder in ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example an object-store prefix)")
        configured = tempfile.mkdtemp(prefix="panelkit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def many_columns(spark: SparkSession) -> Iterator[None]:
    """Run jobs over rows of very many columns without overlong generated methods.

    Spark handles all columns of a stage in one generated method.  Java never compiles
    methods of more than 8,000 bytes, but interprets them for each row; within this
    context Spark splits the work of such stages instead.  Results are the same, and
    the session's own setting is restored afterwards.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def run_id() -> str:
    """A sortable id for one run: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/panelkit/{purpose}/{run_id()}"


def materialize(df: DataFrame, purpose: str = "stages") -> DataFrame:
    """Cut the lineage of a DataFrame that several branches of a plan reuse.

    The rows are written once as Parquet to a fresh folder under the shared
    checkpoint folder and read back, so reuse costs a columnar read (with
    column pruning and filter pushdown) instead of a recomputation, and a lost
    executor does not send the job back to the raw deliveries.  Unlike an RDD
    checkpoint this runs the plan once.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
