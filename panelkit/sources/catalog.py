"""Dataset catalog: which stored table a build should load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_KEY = ["name", "namespace", "channel"]


def latest_version(catalog: DataFrame) -> DataFrame:
    """One entry per ``(name, namespace, channel)``.

    A local entry (tier 0) beats any remote one (tier 1); within the tier the
    greatest version string wins, so ``latest`` beats every date; ties go to
    the smallest path.  ``row_number() == 1`` plans a partial per-partition
    limit before the shuffle, so a name with many versions costs one row per
    map task.
    """
    w = Window.partitionBy(*CATALOG_KEY).orderBy(
        F.col("tier").asc(), F.col("version").desc(), F.col("path").asc())
    return catalog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        *CATALOG_KEY, "version", "path", "tier")


def scan_with_metadata(spark, path: str):
    """Read a stored panel and the column metadata kept in its Parquet schema.

    Returns ``(data, metadata)`` where ``metadata`` maps each column to its
    field metadata (description, unit, source).  NaN in double columns reads
    as NULL, since both mean "missing" in a panel; the metadata stays on the
    columns.
    """
    df = spark.read.parquet(path)
    meta = {f.name: dict(f.metadata) for f in df.schema.fields}
    cols = [
        F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name, metadata=meta[f.name])
        if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols), meta


def column_summary(data: DataFrame, metadata: dict[str, dict]) -> DataFrame:
    """One row per column: its place from 1, description, unit, source, and how many rows have a value."""
    known = [metadata.get(c, {}) for c in data.columns]
    columns = data.sparkSession.createDataFrame(
        [(i + 1, c, m.get("description"), m.get("unit"), m.get("source"))
         for i, (c, m) in enumerate(zip(data.columns, known))],
        "position int, column string, description string, unit string, source string")
    counts = data.agg(*[F.count(c).alias(c) for c in data.columns]).unpivot([], data.columns, "column", "non_null")
    return columns.join(counts, "column").select(*columns.columns, "non_null")


def picked_path(catalog: DataFrame, dataset: tuple[str, str, str]) -> str:
    """The path of the entry that ``latest_version`` picks for one name, namespace and channel."""
    wanted = catalog
    for column, value in zip(CATALOG_KEY, dataset, strict=True):
        wanted = wanted.where(F.col(column) == value)
    entry = latest_version(wanted).first()
    if entry is None:
        raise LookupError(f"the catalog has no dataset {'/'.join(dataset)}")
    return entry["path"]


def moved_below(store: str, path: str) -> str:
    """Where a catalog path, absolute or an address, lies in a copy of the catalog's files under ``store``."""
    return f"{store.rstrip('/')}/{path.split('://')[-1].lstrip('/')}"


def documented_table(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """A stored table and its codebook, made from the column metadata stored with it."""
    data, metadata = scan_with_metadata(spark, path)
    rows = [(i + 1, c, *[metadata[c].get(k) for k in ("description", "unit", "source")])
            for i, c in enumerate(data.columns) if metadata[c]]
    return data, spark.createDataFrame(
        rows, "position int, column string, description string, unit string, source string")
