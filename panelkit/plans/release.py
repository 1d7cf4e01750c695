"""Publish a release (data and codebook in every format) and validate a published one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import checks
from panelkit.operators.shape import ordered_columns
from panelkit.session import many_columns, materialize, run_id
from panelkit.sources import files
from panelkit.sources.store import current_release, write_release_commit

PANEL_TABLE = "published_panel"


class CodebookMismatch(RuntimeError):
    """The codebook's column order differs from the data's; nothing was written."""


class ReleaseInvalid(RuntimeError):
    """A published release fails one of the release checks."""


def column_positions(spark: SparkSession, columns: list[str]) -> DataFrame:
    """``position, data_column`` for an ordered list of column names."""
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)],
                                 "position int, data_column string")


def with_column_metadata(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """Attach each column's codebook description, unit and source to its schema field.

    The codebook has one row per column of ``df``, so only that many rows
    reach the driver; Parquet keeps the metadata with the data.
    """
    docs = {r["column"]: {"description": r["description"], "unit": r["unit"], "source": r["source"]}
            for r in codebook.select("column", "description", "unit", "source").collect()}
    for name in df.columns:
        if name in docs:
            df = df.withMetadata(name, docs[name])
    return df


def observations_path(release: str) -> str:
    """Where the observations that a release was built from are kept, beside all releases."""
    root, name = release.rsplit("/", 1)
    return f"{root}/_observations/{name}"


def keep_observations(observations: DataFrame, root: str, release: str) -> DataFrame:
    """Store what ``release`` is built from, and read it back, so that it is computed once."""
    path = observations_path(f"{root.rstrip('/')}/{release}")
    observations.write.parquet(path)
    return observations.sparkSession.read.parquet(path)


def require_order(mismatches: DataFrame) -> None:
    """Fail with ``CodebookMismatch`` if codebook and data disagree at any position."""
    bad = mismatches.limit(20).collect()
    if bad:
        raise CodebookMismatch(f"codebook and data column order differ at: {[tuple(r) for r in bad]}")


def publish(panel: DataFrame, codebook: DataFrame, root: str, release: str | None = None) -> DataFrame:
    """Write ``panel`` and its ``codebook`` as one release under ``root``.

    Each format is made from ``panel`` itself, which should be derived from stored
    rows: reading few stored columns again costs less than moving all published ones.
    Fails with ``CodebookMismatch`` before writing anything
    when the codebook order differs from the data order.  ``release`` names the release,
    as for ``keep_observations``, which lets later deliveries be applied to it.
    Returns one row per artifact with the number of records read back from it.
    """
    spark = panel.sparkSession
    columns = ordered_columns(panel.columns)
    require_order(checks.order_mismatches(column_positions(spark, columns), codebook))

    release = release or run_id()
    base = f"{root.rstrip('/')}/{release}"
    with many_columns(spark):
        with_column_metadata(panel.select(*columns), codebook).write.parquet(f"{base}/data_parquet")
        files.write_panel_csv(panel, f"{base}/data_csv")
        files.write_entity_json(panel.select(*columns), f"{base}/data_json")
    codebook_csv = f"{base}/codebook_csv"
    files.write_codebook(codebook, codebook_csv)

    counts = [
        ("data_csv", files.read_csv_text(spark, f"{base}/data_csv", columns, multiline=True).count()),
        ("data_json", files.read_entity_json(spark, f"{base}/data_json").count()),
        ("data_parquet", spark.read.parquet(f"{base}/data_parquet").count()),
        ("codebook_csv", spark.read.options(**files.CSV_READ_OPTIONS).option("multiLine", "true")
         .schema("column string, description string, unit string, source string, table_name string")
         .csv(codebook_csv).count()),
    ]
    report = materialize(spark.createDataFrame(counts, "artifact string, row_count bigint"))
    write_release_commit(spark, root, release, report)
    return report


def validate(spark: SparkSession, release: str, deprecated: DataFrame,
             fail: bool = True) -> DataFrame:
    """Re-read a published release and count the violations of each release check.

    Both files are read with explicit schemas (all fields as text, empty as
    NULL).  With ``fail`` the call raises ``ReleaseInvalid`` when any count is
    above zero.
    """
    data_path, codebook_path = f"{release}/data_csv", f"{release}/codebook_csv"
    header = files.read_csv_header(spark, data_path)
    data = files.read_csv_text(spark, data_path, header, multiline=True)
    codebook = files.read_csv_text(spark, codebook_path, files.CODEBOOK_COLUMNS, multiline=True)
    names = spark.createDataFrame([(h,) for h in header], "column_name string")

    documented = codebook.select(F.col("column").alias("column_name")).distinct()
    values = [c for c in header if c not in ("country", "year", "iso_code", "is_aggregate")]
    counts = [
        names.join(documented, "column_name", "left_anti").agg(F.count("*").alias("v"))
        .select(F.lit("columns_in_codebook").alias("check"), "v"),
        checks.whitespace_names(names).agg(F.count("*").alias("v"))
        .select(F.lit("no_whitespace").alias("check"), "v"),
        checks.non_lowercase_names(names).agg(F.count("*").alias("v"))
        .select(F.lit("lowercase").alias("check"), "v"),
        checks.empty_rows(data, values).agg(F.count("*").alias("v"))
        .select(F.lit("no_empty_rows").alias("check"), "v"),
        data.select(F.lower(F.col("country")).alias("name")).distinct()
        .join(deprecated.select("name"), "name", "left_semi")
        .agg(F.count("*").alias("v")).select(F.lit("no_deprecated_names").alias("check"), "v"),
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    report = materialize(report.select("check", F.col("v").cast("long").alias("violations")))
    if fail:
        failed = report.where(F.col("violations") > 0).collect()
        if failed:
            raise ReleaseInvalid(f"release checks failed: {[tuple(r) for r in failed]}")
    return report


def latest_release(spark: SparkSession, root: str) -> str:
    path = current_release(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed release under {root}")
    return path
