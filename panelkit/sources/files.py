"""File sinks and their read-back: panel CSV, entity JSON lines, codebook CSV, Parquet.

Every writer produces a file *set* written in parallel by the executors, never
a single file funnelled through one task.  Output goes to a folder the caller
names; the library writes a fresh folder per run and never deletes anything,
so a reader of an earlier folder is never disturbed (see ``release``).

CSV dialect: header row, RFC 4180 quoting (a quote inside a field is doubled),
no trimming of leading or trailing spaces, NULL and empty string both written
as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.functions.formatting import format_fixed
from panelkit.operators.shape import nest_by_entity, ordered_columns
from panelkit.session import materialize

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def as_text(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Every column as text: doubles with fixed decimals, integers plain, NULL kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(format_fixed(F.col(f.name).cast("double"), decimals).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_panel_csv(panel: DataFrame, path: str, decimals: int = 3) -> list[str]:
    """Write the panel as CSV: pinned columns first, the rest by name, rows by country and year.

    The global sort range-partitions the rows, so part files follow one
    another in row order.  Returns the written column order.
    """
    columns = ordered_columns(panel.columns)
    ordered = panel.select(*columns).orderBy(
        F.asc_nulls_last(config.ENTITY), F.asc_nulls_last(config.TIME))
    as_text(ordered, decimals).write.options(**CSV_WRITE_OPTIONS).csv(path)
    return columns


def with_file_position(df: DataFrame) -> DataFrame:
    """Tag rows of a file scan with their file, split offset and scan order.

    Must be applied directly to the reader's DataFrame, where the hidden
    ``_metadata`` column is available.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def numbered_lines(tagged: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Number rows tagged by ``with_file_position`` by their place in the file set.

    Order is file path, then the offset of the file split, then the row's place
    inside its split.  Rows are counted per split and shifted by the counts of
    the splits before them (a table with one row per split, broadcast back),
    so no task ever holds more than one split.  With ``partition_by`` the
    numbering restarts for each value of those columns.
    """
    partition_by = partition_by or []
    tagged = materialize(tagged)
    splits = tagged.groupBy(*partition_by, "_file", "_start").agg(
        F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_file", "_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select(*partition_by, "_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), [*partition_by, "_file", "_start"]).withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_file", "_start", "_mid", "_first", "_offset")


def _csv_reader(spark: SparkSession, schema: T.StructType, multiline: bool):
    return spark.read.options(**CSV_READ_OPTIONS).option(
        "multiLine", str(multiline).lower()).schema(schema)


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: list[str],
                  multiline: bool = False) -> DataFrame:
    """Read a CSV file set with every column as text; empty fields read as NULL."""
    return _csv_reader(spark, _text_schema(columns), multiline).csv(path)


def read_panel_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The panel CSV read back as text with ``row_number``, the 1-based data line.

    Empty fields read back as ''.
    """
    raw = with_file_position(read_csv_text(spark, path, columns))
    numbered = numbered_lines(raw, "row_number")
    return numbered.select("row_number", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_entity_json(panel: DataFrame, path: str) -> None:
    """One JSON document per entity: ISO code of its earliest year and yearly records.

    Whether the entity is an aggregate is stated once, beside the ISO code, if the
    panel tells.  NULL fields are left out; values are written unrounded.  Every record
    repeats all its column names, so the files are compressed.
    """
    attributes = ["iso_code", *[c for c in panel.columns if c == "is_aggregate"]]
    docs = nest_by_entity(panel, attributes)
    docs.select(config.ENTITY, *attributes, "data").write.options(ignoreNullFields="true", compression="gzip").json(path)


ENTITY_DOCUMENT = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.DoubleType()))),
])


def read_entity_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENTITY_DOCUMENT).json(path)


CODEBOOK_COLUMNS = ["column", "description", "unit", "source"]


def write_codebook(codebook: DataFrame, path: str) -> None:
    """One CSV per ``table_name`` (a ``table_name=...`` folder), rows in position order.

    A table's codebook has one row per column, so each table is written by one
    task into one file.
    """
    (
        codebook.repartition("table_name")
        .sortWithinPartitions("table_name", "position")
        .select("table_name", *CODEBOOK_COLUMNS)
        .write.options(**CSV_WRITE_OPTIONS)
        .partitionBy("table_name")
        .csv(path)
    )


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Codebook files read back with ``table_name`` and the 1-based data ``line``.

    Fields may span lines, so the files are read whole; empty fields read as ''.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in CODEBOOK_COLUMNS]
                          + [T.StructField("table_name", T.StringType(), True)])
    raw = with_file_position(_csv_reader(spark, schema, True).csv(path))
    numbered = numbered_lines(raw, "line", ["table_name"])
    return numbered.select("table_name", "line",
                           *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CODEBOOK_COLUMNS])


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of a CSV file set (schema only, no data scan)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path).columns
