"""Data-quality checks that return the violating rows.

Each check is an ordinary DataFrame operator, so a job can union them into a
report, count them as a release gate, or look at the offending rows.  Column
names are checked as data (a ``columns`` or ``indicators`` DataFrame), which
covers any number of tables and never needs two columns whose names differ
only by case in one schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config
from panelkit.functions.names import deprecated_key

# Any Unicode white space: the \s class with UNICODE_CHARACTER_CLASS, plus the
# information separators U+001C..U+001F that Python's str.isspace also counts.
WHITESPACE_PATTERN = r"(?U)[\s\x{1c}-\x{1f}]"


def has_whitespace(name: F.Column) -> F.Column:
    return name.rlike(WHITESPACE_PATTERN)


def whitespace_names(names: DataFrame, column: str = "column_name") -> DataFrame:
    """Names containing white space of any kind."""
    return names.where(has_whitespace(F.col(column)))


def non_lowercase_names(names: DataFrame, column: str = "column_name") -> DataFrame:
    """Names that differ from their lower-case form, with that form as ``lowered``."""
    return names.where(F.col(column) != F.lower(F.col(column))).withColumn(
        "lowered", F.lower(F.col(column)))


def undocumented_columns(columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Data columns (``table_name, column_name``) that the codebook does not list.

    Only this direction is a violation: codebook rows without data are fine.
    """
    documented = codebook.select("table_name", F.col("column").alias("column_name"))
    return columns.select("table_name", "column_name").distinct().join(
        documented, ["table_name", "column_name"], "left_anti")


def _has_value(value_columns: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in value_columns])


def empty_rows(df: DataFrame, value_columns: list[str]) -> DataFrame:
    """Rows whose value columns are all NULL (a zero is a value)."""
    return df.where(~_has_value(value_columns))


def drop_empty_rows(df: DataFrame, value_columns: list[str]) -> DataFrame:
    return df.where(_has_value(value_columns))


def deprecated_names(names: DataFrame, denylist: DataFrame, column: str = "location") -> DataFrame:
    """Rows whose trimmed, lower-cased name is on the deny list (whole-name match).

    Spark broadcasts the deny list while it is short.
    """
    deny = denylist.select(F.col("name").alias("_deny"))
    return names.join(deny, deprecated_key(F.col(column)) == F.col("_deny"), "left_semi")


def order_mismatches(data_columns: DataFrame, codebook: DataFrame) -> DataFrame:
    """Positions where data order and codebook order disagree (a missing side is NULL).

    ``data_columns`` is ``position, data_column``; ``codebook`` has
    ``position, column`` of one table.
    """
    cb = codebook.select("position", F.col("column").alias("codebook_column"))
    return data_columns.join(cb, "position", "full").where(
        ~F.col("data_column").eqNullSafe(F.col("codebook_column"))
        | F.col("data_column").isNull() | F.col("codebook_column").isNull()
    ).select("position", "data_column", "codebook_column")


def negative_values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Long-form rows ``(*keys, column, value)`` where a listed column is below zero."""
    long = df.unpivot(keys, columns, "column", "value")
    return long.where(F.col("value") < 0)


def duplicate_keys(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keys delivered more than once, with how many distinct value tuples they carry.

    Two NULLs count as equal when tuples are compared.
    """
    return (
        df.groupBy(*keys).agg(
            F.count("*").alias("rows"),
            F.countDistinct(F.struct(*values)).alias("distinct_values"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("distinct_values") > 1)
    )


def iso_code_gaps(accepted: DataFrame) -> DataFrame:
    """Countries delivered both with and without an ISO code."""
    coded = F.col("iso_code").isNotNull()
    return (
        accepted.groupBy(config.ENTITY).agg(
            F.count(F.when(~coded, 1)).alias("null_rows"),
            F.count(F.when(coded, 1)).alias("coded_rows"),
            F.min(F.when(coded, F.col("year"))).alias("first_coded_year"),
            F.countDistinct("iso_code").alias("codes"),
        )
        .where((F.col("null_rows") > 0) & (F.col("coded_rows") > 0))
    )
