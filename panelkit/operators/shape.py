"""Shape operators: column and row order, entity slices and nested entity documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import config
from panelkit.session import materialize


def ordered_columns(columns: list[str], first: list[str] | None = None) -> list[str]:
    """Pinned columns first (all must exist), then the rest in code-point order."""
    first = first or config.PINNED_COLUMNS
    missing = [c for c in first if c not in columns]
    if missing:
        raise ValueError(f"pinned columns missing from the panel: {missing}")
    return first + sorted(c for c in columns if c not in first)


def entity_slice(df: DataFrame, name: str, drop: list[str] | None = None) -> DataFrame:
    """One entity's rows without the entity and attribute columns."""
    return df.where(F.col(config.ENTITY) == name).drop(*(drop or [config.ENTITY, "iso_code"]))


def sparse_record(columns: list[str]) -> F.Column:
    """A row as a struct, year first; NULL fields are left out when written as JSON."""
    return F.struct(*[F.col(c) for c in columns])


def first_attribute(df: DataFrame, column: str, order: list[str] | None = None) -> DataFrame:
    """Per entity, ``column`` of its earliest row, kept even when NULL there."""
    order = order or [config.TIME]
    return df.groupBy(config.ENTITY).agg(
        F.min_by(F.col(column), F.struct(*[F.col(c) for c in order])).alias(column),
        F.min(order[0]).alias(f"first_{order[0]}"),
    )


def nest_by_entity(df: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per entity: its first ISO code and its yearly records in year order.

    An entity has at most one row per year, so a group is bounded by the span
    of years.
    """
    attributes = attributes or ["iso_code"]
    values = [c for c in df.columns if c not in [config.ENTITY, *attributes]]
    values = [config.TIME] + [c for c in values if c != config.TIME]
    return df.groupBy(config.ENTITY).agg(
        *[F.min_by(F.col(a), F.col(config.TIME)).alias(a) for a in attributes],
        F.array_sort(F.collect_list(sparse_record(values))).alias("data"),
    )


def with_position(df: DataFrame, order: list[F.Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` giving each row's place in ``order`` over the whole table.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned and sorted within partitions, numbered inside
    each partition, and shifted by the row counts of the partitions before
    them: a table with one row per partition, so that join is a bounded
    broadcast.  The numbered rows are materialised first, so both passes see
    the same partitioning.
    """
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = materialize(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_part", "_mid", "_first", "_offset")


def distinct_entities(df: DataFrame) -> DataFrame:
    """Distinct entity names with their 1-based rank in code-point order."""
    names = df.select(config.ENTITY).distinct()
    return with_position(names, [config.ENTITY])


def latest_year(df: DataFrame) -> DataFrame:
    """The greatest year of the table and its row count, as one row."""
    return df.agg(F.max(config.TIME).cast("int").alias("latest_year"), F.count("*").alias("rows"))
