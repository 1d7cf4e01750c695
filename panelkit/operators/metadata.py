"""Indicator metadata and the codebook built from it.

``indicators`` holds one row per ``(table_name, column_name)`` of every
documented table, so one job documents and lints a whole warehouse.  All text
work happens in column expressions and higher-order array functions inside a
row; only the position of a column within its table needs a window, whose
partition is one table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import config
from panelkit.functions.text import (
    default_unit, describe_indicator, distinct_sources, source_label, strip_detail_links,
)
from panelkit.sources.tables import ORIGIN

INDICATOR_KEY = ["table_name", "column_name"]


def unique_indicators(indicators: DataFrame) -> DataFrame:
    """One row per ``(table_name, column_name)``; repeated rows are exact copies."""
    return indicators.dropDuplicates(INDICATOR_KEY)


def key_origin(publisher: str, year: F.Column) -> F.Column:
    """The synthetic origin given to the key columns."""
    nul = F.lit(None).cast("string")
    return F.array(F.struct(
        F.lit(publisher).alias("producer"), F.lit(config.KEY_ORIGIN_TITLE).alias("title"),
        nul.alias("title_snapshot"), year.cast("string").alias("date_published"),
        nul.alias("attribution"), nul.alias("url_main"),
    ).cast(ORIGIN))


def apply_overrides(indicators: DataFrame, year: F.Column,
                    publisher: str = config.DEFAULT_PUBLISHER) -> DataFrame:
    """Fixed titles, descriptions, empty unit and a synthetic origin for the key columns.

    The legacy ``description`` is cleared on the key columns and on
    ``population``; ``title_public`` is never changed.
    """
    col = F.col("column_name")
    is_key = col.isin(list(config.KEY_COLUMN_TEXT))
    title, short = F.col("title"), F.col("description_short")
    for name, (t, s) in config.KEY_COLUMN_TEXT.items():
        title = F.when(col == name, F.lit(t)).otherwise(title)
        short = F.when(col == name, F.lit(s)).otherwise(short)
    clears = is_key | (col == "population")
    return indicators.select(
        "table_name", "column_name", title.alias("title"), "title_public",
        short.alias("description_short"),
        F.when(clears, F.lit(None).cast("string")).otherwise(F.col("description")).alias("description"),
        F.when(is_key, F.lit("")).otherwise(F.col("unit")).alias("unit"),
        F.when(is_key, key_origin(publisher, year)).otherwise(F.col("origins")).alias("origins"),
    )


def stripped_short_descriptions(indicators: DataFrame) -> DataFrame:
    return indicators.select(*INDICATOR_KEY, strip_detail_links(F.col("description_short")).alias("stripped"))


def descriptions(indicators: DataFrame) -> DataFrame:
    return indicators.select(*INDICATOR_KEY, describe_indicator(
        F.col("title_public"), F.col("title"), F.col("description_short")).alias("description"))


def source_labels(indicators: DataFrame) -> DataFrame:
    """One row per origin element with its 1-based ``position`` and ``label``."""
    return indicators.select(*INDICATOR_KEY, F.posexplode("origins").alias("pos", "origin")).select(
        *INDICATOR_KEY, (F.col("pos") + 1).cast("int").alias("position"),
        source_label(F.col("origin")).alias("label"))


def sources(indicators: DataFrame) -> DataFrame:
    return indicators.select(*INDICATOR_KEY, distinct_sources(F.col("origins")).alias("source"))


def pinned_rank(column: F.Column, first: list[str]) -> F.Column:
    """1-based place of ``column`` among the pinned names, NULL when not pinned."""
    return F.nullif(F.array_position(F.array(*[F.lit(c) for c in first]), column), F.lit(0))


def complete_tables(indicators: DataFrame, required: list[str]) -> DataFrame:
    """Tables documenting every required key column."""
    return (
        indicators.where(F.col("column_name").isin(required))
        .groupBy("table_name").agg(F.countDistinct("column_name").alias("n"))
        .where(F.col("n") == len(required)).select("table_name")
    )


def rejected_tables(indicators: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Tables left out of the codebook, with the key columns they lack."""
    required = required or config.PINNED_COLUMNS
    have = indicators.groupBy("table_name").agg(
        F.collect_set(F.when(F.col("column_name").isin(required), F.col("column_name"))).alias("have"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), F.col("have")))
    return have.select("table_name", missing.alias("missing_columns")).where(F.size("missing_columns") > 0)


def build_codebook(indicators: DataFrame, first: list[str] | None = None) -> DataFrame:
    """One ``column, description, unit, source`` row per documented column, in data order.

    ``indicators`` must already carry the overrides.  Tables lacking a pinned
    key column give no rows.  ``position`` puts the pinned columns first in
    their order, then the rest in code-point order.
    """
    first = first or config.PINNED_COLUMNS
    kept = indicators.join(complete_tables(indicators, first), "table_name", "left_semi")
    order = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_last(pinned_rank(F.col("column_name"), first)), F.col("column_name"))
    return kept.select(
        "table_name",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("column_name").alias("column"),
        describe_indicator(F.col("title_public"), F.col("title"), F.col("description_short")).alias("description"),
        default_unit(F.col("unit")).alias("unit"),
        distinct_sources(F.col("origins")).alias("source"),
    )


def metadata_warnings(original: DataFrame, overridden: DataFrame) -> DataFrame:
    """Metadata the codebook cannot use cleanly, one row per indicator and warning."""
    incomplete = F.size(F.filter(F.transform("origins", source_label), lambda x: x.isNull()))
    one = F.lit(1)
    after = overridden.select(*INDICATOR_KEY, F.array(
        F.when(F.col("unit").isNull(), F.struct(F.lit("null_unit").alias("warning"), one.alias("occurrences"))),
        F.when(F.col("description").isNotNull(),
               F.struct(F.lit("legacy_description").alias("warning"), one.alias("occurrences"))),
        F.when(F.col("title").isNull() | (F.col("title") == ""),
               F.struct(F.lit("missing_title").alias("warning"), one.alias("occurrences"))),
        F.when(incomplete > 0, F.struct(F.lit("incomplete_origin").alias("warning"),
                                        incomplete.cast("int").alias("occurrences"))),
    ).alias("w"))
    before = original.where((F.col("column_name") == "population") & F.col("description").isNull()).select(
        *INDICATOR_KEY, F.array(F.struct(F.lit("nothing_to_clear").alias("warning"),
                                         one.alias("occurrences"))).alias("w"))
    return after.unionByName(before).select(*INDICATOR_KEY, F.inline(F.array_compact("w")))


def published_metadata(panel: DataFrame, indicators: DataFrame) -> DataFrame:
    """Metadata of every documented column, the panel's own before that of other tables.

    ``panel`` also tells from which delivered columns each one is computed
    (``inputs``).  A column that only other tables document takes the first of
    them, in code-point order.
    """
    own = panel.select(F.lit("").alias("table_name"), *panel.columns)
    others = indicators.withColumn("inputs", F.array().cast("array<string>")).select(own.columns)
    first = Window.partitionBy("column_name").orderBy("table_name")
    return own.union(others).withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")


def panel_codebook(documented: DataFrame, overridden: DataFrame) -> DataFrame:
    """One row per published column; computed columns name the sources of all their inputs.

    ``documented`` comes from ``published_metadata``, and ``overridden`` is the same
    with the overrides of ``apply_overrides``.
    """
    origins = overridden.select(F.col("column_name").alias("_input"), F.col("origins").alias("_origins"))
    used = (documented.select("column_name", F.posexplode("inputs").alias("_place", "_input")).join(origins, "_input")
            .groupBy("column_name").agg(F.flatten(F.transform(
                F.sort_array(F.collect_list(F.struct("_place", "_origins"))), lambda x: x["_origins"])).alias("_used")))
    order = Window.orderBy(F.asc_nulls_last(pinned_rank(F.col("column_name"), config.PINNED_COLUMNS)), "column_name")
    sources = F.concat("origins", F.coalesce("_used", F.array().cast(T.ArrayType(ORIGIN))))
    return (overridden.where(F.col("column_name").isin(config.PUBLISHED_COLUMNS)).join(used, "column_name", "left")
            .select(F.row_number().over(order).cast("int").alias("position"), F.col("column_name").alias("column"),
                    describe_indicator(F.col("title_public"), F.col("title"), F.col("description_short")).alias("description"),
                    default_unit(F.col("unit")).alias("unit"), distinct_sources(sources).alias("source")))
