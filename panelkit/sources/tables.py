"""Declared schemas of the raw input tables and a reader that applies them.

Every table is read with an explicit ``StructType`` so that a provider file with
a drifting type fails loudly instead of being silently re-inferred.  Doubles
are read as delivered; NaN is turned into NULL by the operators that consume a
value, because a missing value and NaN mean the same thing in a panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORIGIN = _schema(
    ("producer", _S),
    ("title", _S),
    ("title_snapshot", _S),
    ("date_published", _S),
    ("attribution", _S),
    ("url_main", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "emission_reports": _schema(
        ("report_id", _L), ("provider", _S), ("release", _S), ("location", _S),
        ("iso_code", _S), ("year", _I), ("measure", _S), ("value", _D),
        ("unit", _S), ("received_at", _TS), ("remark", _S),
    ),
    "energy_use": _schema(
        ("record_id", _L), ("provider", _S), ("location", _S), ("year", _I),
        ("primary_energy_twh", _D), ("release", _S),
    ),
    "denominators": _schema(
        ("location", _S), ("year", _I), ("population", _L), ("gdp", _D),
    ),
    "locations": _schema(
        ("location_id", _L), ("name", _S), ("iso_code", _S), ("kind", _S),
        ("first_year", _I), ("updated_at", _TS),
    ),
    "name_aliases": _schema(
        ("raw_name", _S), ("canonical_name", _S), ("provider", _S),
    ),
    "group_members": _schema(
        ("group_name", _S), ("group_kind", _S), ("member_name", _S),
    ),
    "group_exclusions": _schema(
        ("group_name", _S), ("base_group", _S), ("excluded_member", _S),
    ),
    "entity_folds": _schema(("special_entity", _S), ("host_entity", _S)),
    "deprecated_names": _schema(("name", _S)),
    "indicators": _schema(
        ("table_name", _S), ("column_name", _S), ("title", _S),
        ("title_public", _S), ("description_short", _S), ("description", _S),
        ("unit", _S), ("origins", T.ArrayType(ORIGIN, True)),
    ),
    "panel_indicators": _schema(
        ("column_name", _S), ("title", _S), ("title_public", _S),
        ("description_short", _S), ("description", _S), ("unit", _S),
        ("inputs", T.ArrayType(_S, True)), ("origins", T.ArrayType(ORIGIN, True)),
    ),
    "dataset_catalog": _schema(
        ("path", _S), ("name", _S), ("namespace", _S), ("channel", _S),
        ("version", _S), ("tier", _I),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy accessor for the raw tables under one root folder.

    ``RawTables(spark, root).emission_reports`` reads the table on first use and
    returns the same DataFrame afterwards, so one job plan reuses one scan node.
    ``replaced`` gives DataFrames to use instead of stored tables, by name.
    """

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(replaced or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
