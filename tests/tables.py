"""Build a small folder of raw tables for a test.

All content is made up for the tests.  Tables not given are written empty with
their declared schema, so every job can run over the folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from panelkit.sources.tables import SCHEMAS, table_path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    root = root or tempfile.mkdtemp(prefix="panelkit-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(root, name))
    return root


def report(rid, provider, release, location, year, measure, value, unit="MtCO2",
           received="2023-01-01 00:00:00", iso=None):
    return (rid, provider, release, location, iso, year, measure, value, unit, ts(received), None)


def location(i, name, kind="country", iso=None):
    return (i, name, iso, kind, 1750, ts("2023-01-01 00:00:00"))


def exists(path: str) -> bool:
    return os.path.exists(path)
