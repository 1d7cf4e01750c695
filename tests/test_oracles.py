"""Each query against its DuckDB statement over the same tables.

Runs on the regular tables and on the odd copy, which holds nulls, repeated
rows, repeated keys and a group name listed under two kinds.
"""

from __future__ import annotations

import os

import pytest

from panelkit.plans import oracle, queries
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

NAMES = sorted(oracle.STATEMENTS)

# Rendered numbers may differ in the last decimal where a group total is a
# sum of doubles taken in another order.
TEXT_TOLERANCE = {"export_panel_csv": 0.0011}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, name, folder):
    root = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, root)
    cols, expected = duckdb_rows(root, oracle.STATEMENTS[name])
    assert_same_rows(df.columns, df.collect(), cols, expected, rel=1e-9,
                     text_tol=TEXT_TOLERANCE.get(name))
