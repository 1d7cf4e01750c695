"""Compare a Spark result with an expected result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "emission_reports", "energy_use", "denominators", "locations", "name_aliases",
    "group_members", "group_exclusions", "entity_folds", "deprecated_names", "indicators", "panel_indicators",
    "dataset_catalog",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _decimals(text: str) -> int | None:
    try:
        float(text)
    except ValueError:
        return None
    return len(text.split(".")[1]) if "." in text else 0


def _close(a, b, rel: float, text_tol: float | None = None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, text_tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, text_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if text_tol is not None and isinstance(a, str) and isinstance(b, str) and a != b:
        da, db = _decimals(a), _decimals(b)
        return (da is not None and da == db
                and abs(float(a) - float(b)) <= text_tol + 1e-14 * abs(float(a)))
    return a == b


def assert_same_rows(actual_cols, actual_rows, expected_cols, expected_rows, rel: float = 1e-9,
                     keys: list[str] | None = None, text_tol: float | None = None):
    """Same column names and the same rows in any order; doubles compared with ``rel``.

    With ``text_tol``, numbers rendered as text may differ by that much (plus
    1e-14 of their size) if they
    show the same number of decimals (sums of doubles in another order can
    move the last printed digit).
    """
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    assert len(actual_rows) == len(expected_rows), (len(actual_rows), len(expected_rows))
    idx = [list(actual_cols).index(k) for k in keys] if keys else None

    def key(row):
        return _sort_key([row[i] for i in idx] if idx else row)

    a = sorted(([_canon(v) for v in r] for r in actual_rows), key=key)
    e = sorted(([_canon(v) for v in r] for r in expected_rows), key=key)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, text_tol) for x, y in zip(ra, re_)), (ra, re_)
