"""Nearest neighbours against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm import neighbours
from panelkit.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score double"


def brute_force(rows, asked, k):
    found = []
    for i in asked:
        a = np.array(rows[i], dtype=np.float64)
        near = []
        for j, b in rows.items():
            b = np.array(b, dtype=np.float64)
            if j != i and len(a) == len(b):
                near.append((-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), j))
        found += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted(near)[:k])]
    return found


@pytest.mark.parametrize("block, part", [(8192, 512), (50, 7)])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, block, part):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "PART", part)
    rng = np.random.default_rng(5)
    rows = {i: rng.normal(size=24).astype(np.float32).tolist() for i in range(300)}
    for i in range(100, 160):
        rows[i] = rows[100]  # many equal vectors, whose ties go to the smaller number
    rows |= {1000: [1.0, 2.0], 1010: [2.0, 4.0], 1020: [1e30, -1e30]}
    odd = [(2000, None), (2010, []), (2020, [0.0] * 24), (2030, [float("nan")] * 24), (2040, [None] * 24),
           (2050, [float("inf")] * 24), (None, [1.0] * 24), (0, rows[0])]
    table = spark.createDataFrame([(i, v, 0.0) for i, v in [*rows.items(), *odd]], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    want = brute_force(rows, sorted(i for i in rows if i % 10 == 0), 5)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r.score for r in got], [r[3] for r in want], rtol=0, atol=1e-14)


def test_no_vectors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(table, table).collect() == []
