"""Whitened vectors against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string"


def expected(vectors: np.ndarray, components: int):
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    rows = away / len(x)
    values, axes = np.linalg.eigh(rows.T @ rows / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return (away * away).sum(axis=1), rows @ axes / np.sqrt(values), values / np.trace(rows.T @ rows / len(x))


@pytest.mark.parametrize("width, decay", [(5, 0.3), (60, 0.0), (60, 0.1)])
def test_components_equal_the_eigenvectors(spark, width, decay):
    random = np.random.default_rng(width)
    vectors = random.standard_normal((400, width)) * np.exp(-decay * np.arange(width))
    rows = [(i, v, "clash") for i, v in enumerate(vectors.tolist())]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * width, ""), (903, [float("nan")] * width, ""),
           (904, [float("inf")] * width, ""), (905, [1.0], "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=8).orderBy("vec_id").collect()
    deviation, whitened, explained = expected(vectors, 8)
    assert [row.vec_id for row in found] == list(range(400)) and {row.n for row in found} == {400}
    assert [row.deviation for row in found] == deviation.tolist()
    result = np.array([row.whitened for row in found])
    signs = np.sign((result * whitened).sum(axis=0))
    np.testing.assert_allclose(result * signs, whitened, atol=1e-8)
    np.testing.assert_allclose(found[0].explained, explained, rtol=1e-9)
    assert 0 <= found[0].identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    line = [(i, [float(i), 2.0 * i, 5.0], "") for i in range(10)] * 2
    found = whiten(spark.createDataFrame(line, SCHEMA)).collect()
    assert len(found) == 20 and {len(row.whitened) for row in found} == {1}
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], SCHEMA)).collect()
    assert len(same) == 5 and all(row.whitened == [] and row.deviation == 0 for row in same)


def test_no_usable_vectors_give_an_empty_table(spark):
    assert whiten(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
