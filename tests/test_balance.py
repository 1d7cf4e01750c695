"""Balanced values against proportional fitting.  All values are made up."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.balance import balance_totals, balancing_factors, conflicting_totals


def test_factors_equal_repeated_proportional_fitting():
    random = np.random.default_rng(4)
    for _ in range(50):
        counts = np.unique(np.hstack([np.ones((12, 1)), random.integers(0, 2, (12, 3))]), axis=0)
        sums = random.lognormal(0, 3, len(counts))
        totals = counts.T @ (sums * np.exp(counts @ random.normal(0, 0.3, 4)))
        counts, totals = counts[:, totals > 0], totals[totals > 0]
        fitted = sums.copy()
        for _ in range(20_000):
            before = fitted.copy()
            for j, total in enumerate(totals):
                inside = counts[:, j] > 0
                fitted[inside] *= total / fitted[inside].sum()
            if np.abs(fitted / before - 1).max() < 1e-13:
                break
        np.testing.assert_allclose(balancing_factors(sums, counts, totals) * sums, fitted, rtol=1e-5)


@pytest.mark.parametrize("counts, totals", [
    ([[1, 1], [1, 1]], [10.0, 11.0]),       # the same members, two totals
    ([[1, 1], [1, 0]], [10.0, 11.0]),       # a part larger than the whole
    ([[1, 1, 0], [1, 0, 1]], [10.0, 6.0, 5.0]),
])
def test_conflicting_totals_have_no_factors(counts, totals):
    assert balancing_factors(np.ones(2), np.array(counts, dtype=float), np.array(totals)) is None


def test_rows_by_hand(spark):
    panel = spark.createDataFrame([
        ("A", 2000, 1.0, None), ("B", 2000, 3.0, 5.0), ("C", 2000, 4.0, 0.0), ("D", 2000, -1.0, 2.0),
        ("North", 2000, 8.0, 9.0), ("World", 2000, 10.0, 7.0), ("A", 2001, 6.0, None)],
        "country string, year int, co2 double, methane double")
    members = spark.createDataFrame([("North", "continent", "A"), ("North", "income", "A"), ("North", "continent", "B"),
                                     ("Other", "continent", "C")], "group_name string, group_kind string, member_name string")
    found = balance_totals(panel, panel.where("length(country) = 1"), members, ["co2", "methane"])
    rows = {(r.country, r.year, r.column): (r.reported, r.balanced) for r in found.collect()}
    assert rows.keys() == {("A", 2000, "co2"), ("B", 2000, "co2"), ("C", 2000, "co2"), ("B", 2000, "methane"),
                           ("D", 2000, "methane"), ("A", 2001, "co2")}
    for key, want in {("A", 2000, "co2"): (1.0, 2.0), ("B", 2000, "co2"): (3.0, 6.0), ("C", 2000, "co2"): (4.0, 2.0),
                      ("A", 2001, "co2"): (6.0, 6.0)}.items():
        assert rows[key] == pytest.approx(want)
    assert rows["B", 2000, "methane"] == (5.0, None) and rows["D", 2000, "methane"] == (2.0, None)
    assert [tuple(r) for r in conflicting_totals(found).collect()] == [(2000, "methane", 2)]
