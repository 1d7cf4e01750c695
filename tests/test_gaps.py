"""Estimated gaps: the weights against refitting, and hidden values in their ranges.  All series are made up."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.gaps import estimate, estimated_gaps, left_out


def test_leaving_out_a_value_equals_estimating_it_from_the_others():
    random = np.random.default_rng(1)
    x = np.array([0, 1, 2, 5, 9, 30, 31, 40.0])
    y = random.normal(0, 1, len(x))
    errors, scaled = left_out(x, y, 50.0)
    for i in range(1, len(x) - 1):
        value, reach = estimate(np.delete(x, i), np.delete(y, i), x[i:i + 1], 50.0)
        assert errors[i - 1] == pytest.approx(y[i] - value[0])
        assert scaled[i - 1] == pytest.approx((y[i] - value[0]) / reach[0])


def test_only_years_without_a_value_are_gaps(spark):
    rows = [("Tavon", "co2", year, 2.0 ** (year - 2000)) for year in (2000, 2001, 2005, 2008)]
    rows += [("Tavon", "co2", 2002, 0.0), ("Tavon", "co2", 2003, None), ("Tavon", "co2", 2004, -1.0),
             ("Tavon", "co2", 2006, float("nan")), ("Tavon", "co2", 2011, None), ("Pell", "co2", 2000, 1.0)]
    found = estimated_gaps(spark.createDataFrame(rows, "country string, column string, year int, value double")).collect()
    assert {(r.country, r.year) for r in found} == {("Tavon", 2003), ("Tavon", 2006), ("Tavon", 2007)}
    for r in found:  # a straight line in logarithms stays one
        assert r.estimate == pytest.approx(2.0 ** (r.year - 2000), rel=1e-6) and r.low <= r.estimate <= r.high


def test_hidden_values_lie_in_their_ranges(spark):
    random = np.random.default_rng(3)
    rows, hidden, between = [], {}, []
    for i in range(60):
        logs = random.normal(0, 0.02, 80).cumsum().cumsum() + random.normal(0, 0.2, 80)
        for year, y in enumerate(logs):
            if 0 < year < 79 and year % 7 == 0:
                hidden[f"land {i}", 1900 + year] = y
                between.append(y - (logs[year - 1] + logs[year + 1]) / 2)
            else:
                rows.append((f"land {i}", "co2", 1900 + year, float(np.exp(y))))
    found = estimated_gaps(spark.createDataFrame(rows, "country string, column string, year int, value double")).collect()
    assert {(r.country, r.year) for r in found} == set(hidden)
    inside = [np.log(r.low) <= hidden[r.country, r.year] <= np.log(r.high) for r in found]
    errors = [np.log(r.estimate) - hidden[r.country, r.year] for r in found]
    assert 0.85 <= np.mean(inside) <= 0.95
    assert np.square(errors).mean() < 0.95 * np.square(between).mean()


def test_several_stiffnesses_at_once_give_the_errors_of_each():
    x, y = np.array([0.0, 1, 2, 4, 7, 8, 12]), np.array([1.0, 1.2, 1.1, 1.9, 2.2, 2.0, 3.1])
    together = left_out(x, y, [1.0, 50.0, 1e8])
    for k, stiffness in enumerate([1.0, 50.0, 1e8]):
        for many, one in zip(together, left_out(x, y, stiffness)):
            assert np.allclose(many[:, k], one)
