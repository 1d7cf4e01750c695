"""Trend periods against trying every split.  All series are made up."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from panelkit.operators.trends import best_split, trend_periods


def deviations(x, y):
    return float(((y - np.polyval(np.polyfit(x - x.mean(), y, 1), x - x.mean())) ** 2).sum())


def test_the_split_is_the_best_of_all():
    random = np.random.default_rng(2)
    for size in (3, 7, 12, 14):
        for _ in range(8):
            x = np.sort(random.choice(np.arange(1990, 2020), size, replace=False)).astype(float)
            y = random.normal(0, 0.3, size).cumsum() + (x > 2005) * random.normal(0, 2)
            splits = [[0, *breaks, size] for k in range(size // 3) for breaks in combinations(range(1, size), k)]
            costs = {tuple(s): sum(deviations(x[a:b], y[a:b]) + 0.2 for a, b in zip(s, s[1:]))
                     for s in splits if min(np.diff(s)) >= 3}
            found = tuple(best_split(x, y, 0.2, 3))
            assert costs[found] == pytest.approx(min(costs.values()), abs=1e-8)


def test_periods_by_hand(spark):
    rows = [("Tavon", 2000 + i, 10 * 1.1 ** i) for i in range(8)] + [("Tavon", 2010 + i, 500 * 0.9 ** i) for i in range(6)]
    rows += [("Tavon", 2008, 0.0), ("Tavon", 2009, None)] + [("Pell", 2000 + i, 1.0) for i in range(4)]
    found = trend_periods(spark.createDataFrame(rows, "country string, year int, co2 double")).orderBy("first_year").collect()
    assert [tuple(r)[:3] for r in found] == [("Tavon", 2000, 2007), ("Tavon", 2010, 2015)]
    assert [r.growth_prct for r in found] == pytest.approx([10.0, -10.0])
    assert found[0].jump_prct is None and found[1].jump_prct == pytest.approx(100 * (500 / (10 * 1.1 ** 10) - 1))
