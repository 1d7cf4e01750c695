"""Merged quantile sketches against all values.  The values are made up."""

from __future__ import annotations

import random

from panelkit.operators.quantiles import PERCENTILES, span_quantiles, yearly_summaries


def test_ranks_are_within_two_points(spark):
    choose = random.Random(6)
    rows = [(choose.randrange(1990, 2010), choose.choice([None, round(choose.lognormvariate(0, 2), 1), 1.0]),
             None if i else 5.0) for i in range(20_000)]
    summaries = yearly_summaries(spark.createDataFrame(rows, "year int, a double, b double"), ["a", "b"])
    spans = [(1990, 1999), (1990, 2009), (2005, 2005), (1900, 1950)]
    found = {(r.indicator, r.first_year, r.last_year): r for r in span_quantiles(summaries, spans).collect()}
    for first, last in spans[:3]:
        values = [a for year, a, _ in rows if a is not None and first <= year <= last]
        row = found["a", first, last]
        assert row.reported == len(values)
        results = [row[f"p{p}"] for p in PERCENTILES]
        assert results == sorted(results) and set(results) <= set(values)
        for p, result in zip(PERCENTILES, results):
            assert 100 * sum(v < result for v in values) <= (p + 2) * len(values)
            assert 100 * sum(v <= result for v in values) >= (p - 2) * len(values)
    assert not any(key[1] == 1900 for key in found)
    one = next(r for key, r in found.items() if key[0] == "b")
    assert one.reported == 1 and one.p10 == one.p90 == 5.0
