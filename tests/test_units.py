"""Misstated units in rows worked out by hand."""

from __future__ import annotations

import pytest

from panelkit.operators.units import misstated_units


def test_units_by_hand(spark):
    def row(i, year, value, unit="MtCO2", country="Tavon"):
        return "lab", country, year, "coal", value, unit, "2023-01-15", i

    rows = [row(1, 2000, 10.0), row(2, 2001, 12.0), row(3, 2002, 11.0 * 3.664), row(4, 2003, 11.0 / 3.664e6),
            row(5, 2004, 11.0), row(6, 2005, 20.0), row(7, 2015, 1e6), row(8, 2006, 0.0), row(9, 2007, None),
            row(10, 2008, 11.0, "MtCO2e"), *[row(20 + i, 2000 + i, 3.664 ** i, country="Pell") for i in range(3)]]
    found = {r.report_id: r for r in misstated_units(spark.createDataFrame(
        rows, "provider string, country string, year int, measure string, value double, unit string, "
              "release string, report_id bigint")).collect()}
    # the value of 2015 has only one other within ten years, and Pell has two others for each year
    assert set(found) == {3, 4}
    assert found[3].expected == 11.0 and found[3].factor == 3.664 and found[3].corrected == pytest.approx(11.0)
    # five others: 10, 11, 12, 20 and the too large value
    assert found[4].expected == 12.0 and found[4].factor == 1 / 3.664e6 and found[4].corrected == pytest.approx(11.0)
