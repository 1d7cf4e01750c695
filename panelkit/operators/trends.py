"""Years in which a series moves to another level or another rate of growth."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import config

#: Splits whose costs differ by less count as equally good.
EQUAL = 1e-9


def _deviations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For all ``i < j``, the squared deviations of the points ``i`` to ``j - 1`` from their best line."""
    x, y = x - x.mean(), y - y.mean()

    def between(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(values)))
        return sums[None, :] - sums[:, None]

    n = np.maximum(between(np.ones(len(x))), 1)
    xx, xy, yy = (between(a * b) - between(a) * between(b) / n for a, b in ((x, x), (x, y), (y, y)))
    return np.maximum(yy - np.divide(xy * xy, xx, out=np.zeros_like(xx), where=xx > 0), 0)


def best_split(x: np.ndarray, y: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where the periods of the cheapest split start, and the end of the last one.

    The cost is the sum of squared deviations from each period's line, plus ``penalty`` for each
    period.  Of equally good splits it is the one whose first differing break is earlier.
    """
    size = len(x)
    cost = _deviations(x, y) + penalty
    cost[np.subtract.outer(np.arange(size + 1), np.arange(size + 1)) > -shortest] = np.inf
    rest = np.full(size + 1, np.inf)  # the cheapest way to split what follows a place
    rest[size] = 0.0
    for start in range(size - shortest, -1, -1):
        rest[start] = (cost[start] + rest).min()
    bounds = [0]
    while bounds[-1] < size:
        whole = cost[bounds[-1]] + rest
        bounds.append(int(np.flatnonzero(whole <= whole.min() + EQUAL)[0]))
    return bounds


def trend_periods(panel: DataFrame, column: str = "co2", penalty: float = 0.2, shortest: int = 5) -> DataFrame:
    """Each country's series, split into periods of steady growth.

    Only values above zero take part, and a country needs ``shortest`` of them.  Within a period
    the logarithm follows a straight line; ``penalty`` is the gain in squared deviations for which
    a further period is worth it.  Returns a row per period: ``growth_prct`` is the yearly growth
    of its line, and ``jump_prct`` how far the line starts above the preceding one, extended to
    that year (null in the first period).  Multiplying a series by a constant changes nothing.

    A country has one value a year, so a group is bounded by the span of years.
    """
    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("year")
        years = table.column("year").to_numpy().astype(float)
        logs = np.log(table.column("value").to_numpy())
        rows, before = [], None
        if len(years) >= shortest:
            bounds = best_split(years, logs, penalty, shortest)
            for start, end in zip(bounds[:-1], bounds[1:]):
                x, y = years[start:end], logs[start:end]
                slope = ((x - x.mean()) @ (y - y.mean())) / ((x - x.mean()) @ (x - x.mean()))
                level = y.mean() + slope * (x[0] - x.mean())
                jump = None if before is None else 100 * np.expm1(level - (before[0] + before[1] * (x[0] - before[2])))
                rows.append((table.column("country")[0].as_py(), int(x[0]), int(x[-1]), 100 * np.expm1(slope), jump))
                before = level, slope, x[0]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(
            (("country", pa.string()), ("first_year", pa.int32()), ("last_year", pa.int32()),
             ("growth_prct", pa.float64()), ("jump_prct", pa.float64())), columns)})

    values = panel.where(F.col(column) > 0).select(
        F.col(config.ENTITY).alias("country"), F.col(config.TIME).alias("year"), F.col(column).alias("value"))
    return values.groupBy("country").applyInArrow(
        split, "country string, first_year int, last_year int, growth_prct double, jump_prct double")
