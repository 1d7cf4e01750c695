"""Estimates for the missing years of a series, with the range that they probably lie in.

The logarithm of a series is taken as a smooth curve, whose slope does a random walk from year to
year, plus independent noise in every value.  The best estimate of the curve given all known
values, earlier and later ones, is a weighted sum of them.  Two settings tell how fast slopes
change against the noise, and how wide a range must be.  Both are learned for each column by
leaving out one known value after the other and estimating it from the rest of its series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Variance of the noise divided by that of a slope's yearly change: from curves that follow every value to straight lines.
STIFFNESS = [10.0 ** k for k in range(9)]
#: With fewer left-out values than this, a column takes the settings learned from all columns.
ENOUGH = 100
#: Settings for data in which no series has three values, so that nothing can be learned.
UNTRIED = (1e4, 1e-2)


def _covariance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of two curves' heights when slopes do a random walk that starts in year zero."""
    low, high = np.minimum.outer(x, y), np.maximum.outer(x, y)
    return low * low * (3 * high - low) / 6


def _system(x: np.ndarray, stiffness: float) -> np.ndarray:
    """The inverse of the equations for the weights of values in the years ``x``, level and slope left free."""
    size = len(x)
    whole = np.zeros((size + 2, size + 2))
    whole[:size, :size] = _covariance(x, x) + stiffness * np.eye(size)
    whole[:size, size:] = np.column_stack([np.ones(size), x])
    whole[size:, :size] = whole[:size, size:].T
    return np.linalg.inv(whole)


def left_out(x: np.ndarray, y: np.ndarray, stiffness: float | list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Errors of estimating each inner value from all others, plain and divided by their expected size.

    With several stiffnesses, both have a column for each.  One decomposition serves them all: along its
    directions, which leave out level and slope, a stiffness only adds to the variance.
    """
    free = np.linalg.qr(np.column_stack([np.ones(len(x)), x]), mode="complete")[0][:, 2:]
    variance, turned = np.linalg.eigh(free.T @ _covariance(x, x) @ free)
    directions = free @ turned
    shrink = 1 / np.add.outer(np.maximum(variance, 0), stiffness)
    weight = (directions ** 2 @ shrink)[1:-1]
    pull = (directions @ (shrink.T * (directions.T @ y)).T)[1:-1]
    return pull / weight, pull / np.sqrt(weight)


def estimate(x: np.ndarray, y: np.ndarray, at: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimates for the years ``at`` and their expected errors, on the scale of ``left_out``."""
    inverse = _system(x, stiffness)
    to = np.vstack([_covariance(x, at), np.ones(len(at)), at])
    weights = inverse @ to
    variance = at ** 3 / 3 + stiffness - (to * weights).sum(axis=0)
    return weights[:len(x)].T @ y, np.sqrt(np.maximum(variance, stiffness))


def _points(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Years from the first known one on, logarithms of the known values, and which rows are known."""
    years = table.column("year").to_numpy().astype(float)
    values = table.column("value").to_numpy()
    known = values > 0
    return years - years[known].min(), np.log(values[known]), known


def _trials(table: pa.Table) -> pa.Table:
    """The sum of squared errors of each stiffness on the inner values of one series."""
    years, y, known = _points(table.sort_by("year"))
    errors, _ = left_out(years[known], y, STIFFNESS)
    return pa.table({"column": pa.array([table.column("column")[0].as_py()] * len(STIFFNESS), pa.string()),
                     "stiffness": STIFFNESS, "size": np.full(len(STIFFNESS), len(errors)),
                     "squares": (errors ** 2).sum(axis=0)})


def learn_settings(values: DataFrame, confidence: float) -> dict[str | None, tuple[float, float]]:
    """Stiffness and width of a range for each column, and under None those of all columns."""
    series = values.where("value > 0").groupBy("country", "column").agg(F.count("*").alias("known")).where("known > 2")
    known = (values.where("value > 0").join(series, ["country", "column"]).select("country", "column", "year", "value")
             .groupBy("country", "column"))
    tried = (known.applyInArrow(_trials, "column string, stiffness double, size long, squares double")
             .rollup("stiffness", "column").agg(F.sum("size").alias("size"), (F.sum("squares") / F.sum("size")).alias("loss")))
    # one row for each column of the panel
    best = {r["column"]: r["best"] for r in
            tried.where(F.col("stiffness").isNotNull() & (F.col("column").isNull() | (F.col("size") >= ENOUGH)))
            .groupBy("column").agg(F.min_by("stiffness", "loss").alias("best")).collect()}
    if not best:
        return {None: UNTRIED}

    def scaled(table: pa.Table) -> pa.Table:
        """Scaled errors of one series at the best stiffness of its column, and at that of all columns."""
        years, y, known = _points(table.sort_by("year"))
        name = table.column("column")[0].as_py()
        uses = [name, None] if name in best else [None]
        _, errors = left_out(years[known], y, [best[use] for use in uses])
        return pa.table({"column": pa.array([use for use in uses for _ in errors], pa.string()),
                         "scaled": np.abs(errors).T.ravel()})

    widths = (known.applyInArrow(scaled, "column string, scaled double").groupBy("column")
              .agg(F.percentile_approx("scaled", confidence, 10000).alias("width")).collect())
    return {r["column"]: (best[r["column"]], r["width"]) for r in widths}


def estimated_gaps(values: DataFrame, confidence: float = 0.9) -> DataFrame:
    """An estimate for every missing year between the first and last known one of each series.

    ``values`` has ``country, column, year, value``, one row for each cell at most.  Values above
    zero are known.  Zeros and negative values are left as they are: neither gaps nor used.
    ``low`` and ``high`` hold the true value with a probability of about ``confidence``.

    A series has one value a year, so a group is bounded by the span of years.
    """
    values = values.where("value is not null and not isnan(value)").select("country", "column", "year", "value")
    settings = learn_settings(values, confidence)

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by("year")
        name = table.column("column")[0].as_py()
        stiffness, width = settings.get(name, settings[None])
        years, first = table.column("year").to_numpy(), 0
        middle = reach = missing = np.empty(0)
        if (table.column("value").to_numpy() > 0).sum() > 1:
            x, y, known = _points(table)
            first = years[known].min()
            missing = np.setdiff1d(np.arange(first, years[known].max()), years)
            if len(missing):
                middle, reach = estimate(x[known], y, (missing - first).astype(float), stiffness)
        return pa.table({
            "country": pa.array([table.column("country")[0].as_py()] * len(missing), pa.string()),
            "column": pa.array([name] * len(missing), pa.string()), "year": pa.array(missing, pa.int32()),
            "estimate": np.exp(middle), "low": np.exp(middle - width * reach), "high": np.exp(middle + width * reach)})

    return values.groupBy("country", "column").applyInArrow(
        fill, "country string, column string, year int, estimate double, low double, high double")
