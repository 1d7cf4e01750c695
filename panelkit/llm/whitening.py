"""Whitening of embedding vectors: uncorrelated components of equal variance.

The covariance matrix is never formed.  Each pass over the stored vectors multiplies it
with a small block, and Spark sums the tasks' parts, so only a block reaches the driver.
A Chebyshev polynomial of such passes damps the unwanted end of the spectrum; then an
orthogonal basis and a small eigenproblem (Rayleigh-Ritz) renew the block, until every
wanted component is certified by its residual.

A block is 1.5 times as wide as the components asked for.  A search usually takes 30 to
50 passes, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import materialize

#: Entries are kept as whole numbers of 1/SCALE above -OFFSET, so that their sums are exact.
SCALE, OFFSET = 64, 1_000_000
#: Residual of a certified component, as a share of the largest eigenvalue.
CERTIFIED = 1e-13
#: Rounds after which a search that certifies nothing is given up.
ROUNDS = 200
#: Most passes in one polynomial, and how much it may amplify the largest component.
DEGREE, AMPLIFIED = 12, 1e8
#: Passes that look for the lower end of the spectrum.
PROBES = 8
#: Numbers of a vector slice that a task converts at once.
SLICE = 1 << 20


def _fixed_point(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of the vectors that can take part."""
    unusable = F.exists("embedding", lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    usable = vectors.where(~unusable & (F.size("embedding") > 0))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return usable.select("vec_id", x.alias("x"))


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of all batches, some at a time, with their numbers as a matrix."""
    step = max(1, SLICE // width)
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, part.column("x").flatten().to_numpy().reshape(-1, width)


class _Fitted:
    """The vectors with their exact sums, and products of their covariance matrix."""

    def __init__(self, stored: DataFrame):
        # all rows but the usual width were left out before
        self.rows = stored
        sums = (stored.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum"))
                .orderBy("pos").collect())
        self.width, self.count = len(sums), sums[0]["n"] if sums else 0
        self.sums = np.array([row["sum"] for row in sums], dtype=np.int64)

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        count, sums = self.count, self.sums
        return lambda x: (x * count - sums) / count  # exact up to the division

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``, from one pass over all vectors."""
        width, names = self.width, [f"c{i}" for i in range(block.shape[1])]
        centred = self.centred()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for _, x in _slices(batches, width):
                rows = centred(x)
                total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *map(pa.array, total.T.copy())],
                                             names=["dimension", *names])

        parts = self.rows.select("x").mapInArrow(run, ", ".join(["dimension bigint", *[f"{c} double" for c in names]]))
        found = parts.groupBy("dimension").agg(*[F.sum(c) for c in names]).collect()
        return np.array([row[1:] for row in sorted(found)]) / self.count


def _lower_end(fitted: _Fitted, start: np.ndarray) -> float:
    """A number near and usually below the smallest eigenvalue, by a few Lanczos steps."""
    basis = start / np.linalg.norm(start)
    small = np.zeros((PROBES, PROBES))
    for step in range(PROBES):
        image = fitted.times(basis[:, -1:])
        small[step, :step + 1] = small[:step + 1, step] = (basis.T @ image)[:, 0]
        image = image - basis @ (basis.T @ image)
        rest = np.linalg.norm(image)
        if rest <= 1e-9 * abs(small[0, 0]):
            break
        basis = np.hstack([basis, image / rest])
    return max(0.0, np.linalg.eigvalsh(small[:step + 1, :step + 1])[0] - rest)


def principal_components(fitted: _Fitted, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of the covariance matrix, falling, and their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    wanted = min(components, fitted.width)
    size = min(wanted + wanted // 2 + 1, fitted.width)
    low = _lower_end(fitted, random.standard_normal((fitted.width, 1))) if size < fitted.width else 0.0
    block = np.linalg.qr(random.standard_normal((fitted.width, size)))[0]
    for _ in range(ROUNDS):
        image = fitted.times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if residual <= max(CERTIFIED, 1e-15 * fitted.width) * values[0]:
            return values[:wanted], block[:, :wanted]
        # the polynomial stays small from ``low`` to the block's last value and grows beyond
        centre = (values[-1] + low) / 2
        half = max((values[-1] - low) / 2, 1e-9 * values[0])
        growth = np.arccosh(max((values[0] - centre) / half, 1 + 1e-9))
        before, block = block, (image - centre * block) / half
        for _ in range(int(np.clip(np.log(AMPLIFIED) / growth, 2, DEGREE)) - 1):
            before, block = block, 2 * (fitted.times(block) - centre * block) / half - before
        block = np.linalg.qr(block)[0]
    raise RuntimeError(f"no certified components after {ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The whitened form of every vector: up to ``components`` numbers, the strongest component first.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are
    ignored.  Entries are first rounded down to whole 64ths.  Vectors that are null or
    empty, or that hold nulls or numbers that aren't finite, are left out, and so are those
    whose length isn't the most frequent one (of equally frequent ones the largest).
    Repeated rows count each.  Components without variance are left out, so that equal
    vectors give empty arrays.  An empty table gives an empty one.

    Returns ``vec_id``; ``n``, the number of vectors; ``deviation``, the squared distance to
    their mean in 64ths times ``n`` squared (null beyond 64 bits); ``whitened``; ``explained``,
    each component's share of the whole variance; and ``identity_error``, by how much an
    entry of the result's covariance matrix differs at most from the identity matrix.
    """
    schema = ("vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, "
              "identity_error double")
    spark = vectors.sparkSession
    stored = materialize(_fixed_point(vectors), "whitening")
    widths = stored.groupBy(F.size("x").alias("width")).count()
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    fitted = _Fitted(stored.where(F.size("x") == usual["width"]))

    values, block = principal_components(fitted, components)
    kept = values > 1e-12 * max(values[0], 1e-300)
    project = block[:, kept] / np.sqrt(values[kept])
    count, sums, width, centred = fitted.count, fitted.sums, fitted.width, fitted.centred()
    covariance = project.T @ fitted.times(project) if kept.any() else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _slices(batches, width):
            away = x * count - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            whole = pa.array((away * away).sum(axis=1), mask=~fits)
            rows = centred(x)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * project.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), whole, pa.ListArray.from_arrays(ends, pa.array((rows @ project).ravel())),
                 pa.array((rows * rows).sum(axis=1))], names=["vec_id", "deviation", "whitened", "distance"])

    found = materialize(fitted.rows.mapInArrow(
        run, "vec_id bigint, deviation bigint, whitened array<double>, distance double"), "whitening")
    variance = found.agg(F.avg("distance")).first()[0]
    explained = F.array(*[F.lit(float(value / variance)) for value in values[kept]]).cast("array<double>")
    return found.select("vec_id", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(error).alias("identity_error"))
