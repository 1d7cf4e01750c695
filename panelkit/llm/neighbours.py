"""Nearest neighbours by cosine, as a matrix product of blocks of vectors.

Queries and candidates are dealt into strips of at most ``BLOCK`` vectors, and
every pair of strips is one tile.  In a tile, products of 8-bit codes give each
cosine with a bound on its error.  Only candidates whose upper bound reaches the
k-th best lower bound are computed again from the original vectors.  A heap for
each query merges what the parts of a tile found, and a ranking merges the tiles.
The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a strip; a tile holds two strips in memory.
BLOCK = 8192
#: Candidates whose products with all queries of the tile are in memory at once.
PART = 512


def _vectors(table: pa.Table) -> np.ndarray:
    """The vectors as rows of doubles, scaled by powers of two so that no square overflows."""
    flat = np.concatenate([part.flatten().to_numpy() for part in table.column("vector").chunks])
    rows = flat.reshape(len(table), -1).astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])


def _codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of the rows at length one, their scales, and the lengths of what they leave out."""
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of 8-bit codes.  Sums of 1024 of them are exact in single precision."""
    total = np.zeros((len(left), len(right)))
    for k in range(0, left.shape[1], 1024):
        total += left[:, k:k + 1024].astype(np.float32) @ right[:, k:k + 1024].astype(np.float32).T
    return total


def _first_copies(rows: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` smallest ids of each distinct vector; no later copy can be near."""
    _, same = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    same = same.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(same, same)
    return order[place < count]


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            asked, rows = _vectors(queries), _vectors(candidates)
            names, ids = queries.column("id").to_numpy(), candidates.column("id").to_numpy()
            kept = _first_copies(rows, ids, k + 1)
            for name, near in zip(names, _nearest(asked, names, rows[kept], ids[kept], k)):
                for score, other in near:
                    found["query_id"].append(name)
                    found["vec_id"].append(-other)
                    found["score"].append(score)
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()),
                         "vec_id": pa.array(found["vec_id"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})
    return run


def _nearest(asked, names, rows, ids, k) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` largest pairs of cosine and negated id."""
    codes, scale, error = _codes(asked)
    lengths, sizes = np.linalg.norm(asked, axis=1), np.linalg.norm(rows, axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in names]
    floor = np.full(len(names), -np.inf)
    for start in range(0, len(rows), PART):
        part = slice(start, start + PART)
        other, other_scale, other_error = _codes(rows[part])
        cosine = _products(codes, other) * scale[:, None] * other_scale
        slack = error[:, None] + (1 + error[:, None]) * other_error + 1e-12
        own = names[:, None] == ids[part]
        low = np.where(own, -np.inf, cosine - slack)
        if low.shape[1] >= k:
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        for i in np.flatnonzero(((cosine + slack >= floor[:, None]) & ~own).any(axis=1)):
            near = start + np.flatnonzero((cosine[i] + slack[i] >= floor[i]) & ~own[i])
            exact = np.einsum("ij,j->i", rows[near], asked[i]) / (sizes[near] * lengths[i])
            heaps[i] = heapq.nlargest(k, [*heaps[i], *zip(exact.tolist(), (-ids[near]).tolist())])
            if len(heaps[i]) == k:
                floor[i] = max(floor[i], heaps[i][-1][0] - 1e-12)
    return heaps


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, out of all others.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A
    query is not its own neighbour: the row with its ``vec_id`` is left out.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the cosine in
    double precision), ties to the smaller ``vec_id``, and fewer than ``k`` rows if
    there are fewer vectors.  Vectors take no part if they or their id are null,
    if they hold a null, NaN or infinite component, or if they are empty or zero.
    Only vectors of the same length are compared.  Of rows that repeat a
    ``vec_id``, the one with the smallest vector counts.

    The work is the product of both tables.  Strips make it a grid of equal tiles,
    and each vector is sent once for each strip of the other table.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding")
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
                .groupBy(F.col("vec_id").cast("bigint").alias("id")).agg(F.min(vector).alias("vector"))
                .withColumn("size", F.size("vector")))

    def strips(df: DataFrame) -> int:
        return max(1, -(-df.count() // BLOCK))

    asked, across = usable(queries), strips(queries)
    others, down = usable(vectors), strips(vectors)
    asked = (asked.withColumn("row", F.pmod(F.xxhash64("id"), F.lit(across)).cast("int"))
             .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    others = (others.withColumn("column", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int"))
              .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))))
    tile = ["size", "row", "column"]
    found = asked.groupBy(*tile).cogroup(others.groupBy(*tile)).applyInArrow(
        _search(k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
