"""Nearest neighbours of many vectors, by counting collisions on single projections.

Every vector is projected on fixed random directions, and the values of each
direction are sorted.  A query opens a window around its own value in every
sorted array and widens all windows together, step by step.  A vector that
lies in enough windows is a candidate, and only candidates are compared with
the query in full.  The search ends once as many vectors as asked for are no
farther away than the windows are wide: a nearer vector that was missed would
have had to stay outside of most windows.

The work is a grid of blocks, each with a bounded number of vectors and of
queries, so that no task grows with the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import stored

#: Random directions that vectors are projected on.
PROJECTIONS = 48
#: Share of the windows that a candidate must lie in.  A vector as far away as
#: the windows are wide lies in 68 percent of them, give or take 7 percent.
COLLISIONS = 0.56
#: The first width of the windows, in standard deviations of the projected
#: values, and by how much they grow at each step.
FIRST, GROWTH = 0.25, 1.15
#: Vectors and queries that one task compares, on average.
BLOCK, QUERY_BLOCK = 10_000, 2_000


def clean(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def closest(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The query's place, the point's place and their distance, for each query's ``k`` nearest points found.

    ``own`` holds the queries' ids; a point with the same id and no distance is the query itself.
    """
    directions = np.random.default_rng(11).normal(size=(points.shape[1], PROJECTIONS))
    values, centres = (points @ directions).T, (queries @ directions).T
    order = values.argsort(axis=1)
    values = np.take_along_axis(values, order, axis=1)
    low = np.array([np.searchsorted(v, c) for v, c in zip(values, centres)])
    high, needed = low.copy(), int(np.ceil(COLLISIONS * PROJECTIONS))
    met = np.zeros((len(queries), len(points)), dtype=np.int16)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in queries]
    open_, width = np.arange(len(queries)), FIRST * float(values.std()) or 1.0
    while len(open_):
        start = np.array([np.searchsorted(v, c - width) for v, c in zip(values, centres[:, open_])])
        stop = np.array([np.searchsorted(v, c + width, "right") for v, c in zip(values, centres[:, open_])])
        left = []
        for n, q in enumerate(open_.tolist()):
            new = [o[a:b] for o, a, b in zip(order, start[:, n], low[:, q])] + [o[a:b] for o, a, b in zip(order, high[:, q], stop[:, n])]
            before = met[q] >= needed
            met[q] += np.bincount(np.concatenate(new), minlength=len(points)).astype(np.int16)
            at = np.flatnonzero((met[q] >= needed) & ~before)
            apart = points[at] - queries[q]
            far = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            other = (far > 0) | (ids[at] != own[q])
            at, far = np.concatenate([found[q][0], at[other]]), np.concatenate([found[q][1], far[other]])
            best = np.lexsort((ids[at], far))[:k]
            found[q] = at[best], far[best]
            if not (len(best) == k and far[best[-1]] <= width) and (stop[:, n] - start[:, n]).min() < len(points):
                left.append(q)
        low[:, open_], high[:, open_] = np.minimum(start, low[:, open_]), np.maximum(stop, high[:, open_])
        open_, width = np.array(left, dtype=np.int64), width * GROWTH
    return np.repeat(np.arange(len(queries)), [len(at) for at, _ in found]), np.concatenate([at for at, _ in found]), np.concatenate([far for _, far in found])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors found, from rank 1.

    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id.  The query itself is left out; with fewer other vectors, all
    of them are returned.  Vectors that are null, empty or zero or hold null or
    non-finite entries take no part, nor do rows without an id.  A row that
    repeats, with the same id and vector, counts once; different vectors with
    one id are vectors of their own.  Vectors are compared with those of the
    same length only.  Other columns of both tables are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & clean(F.col("vector"))).distinct().withColumn("mark", F.xxhash64("id", "vector"))

    points, asked = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    across, down = -(-points.count() // BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    cells = points.select(
        "*", F.lit(False).alias("asks"), F.pmod("mark", F.lit(across)).alias("column"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("row")
    ).unionByName(asked.select(
        "*", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("column"), F.pmod("mark", F.lit(down)).cast("int").alias("row")
    ))

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks, ids, marks = (cell[c].to_numpy() for c in ("asks", "id", "mark"))
        rows = cell["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        query, point, far = closest(rows[~asks], ids[~asks], rows[asks], ids[asks], k) if asks.any() and not asks.all() else (np.zeros(0, dtype=int),) * 3
        return pa.table({"query_id": ids[asks][query], "mark": marks[asks][query], "vec_id": ids[~asks][point], "score": far.astype(np.float64)})

    near = cells.groupBy(F.size("vector"), "column", "row").applyInArrow(search, "query_id long, mark long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "mark").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
