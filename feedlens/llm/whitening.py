"""Whitening of vectors: leading principal components, each scaled to variance 1.

The components come from slicing the spectrum of the covariance matrix.  The
signs of D in the factorisation L D L^T of a shifted matrix tell how many
eigenvalues lie above the shift.  Halving an interval by such counts isolates
one eigenvalue, Rayleigh quotient iteration then finds it with its vector, and
two more counts confirm its number.

Spark sums up the vectors; only matrices of the vectors' dimension reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Bound on the growth of entries in a factorisation with pivots of one or two rows.
PIVOT = (1 + 17**0.5) / 8


class Whitening(NamedTuple):
    n: int  #: vectors of the fit
    sums: list  #: of each entry over all of them, exact for integers
    values: np.ndarray  #: the largest eigenvalues of the covariance, falling
    components: np.ndarray  #: their unit vectors, one in each row
    trace: float  #: of the covariance


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        one, (first, second) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if diagonal[one] >= PIVOT * size[first, second]:
            if diagonal[one] == 0:
                break
            pivots = [one]
            above += int(rest[one, one] > 0)
        else:  # a block of two rows with a negative determinant: one eigenvalue on either side
            pivots = [first, second]
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _rayleigh(matrix: np.ndarray, value: float, known: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its unit vector, orthogonal to the rows of ``known``."""
    vector = np.random.default_rng(len(known)).normal(size=len(matrix))
    tiny = np.finfo(float).eps * size
    for step in range(30):
        vector = vector - known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # the first steps stay at the given value, to turn towards its vector
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 8 * tiny:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + tiny) * np.eye(len(matrix)), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    size = float(np.abs(matrix).sum(axis=1).max()) or 1.0
    close = 1e-12 * size
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    for number in range(1, min(count, len(matrix)) + 1):
        low, above_low, high, above_high = -1.001 * size, len(matrix), 1.001 * size, 0
        while True:
            if high - low <= close or (above_low, above_high) == (number, number - 1):
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, size)
                if eigenvalues_above(matrix, value + close) < number <= eigenvalues_above(matrix, value - close) or high - low <= close:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.r_[values, value], np.r_[vectors, vector[None]]
    return values, vectors


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)


def _moments(rows: DataFrame, kind: str) -> tuple[int, list]:
    """The number of vectors and the sum of each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, sums + _matrix(batch).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.array([n] * len(sums))], ["entry", "total", "n"])

    added = rows.mapInArrow(add, f"entry long, total {kind}, n long").groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("entry").collect()
    return (added[0]["n"] if added else 0), [r["total"] for r in added]


def _covariance(rows: DataFrame, n: int, sums: list) -> np.ndarray:
    """The vectors' covariance with divisor n, centred before multiplying."""
    mean, dimension = np.array([s / n for s in sums]), len(sums)
    upper = np.triu_indices(dimension)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dimension, dimension))
        for batch in batches:
            centred = _matrix(batch) - mean if batch.num_rows else np.zeros((0, dimension))
            products += centred.T @ centred
        if products.any():
            yield pa.RecordBatch.from_arrays([pa.array(upper[0] * dimension + upper[1]), pa.array(products[upper])], ["cell", "total"])

    cells = rows.mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    half = np.zeros(dimension * dimension)
    half[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    half = half.reshape(dimension, dimension) / n
    return half + np.triu(half, 1).T


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows that take part in a whitening: see ``fit``."""
    entries = F.col(vector)
    finite = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(entries) > 0))
    common = rows.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(entries) == (common["length"] if common else 0))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening:
    """The whitening of a column of integer or floating-point vectors.

    Null and empty vectors and those with null or non-finite entries take no
    part, nor do vectors of another length than most (the longer, in a tie).
    Repeated rows count as often as they occur.  Directions in which the
    vectors don't vary have no component, so there may be fewer than asked
    for, and none for an empty table.
    """
    rows = usable(vectors, vector)
    whole = rows.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    rows = rows.select(F.col(vector).cast(f"array<{kind}>"))
    n, sums = _moments(rows, kind)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _covariance(rows, n, sums)
    values, vectors_ = leading_eigenpairs(covariance, components)
    varied = values > 1e-12 * max(np.trace(covariance), 0)
    return Whitening(n, sums, values[varied], vectors_[varied], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding", whitened: str = "whitened") -> DataFrame:
    """The rows that the fit took, with a column of their whitened coordinates.

    A column that already has that name is replaced; all others stay.
    """
    scaled = (fitted.components / np.sqrt(fitted.values)[:, None]).T
    mean = np.array([s / fitted.n for s in fitted.sums]) if fitted.n else np.zeros(0)
    rows = usable(vectors, vector).drop(whitened) if whitened != vector else usable(vectors, vector)
    at = rows.columns.index(vector)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(at).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, len(mean))
            out = (entries - mean) @ scaled if len(mean) else np.zeros((batch.num_rows, 0))
            ends = pa.array(np.arange(batch.num_rows + 1) * out.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(out.ravel()))], [*batch.schema.names, whitened])

    return rows.mapInArrow(project, StructType([*rows.schema.fields, StructField(whitened, ArrayType(DoubleType()))]))


def identity_error(rows: DataFrame, whitened: str = "whitened") -> float:
    """The largest entry, in size, of the whitened vectors' covariance minus the identity; 0 without vectors."""
    rows = rows.select(whitened).where(F.size(whitened) > 0)
    n, sums = _moments(rows, "double")
    return float(np.abs(_covariance(rows, n, sums) - np.eye(len(sums))).max()) if n else 0.0
