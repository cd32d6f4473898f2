"""Neighbour search and whitening, against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.llm import neighbour_search, whitening

SCHEMA = "vec_id long, embedding array<float>, mark string, score double, rank int, id long, whitened string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters, copies under several ids, a repeated row, one id with two vectors, and unusable ones."""
    random = np.random.default_rng(5)
    rows = (random.normal(size=(600, 12)) + 3 * random.normal(size=(6, 12))[np.arange(600) % 6]).astype(np.float32)
    rows[500:] = rows[0]
    listed = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(None, [1.0] * 12), (700, None), (800, []), (900, [0.0] * 12), (1000, [NAN] * 12), (1100, [INF, *[1.0] * 11]), (1200, [None, *[1.0] * 11]), (1300, [1.0, 2.0])]
    listed += [*odd, listed[7], (7, listed[8][1])]
    return spark.createDataFrame([(i, v, "m", 0.5, 1, 2, "w") for i, v in listed], SCHEMA).repartition(3)


def _usable(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 12]
    return [(i, v) for i, v in rows if all(x is not None and np.isfinite(x) for x in v)]


def test_search_finds_nearly_all_neighbours(vectors, monkeypatch):
    monkeypatch.setattr(neighbour_search, "BLOCK", 150)
    monkeypatch.setattr(neighbour_search, "QUERY_BLOCK", 7)
    rows = sorted({(i, tuple(v)) for i, v in _usable(vectors) if i is not None and any(v)})
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    got = neighbour_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert {r.query_id for r in got} == {*range(0, 600, 20)}
    found = 0
    for query in range(0, 600, 20):
        own = [r for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert [r["rank"] for r in own] == list(range(1, 11))
        far = np.linalg.norm(points - points[ids == query][0], axis=1)
        far[ids == query] = INF
        best = np.lexsort((ids, far))[:10]
        assert np.allclose([far[ids == r.vec_id].min() for r in own], [r.score for r in own])
        found += len({*ids[best].tolist()} & {r.vec_id for r in own})
    assert found >= 0.95 * 300


def test_copies_come_first_by_id_and_few_vectors_are_all_returned(spark, vectors):
    copies = vectors.where("vec_id = 0 or vec_id between 500 and 530")
    got = neighbour_search.nearest_neighbours(copies, copies.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 0.0) for i in range(500, 510)]
    few = vectors.where("vec_id in (0, 1, 2)")
    assert neighbour_search.nearest_neighbours(few, few).count() == 6
    nothing = vectors.limit(0)
    assert neighbour_search.nearest_neighbours(nothing, nothing).count() == 0
    assert neighbour_search.nearest_neighbours(vectors, nothing).count() == 0


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(1).normal(size=(40, 15)).T), np.diag([4.0, 4, 4, 2, 0, 0]), np.zeros((3, 3)), np.ones((5, 5)),
    np.array([[0.0, 1], [1, 0]]), 1e9 * np.cov(np.random.default_rng(2).normal(size=(4, 9)).T),
])
def test_slicing_finds_the_spectrum(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, expected, atol=1e-11 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-10 * size)
    for shift in (-1.0, 0.5, 3.0):
        assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_have_the_identity_as_covariance(vectors):
    fitted = whitening.fit(vectors)
    rows = np.array([v for _, v in _usable(vectors)])
    assert fitted.n == len(rows) and np.allclose(fitted.sums, rows.sum(axis=0))
    assert np.allclose(fitted.values, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1][:8])
    whitened = whitening.whiten(vectors, fitted)
    assert whitened.columns == vectors.columns and whitening.identity_error(whitened) < 1e-9
    assert whitened.count() == len(rows)


def test_vectors_without_variance_have_no_components(spark, vectors):
    for rows in (vectors.limit(0), vectors.where("vec_id = 3"), vectors.where("vec_id >= 500")):
        fitted = whitening.fit(rows)
        whitened = whitening.whiten(rows, fitted)
        assert len(fitted.values) < 2 and whitening.identity_error(whitened) < 1e-9
        assert whitened.count() == fitted.n
