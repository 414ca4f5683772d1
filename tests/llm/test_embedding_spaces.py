"""Whitening and neighbour search of embeddings, against dense linear algebra. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cellscope.llm import multi_index, whitening

SCHEMA = "vec_id long, embedding array<float>, norm string, share string"
ODD = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [1.0] * 23]


def table(spark, x, odd=ODD):
    rows = [(i, [float(c) for c in v], "x", None) for i, v in enumerate(np.float32(x))]
    return spark.createDataFrame(rows + [(10_000 + i, v, None, "x") for i, v in enumerate(odd)], SCHEMA).repartition(3)


@pytest.mark.parametrize("widths", [np.ones(24), np.geomspace(10, 0.1, 24), np.repeat([3.0, 0.0], 12)])
def test_whitening_equals_eigenvectors(spark, widths):
    x = np.random.default_rng(2).normal(size=(500, 24)) * widths
    x[100:150] = x[0]  # copies count once in the fit
    rows = whitening.whole_numbers(table(spark, x))
    model = whitening.fit_whitening(rows)
    whole = np.floor(64 * np.float64(np.float32(x))).astype(np.int64) + 1_000_000
    fit = np.unique(np.vstack([whole, np.full((1, 24), 1_000_000)]), axis=0)  # the zero vector is usable here
    assert model.n == len(fit) and (model.sums == fit.sum(axis=0)).all()
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    k = min(16, (variances > 1e-9).sum())
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    assert np.allclose(model.variances, variances, rtol=1e-9) and model.error < 1e-9
    found = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert set(found) == {*range(500), 10_002}
    got = np.array([found[i].whitened for i in range(500)])
    expected = (whole - fit.mean(axis=0)) @ directions / np.sqrt(variances)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-6)
    assert [found[i].deviation for i in range(500)] == ((model.n * whole - model.sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    assert whitening.fit_whitening(whitening.whole_numbers(table(spark, np.zeros((0, 24)), ODD[:2]))) is None
    rows = whitening.whole_numbers(table(spark, np.ones((5, 24)), []))
    model = whitening.fit_whitening(rows)
    assert model.n == 1 and [(r.deviation, r.whitened) for r in whitening.whiten(rows, model).collect()] == [(0, [])] * 5


def test_deviation_beyond_a_long():
    assert whitening._squares(np.array([[3, 4], [1 << 40, 0]])) == [25, None]


def test_index_returns_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, (2000, 4), dtype=np.uint64)
    query = codes[7] ^ np.uint64(0b1011)
    codes[100:200] = query ^ (np.uint64(1) << rng.integers(0, 63, (100, 4), dtype=np.uint64))
    index = multi_index.Index(codes)
    for radius in (0, 3, 11, 12, 15, 40, 70):
        assert index.within(query, radius).tolist() == np.flatnonzero(multi_index.distances(codes, query) <= radius).tolist()
        assert [r.tolist() for r in multi_index.near_rows(codes, query[None], radius)] == [index.within(query, radius).tolist()]


def test_neighbours_are_mostly_the_nearest(spark):
    x = np.random.default_rng(4).normal(size=(3000, 24)) * np.random.default_rng(5).uniform(0.5, 2, (3000, 1))
    x[2000:2040] = x[0]  # ties
    x = np.float64(np.float32(x))
    vectors = table(spark, x)
    rows = multi_index.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=20).collect()
    hits = 0
    for q in range(0, 3000, 100):
        found = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert np.allclose([s for _, _, s in found], x[[i for _, i, _ in found]] @ x[q], rtol=1e-12)
        best = sorted((-float(x[q] @ x[i]), i) for i in range(3000) if i != q)[:20]
        hits += len({i for _, i in best} & {i for _, i, _ in found})
    assert len(rows) == 600 and hits >= 0.9 * 600


def test_few_vectors_and_repeated_ids(spark):
    x = np.random.default_rng(6).normal(size=(6, 24))
    vectors = table(spark, x)
    vectors = vectors.union(vectors.where("vec_id < 2"))
    rows = multi_index.nearest(vectors, vectors.where("vec_id = 0"), k=20).collect()
    assert sorted(r.vec_id for r in rows) == [1, 2, 3, 4, 5]
    assert multi_index.nearest(vectors.limit(0), vectors).collect() == []
