"""Operators on embeddings, against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cellscope.llm import embedding_duplicates
from cellscope.llm.top_k import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of close vectors, copies, multiples, and unusable rows."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 24))
    x[60:160] = x[0] + rng.normal(size=(100, 24)) * rng.uniform(0, 0.5, (100, 1))
    x[200:240] = x[1]
    x[240] = 2 * x[1]
    x = np.float32(x)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    return [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, None) for i, v in enumerate(odd)]


def test_links_match_all_pairs(spark, vectors):
    x = np.array([v for _, v, _ in vectors[:300]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group[None], 300).min(axis=1))
    rows = {r.vec_id: r for r in embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    assert len(rows) == len(vectors)
    assert [(rows[i].n_links, rows[i].component_id) for i in range(300)] == list(zip(linked.sum(axis=1).tolist(), group.tolist(), strict=True))
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i in range(1000, 1007))


def test_codes_estimate_without_bias():
    x = np.random.default_rng(0).normal(size=(400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    signs, factors = embedding_duplicates.code(x)
    found, deviation = embedding_duplicates.estimate(x @ embedding_duplicates.rotation(64, 0), signs, factors)
    error = (found - x @ x.T) / deviation
    assert abs(error.mean()) < 0.05 and np.abs(error).max() < embedding_duplicates.CONFIDENCE


def test_best_matches_equal_brute_force(spark, vectors):
    df = spark.createDataFrame([*vectors, vectors[3]], SCHEMA).repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(df, df.where("vec_id % 50 = 0"), k=5).collect()}
    x = np.floor(256 * np.array([v for _, v, _ in vectors[:300]])).astype(np.int64)
    for q in range(0, 300, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 30
    assert top_k(df.limit(0), df).collect() == []


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0], "q")] + [(1, [9.0, 0.0], "x")] * 5 + [(2, [8.0, 0.0], "x"), (2, [7.0, 0.0], "x")] + [(i, [8.0 - i, 1.0], "x") for i in range(3, 8)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = sorted(top_k(df, df.where("vec_id = 0"), k=5).collect(), key=lambda r: r["rank"])
    assert [(r.vec_id, r.score) for r in found] == [(1, 9 << 16), (2, 8 << 16), (3, 5 << 16), (4, 4 << 16), (5, 3 << 16)]
