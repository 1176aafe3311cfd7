"""Whitening and nearest neighbours of embeddings against NumPy and brute force, on small made-up vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from shelfscope.llm import bidiagonal, vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, score string"
NAN, INF = float("nan"), float("inf")
#: Rows that take no part: missing, empty, too short, and with entries that are no numbers.
UNUSABLE = [(9001, None), (9002, []), (9003, [1.0, 2.0]), (9004, [None] * 12), (9005, [NAN] * 12), (9020, [1.0] * 11 + [-INF])]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Correlated vectors with copies."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(matrix)]
    return rows + [(1000 + i, rows[i % 3][1]) for i in range(150)]


@pytest.mark.parametrize("case", ["random", "steep", "few rows", "one-hot", "constant", "one column", "split"])
def test_singular_vectors(case):
    rng = np.random.default_rng(1)
    matrix = {
        "random": rng.normal(size=(30, 30)),
        "steep": rng.normal(size=(30, 30)) * np.logspace(0, -9, 30),
        "few rows": np.vstack([rng.normal(size=(4, 20)), np.zeros((16, 20))]),
        "one-hot": np.eye(24) - 1 / 24,
        "constant": np.zeros((6, 6)),
        "one column": np.array([[-3.0]]),
        "split": np.diag([3.0, 3.0, 1.0, 1.0, 2.0]),
    }[case]
    values, found = bidiagonal.right_singular_vectors(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = expected[0] or 1
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-14 * scale)
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ found, found * values, atol=1e-12 * scale)


def test_whitening_matches_eigenvectors(spark, vectors):
    found = whitening.whitened_components(table(spark, vectors + UNUSABLE).repartition(5)).collect()
    grid = {i: [math.floor(64 * x) + 1_000_000 for x in v] for i, v in vectors}
    points = np.array(sorted(set(map(tuple, grid.values()))), dtype=object)
    n, sums = len(points), points.sum(axis=0)
    centred = (points * n - sums).astype(float) / n
    e, directions = np.linalg.eigh(centred.T @ centred / n)
    e, directions = e[::-1], directions[:, ::-1]
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in grid for c in range(1, 13)}
    signs = {}
    for r in found:
        shifted = np.array(grid[r.vec_id], dtype=object) * n - sums
        c = r.component - 1
        expected = (shifted.astype(float) / n) @ directions[:, c] / math.sqrt(e[c])
        if abs(expected) > 1e-6:
            assert signs.setdefault(c, r.whitened * expected > 0) == (r.whitened * expected > 0)
        assert abs(r.whitened) == pytest.approx(abs(expected), rel=1e-7, abs=1e-9)
        assert (r.n, r.deviation) == (n, int((shifted * shifted).sum()))
        assert r.explained == pytest.approx(e[c] / e.sum(), rel=1e-9) and r.identity_error < 1e-10


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, UNUSABLE[:2])).count() == 0
    assert whitening.whitened_components(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    far = whitening.whitened_components(table(spark, [(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (None, [0.0, 0.0])])).collect()
    assert len(far) == 3 and all(r.deviation is None or r.deviation == 0 for r in far)
    exact = whitening.whiten(table(spark, [(1, [3e38, 0.0]), (2, [-3e38, 0.0])])).first()
    assert exact.deviation == (2**46) ** 2


def by_brute_force(rows, query, vector, most=20):
    scores = {(i, tuple(v)): float(np.dot(np.array(v, np.float64), np.array(vector, np.float64))) for i, v in rows if i != query}
    return sorted(((-score, i) for (i, _), score in scores.items()))[:most]


def test_neighbours_match_brute_force(spark, vectors):
    """All are found here, copies in order of their ids; vectors have different lengths."""
    rows = vectors + [(2000, [0.0] * 12)]
    found = {}
    for r in vector_search.neighbours_of_sample(table(spark, rows + UNUSABLE + vectors[:40]).repartition(4)).collect():
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    asked = [(i, v) for i, v in vectors if i % 20 == 0]
    assert set(found) == {i for i, _ in asked}
    hits = 0
    for query, vector in asked:
        expected = by_brute_force(vectors, query, vector)
        ranks, scores, ids = zip(*sorted(found[query]))
        assert ranks == tuple(range(1, 21))
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        by_id = dict(vectors)
        for score, i in zip(scores, ids):
            assert -score == pytest.approx(np.dot(np.array(by_id[i], float), np.array(vector, float)), rel=1e-12, abs=1e-12)
        hits += len(set(ids) & {i for _, i in expected})
    assert hits >= 0.99 * 20 * len(asked)


def test_recall_over_several_shards(spark, small_dir):
    """Random directions are the hardest case: no neighbour is much nearer than others."""
    rows = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.1", "embeddings.parquet"))
    vectors = vector_search.searchable(rows)
    index = vector_search.build_index(vectors, shard_rows=700)
    assert index.select("shard").distinct().count() == 3
    queries = vectors.where("vec_id % 20 = 0").selectExpr("vec_id AS query_id", "vector")
    found = vector_search.nearest(index, queries).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    ids, matrix = zip(*[(r.vec_id, r.vector) for r in vectors.collect()])
    matrix = np.array(matrix, np.float64)
    place = {i: k for k, i in enumerate(ids)}
    hits = 0
    for query, near in found:
        scores = matrix @ matrix[place[query]]
        scores[place[query]] = -np.inf
        hits += len(set(near) & {ids[k] for k in np.argsort(-scores)[:20]})
    assert hits >= 0.95 * 20 * len(found) and len(found) == queries.count()


def test_neighbours_of_odd_tables(spark):
    assert vector_search.neighbours_of_sample(table(spark, [])).count() == 0
    assert vector_search.neighbours_of_sample(table(spark, [(20, [1.0, 0.0])])).count() == 0
    few = table(spark, [(20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-1.0, 0.0]), (None, [1.0, 0.0])])
    assert [(r["rank"], r.vec_id, r.score) for r in vector_search.neighbours_of_sample(few).orderBy("rank").collect()] == [
        (1, 1, 1.0),
        (2, 2, -1.0),
    ]
