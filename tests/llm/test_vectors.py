"""Whitening and clustering of small made-up vectors, compared with plain numpy."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.clustering import cluster_vectors, encode_blocks, nearest_centroids
from cardwatch.llm.spectrum import leading_components
from cardwatch.llm.whitening import whiten

#: Columns that are named like inner ones are ignored.
SCHEMA = "vec_id long, embedding array<float>, id long, x long, n long, cluster string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 1, 1, "x") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with copies, a repeated id and a null id; the last ones are unusable."""
    random = np.random.default_rng(3)
    spread = random.standard_normal((90, 6)) * [1, 2, 0.5, 0.1, 3, 1]
    usable = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(spread)]
    usable += [(100 + i, usable[0][1]) for i in range(30)] + [(5, usable[7][1]), (None, usable[8][1])]
    odd = [(200, None), (201, []), (202, [1.0] * 5 + [None]), (203, [1.0] * 5 + [float("nan")]),
           (204, [float("inf")] + [0.0] * 5), (205, [1.0] * 7)]
    return usable, odd


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 5.0, 1.0]), np.ones((4, 4)), np.zeros((3, 3)), np.array([[2.0]]), np.diag([1.0, 1.0 + 1e-13, 1e-3]),
    np.cov(np.random.default_rng(1).standard_normal((20, 40)))])
def test_leading_components_equal_a_full_decomposition(matrix):
    values, vectors = leading_components(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    rank = min(16, int((expected > 1e-12).sum()))
    assert len(values) == rank and np.allclose(values, expected[:rank], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9)


def test_whitening_equals_numpy(spark, vectors):
    usable, odd = vectors
    found = whiten(table(spark, usable + odd).repartition(3)).collect()
    x = np.floor(64 * np.array([v for _, v in usable])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ components[:, ::-1] / np.sqrt(variances[::-1])
    deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == len(usable) * 6
    assert max(r.identity_error for r in found) < 1e-9 and {r.n for r in found} == {len(distinct)}
    rows = sorted((-1 if r.vec_id is None else r.vec_id, r.component, r.deviation, round(abs(r.whitened), 6)) for r in found)
    assert rows == sorted((-1 if i is None else i, k + 1, int(d), round(abs(float(w[k])), 6))
                          for (i, _), d, w in zip(usable, deviation, expected) for k in range(6))
    shares = {r.component: r.explained for r in found}
    assert [shares[k + 1] for k in range(6)] == pytest.approx(list(variances[::-1] / variances.sum()))


def test_whitening_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [(i, [1.0, 2.0]) for i in range(4)])).count() == 0
    flat = whiten(table(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(4)])).collect()
    assert {r.component for r in flat} == {1} and flat[0].explained == pytest.approx(1)


def plain_clusters(ids, x, k, rounds):
    order = sorted((i for i in range(len(ids)) if ids[i] is not None),
                   key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for c in range(len(centroids)):
            if step < rounds and (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return centroids, nearest, apart.min(axis=1)


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 1), (200, 2)])
def test_clusters_equal_numpy(spark, vectors, k, rounds):
    usable, odd = vectors
    usable = [(i, v) for i, v in usable if i is not None]
    found = cluster_vectors(table(spark, usable + odd).repartition(3), k, rounds, dimensions=6)
    x = np.floor(1024 * np.array([v for _, v in usable])).astype(int)
    centroids, nearest, distance = plain_clusters([i for i, _ in usable], x, k, rounds)
    clusters = {r.cluster: r for r in found.clusters.collect()}
    assert [clusters[i].centroid for i in range(len(centroids))] == centroids.tolist()
    assert sorted(found.assigned.collect()) == sorted((i, int(c), int(d)) for (i, _), c, d in zip(usable, nearest, distance))
    assert {r.inertia for r in clusters.values()} == {int(distance.sum())}
    assert all(r.cluster_inertia == distance[nearest == c].sum() and r.n == (nearest == c).sum() for c, r in clusters.items())


def test_clusters_of_nothing(spark):
    found = cluster_vectors(table(spark, [(1, None), (2, [1.0])]))
    assert found.assigned.count() == found.clusters.count() == 0


@pytest.mark.parametrize("distinct", [1, 5, 400])
def test_blocks_lose_nothing(distinct):
    random = np.random.default_rng(distinct)
    x = random.integers(-3000, 3000, (distinct, 8))[random.integers(0, distinct, 400)]
    blocks = encode_blocks(x)
    assert np.array_equal(np.concatenate([entries[codes] for entries, codes in blocks], axis=1), x)
    assert distinct > 5 or len(blocks) == 1  # copies of few vectors share one wide block
    centroids = random.integers(-3000, 3000, (4, 8))
    nearest, apart = nearest_centroids(blocks, centroids)
    every = ((x[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(nearest, every.argmin(axis=1)) and np.array_equal(apart, every.min(axis=1))
