"""Clustering against a plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from parkflow.llm.clustering import CentroidSearch, cluster_vectors

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, clusters, size, scale, rounds, seed):
    """Every distance of every vector to every centroid, with Python's unbounded integers."""
    whole = []
    for vec_id, x in rows:
        if x is not None and len(x) == size and all(v is not None and math.isfinite(v) for v in x):
            whole.append((vec_id, [math.floor(scale * float(np.float32(v))) for v in x]))
    drawn = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in drawn[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, x in whole:
            members.setdefault(nearest(x)[1], []).append(x)
        centroids = [[sum(v) // len(members[i]) for v in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    found = [(vec_id, *nearest(x)) for vec_id, x in whole]
    inertia = {i: sum(d for _, d, c in found if c == i) for i in range(clusters)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((v, c, d, inertia[c], sum(inertia.values()), digest[c]) for v, d, c in found)


def made_up(n, size, seed):
    """Vectors around a few centres, with ties, repeated rows and unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [v + rng.gauss(0, 0.1) for v in rng.choice(centres)]) for i in range(n)]
    rows += [(n + i, [0.5] * size) for i in range(20)] + rows[:5]
    odd = [None, [], [1.0] * (size + 1), [None] + [0.0] * (size - 1), [math.nan] + [0.0] * (size - 1), [math.inf] * size]
    return rows + [(10_000 + i, x) for i, x in enumerate(odd)]


def test_equals_plain_kmeans(spark):
    for n, size, clusters, rounds in ((300, 8, 16, 3), (200, 3, 7, 5), (4, 4, 40, 2), (50, 2, 1, 2)):
        rows = made_up(n, size, n)
        table = spark.createDataFrame([(*r, 0, "clash") for r in rows], VECTORS).repartition(3)
        found = cluster_vectors(table, clusters, size, 64, rounds)
        assert sorted(map(tuple, found.collect())) == plain_clusters(rows, clusters, size, 64, rounds, "1")


def test_no_usable_vector(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None, 0, "")], VECTORS)).count() == 0


def test_bounds_spare_settled_vectors():
    centroids = np.array([[0, 0], [100, 0], [0, 100]])
    search = CentroidSearch(centroids + 1, centroids)
    state = [np.array([0]), np.array([1]), np.array([3.0]), np.array([97.0])]
    search.squared = None  # a distance that is computed after all fails the test
    search.update(np.array([[3, 0]]), *state)
    assert state[0].tolist() == [0] and state[2][0] > 3 and state[3][0] < 97
