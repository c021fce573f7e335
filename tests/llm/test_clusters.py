"""Clusters of vectors against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from cinedine.llm import clusters, jobs


def _plain(rows, k, rounds, size):
    """rows as (vec_id, components)."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in groups.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors)]
    return [(i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept]


def test_small_and_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-2, 2) for _ in range(4)]) for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(150, 250)] + [(7, rows[7][1]), (None, [1.0] * 4)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 0.0, 0.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    order = lambda r: (r[0] is None, r[0] or 0)
    got = sorted((tuple(r) for r in clusters.cluster_vectors(table, clusters=5, rounds=3, size=4).collect()), key=order)
    assert got == sorted(_plain(rows, 5, 3, 4), key=order)
    for few in (table.limit(0), table.where("vec_id = 3"), table.where("vec_id between 150 and 170")):
        found = clusters.with_inertia(clusters.cluster_vectors(few, clusters=5, size=4)).collect()
        assert len(found) == few.count() and all(r.distance == r.inertia == 0 for r in found)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    for spread in (3, 1000, clusters.LIMIT * clusters.SCALE):
        vectors, pivots, centroids = (rng.integers(-spread, spread, (n, 8)) for n in (200, 6, 5))
        centroids[0] = vectors[0]
        far = np.sqrt(np.stack([clusters.squared(vectors, p) for p in pivots], axis=1))
        exact = np.stack([clusters.squared(vectors, c) for c in centroids], axis=1)
        assert (clusters.lower_bounds(far, pivots, centroids) <= exact).all()
        assert (clusters.nearest(vectors, far, pivots, centroids)[0] == exact.argmin(axis=1)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    wanted = _plain(rows, 16, 3, 64)
    got = jobs.vector_clusters(spark, base).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(w[:3] for w in wanted)
    assert {r.inertia for r in got} == {sum(w[2] for w in wanted)}
    assert {(r.cluster, r.cluster_inertia) for r in got} == {(c, sum(w[2] for w in wanted if w[1] == c)) for _, c, _, _ in wanted}
    digests = {(c, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for _, c, _, v in wanted}
    assert {(r.cluster, r.centroid_sha256) for r in got} == digests
