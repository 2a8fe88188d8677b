"""Exact clusters against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cabflow.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, distance string"


def _slow_clusters(rows, size, clusters, rounds):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, chosen) in zip(kept, found) if chosen == k]
            if mine:
                centroids[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted(((i, k, d, sum(x for x, c in found if c == k), total,
                    hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), (d, k) in zip(kept, found)), key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_clusters_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss((i % 5) - 2, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(900 + i, rows[3][1]) for i in range(150)]  # One vector many times.
    rows += [(1, rows[1][1]), (None, rows[2][1]), (2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [1.0] * 5),
             (2004, [float("nan")] * 6), (2005, [float("inf")] * 6), (2006, [0.0] * 6), (2007, [-50.5] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    got = clustering.cluster_vectors(table, clusters=6, rounds=4, size=6)
    assert _rows(got) == _slow_clusters(rows, 6, 6, 4)


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.5, 0.25]) for i in range(4)] + [(9, [0.5, 0.5])]
    for some in (rows, rows[:4], rows[:1], []):
        table = spark.createDataFrame([(i, v, None) for i, v in some], SCHEMA)
        got = clustering.cluster_vectors(table, clusters=3, rounds=2, size=2)
        assert _rows(got) == _slow_clusters(some, 2, 3, 2)


def test_bounds_enclose_the_distance_and_filter():
    rng = np.random.default_rng(4)
    centers = rng.integers(-2000, 2000, (8, 16))
    vectors = centers[rng.integers(0, 8, 500)] + rng.integers(-60, 60, (500, 16))
    simplex = clustering.Simplex(centers, 8)
    a, b = simplex.place(simplex.distances(vectors)), simplex.place(simplex.distances(centers))
    real = np.sqrt(np.stack([clustering.squared_distances(vectors, c) for c in centers], axis=1))
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    lower, upper = (np.sqrt(flat + (a[:, -1:] + sign * b[:, -1]) ** 2) for sign in (-1, 1))
    assert (lower <= real + 1e-3).all() and (real <= upper + 1e-3).all()
    assert (lower <= upper.min(axis=1, keepdims=True)).sum() < 600  # Nearly one candidate each.
