"""Clustering against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import random
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from punctuality.llm.clusters import LONG, Centroids, cluster_vectors

COLUMNS = "vec_id long, embedding array<double>, cluster int, id string"


def squared(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(centroids, point) -> tuple[int, int]:
    return min((squared(c, point), k) for k, c in enumerate(centroids))


def clustered(rows: list[tuple], k: int, rounds: int, dims: int, scale: int) -> tuple[dict, list]:
    kept = [
        (i, tuple(floor(scale * x) for x in v))
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and isfinite(x) for x in v)
    ]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(centroids, v)[1]].append(v)
        centroids = [tuple(sum(x) // len(m) for x in zip(*m)) if m else c for m, c in zip(members, centroids)]
    return [(i, *reversed(nearest(centroids, v))) for i, v in kept], centroids


@pytest.mark.parametrize("spread", [3, 1000, 1 << 40])
def test_walk_finds_the_nearest_centroid(spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread, (40, 6))
    centroids[7] = centroids[3]  # a tie
    points = np.concatenate([rng.integers(-spread, spread, (500, 6)), centroids])
    numbers, distances = Centroids(centroids).nearest(points)
    want = [nearest(centroids.tolist(), p) for p in points.tolist()]
    assert list(zip(distances.tolist(), numbers.tolist())) == want


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(9)
    vector = lambda: [rng.choice([rng.gauss(0, 1), float(rng.randint(-2, 2))]) for _ in range(4)]
    rows = [(k, vector()) for k in range(300)]
    rows += rows[:40] + [(k, [0.5, 0.5, -1.0, 0.0]) for k in range(400, 460)]
    rows += [(500, None), (501, []), (502, [1.0]), (503, [1.0, None, 0.0, 0.0]), (504, [nan, 0.0, 0.0, 0.0])]
    rows += [(505, [inf, 0.0, 0.0, 0.0]), (506, [0.0, -inf, 0.0, 0.0]), (507, [1e7, -1e7, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], COLUMNS).repartition(7)
    assigned, found = cluster_vectors(table, k=9, rounds=3, dims=4, scale=64)
    want, centroids = clustered(rows, 9, 3, 4, 64)
    assert sorted(tuple(r) for r in assigned.collect()) == sorted(want)
    for r in found.collect():
        assert tuple(r["centroid"]) == centroids[r["cluster"]]
        own = [d for _, c, d in want if c == r["cluster"]]
        assert (r["size"], r["inertia"]) == (len(own), sum(own))


def test_few_none_and_very_large_vectors(spark):
    table = spark.createDataFrame([], COLUMNS)
    assigned, found = cluster_vectors(table, dims=2)
    assert assigned.collect() == [] and found.collect() == []
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 0.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], COLUMNS)
    assigned, _ = cluster_vectors(table, k=2, dims=2, rounds=1)
    got = assigned.collect()
    assert len(got) == 4 and all(r["distance"] is None or 0 <= r["distance"] <= LONG for r in got)
