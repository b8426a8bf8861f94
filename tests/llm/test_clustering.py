"""Clustering against plain k-means over the same integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from streamtally.llm import clustering

ROWS = "vec_id long, embedding array<float>, cluster string, block string"


def _plain(rows, clusters, rounds):
    """Clusters, squared distances and centroids when every vector is compared in every round."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    vectors, centers = [v for _, v in kept], [v for _, v in first]
    for step in range(rounds + 1):
        apart = [[sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centers] for v in vectors]
        own = [d.index(min(d)) for d in apart]
        if step < rounds:
            for c in range(len(centers)):
                members = [v for v, o in zip(vectors, own, strict=True) if o == c]
                if members:
                    centers[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return sorted((i, o, min(d)) for (i, _), o, d in zip(kept, own, apart, strict=True)), centers


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    spots = [[rng.uniform(-3, 3) for _ in range(4)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.6))) for x in rng.choice(spots)]) for i in range(400)]
    rows += [(400 + i, [0.5, 0.5, 0.25, -1.0]) for i in range(30)]  # ties
    rows += [(500, None), (501, []), (502, [1.0, 2.0]), (503, [1.0, None, 0.0, 0.0]), (504, [1.0, math.nan, 0.0, 0.0]), (505, [math.inf, 0.0, 0.0, 0.0])]
    return rows + [rows[7], rows[7]]


@pytest.mark.parametrize(("clusters", "rounds"), [(8, 5), (1, 2), (25, 9)])
def test_same_as_plain_k_means(spark, vectors, clusters, rounds):
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], ROWS).repartition(5)
    found, centers = clustering.cluster_vectors(table, "vec_id", "embedding", clusters, rounds, dimensions=4)
    want, want_centers = _plain(vectors, clusters, rounds)
    assert centers.tolist() == want_centers
    assert sorted(tuple(r) for r in found.collect()) == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], "x", "y"), (2, [5.0, 1.0], "x", "y"), (3, [1.0], "x", "y")], ROWS)
    found, centers = clustering.cluster_vectors(table, "vec_id", "embedding", dimensions=2)
    assert len(centers) == 2
    assert {(r.id, r.distance) for r in found.collect()} == {(1, 0), (2, 0)}
    found, centers = clustering.cluster_vectors(table.limit(0), "vec_id", "embedding", dimensions=2)
    assert found.isEmpty() and len(centers) == 0


def test_large_components_are_exact(spark):
    big = 2.0**18
    table = spark.createDataFrame([(1, [big, 0.0], "", ""), (2, [-big, 0.0], "", ""), (3, [big, 0.00390625], "", ""), (4, [2.0**30, 0.0], "", "")], ROWS)
    found, _ = clustering.cluster_vectors(table, "vec_id", "embedding", clusters=1, rounds=0, dimensions=2)
    start = min((1, 2, 3), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    points = {1: (2**26, 0), 2: (-(2**26), 0), 3: (2**26, 1)}
    assert {(r.id, r.distance) for r in found.collect()} == {(i, sum((a - b) ** 2 for a, b in zip(p, points[start], strict=True))) for i, p in points.items()}


def test_only_expired_gaps_are_scanned_again(monkeypatch):
    """Far clusters that barely move leave every vector where it is, unseen."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 50, (100, 4)), rng.integers(5000, 5050, (100, 4))])
    now = clustering.Centroids(np.array([[20] * 4, [5020] * 4]), np.zeros(2))
    own, gaps = clustering.nearest(vectors, now.centers)
    heaps = [sorted((g, i) for i, (g, o) in enumerate(zip(gaps, own, strict=True)) if o == c) for c in range(2)]
    monkeypatch.setattr(clustering, "nearest", lambda *_: pytest.fail("nothing had to be compared"))
    clustering.rescan(vectors, heaps, now.moved(now.centers + 5), np.zeros((2, 5), dtype=np.int64))
    assert [len(h) for h in heaps] == [100, 100]
