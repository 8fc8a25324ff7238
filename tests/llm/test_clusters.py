"""Centroid clusters against a plain version in whole numbers."""

import hashlib
import math
import random

import numpy as np

from tillroll.llm import centroid_clusters as clusters

SCHEMA = "vec_id bigint, embedding array<float>, label int, cells string, cluster string, distance string"


def plain_clusters(rows, count=8, rounds=10):
    """``{vec_id: (cluster, distance)}`` and the centroids, comparing every pair."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in whole.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for number, vectors in members.items():
            centroids[number] = [sum(x) // len(vectors) for x in zip(*vectors)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def made_vectors(size=300):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (12, 64))
    values = (centres[rng.integers(0, 12, size)] + rng.normal(0, 0.08, (size, 64))).astype(np.float32)
    values[20:40] = values[20]  # repeated vectors
    return [(i, [float(x) for x in v]) for i, v in enumerate(values)]


def test_clusters_equal_comparing_every_pair(spark):
    good = made_vectors()
    odd = [(1000, None), (1001, []), (1002, [0.5] * 63), (1003, [0.5] * 65), (1004, [None] + [0.5] * 63),
           (1005, [math.nan] + [0.5] * 63), (1006, [math.inf] + [0.5] * 63), (1007, [3e38] * 64)]
    rows = [(i, v, 0, "x", "y", "z") for i, v in random.Random(1).sample(good + odd, len(good + odd))]
    found = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected, centroids = plain_clusters(good)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert len(found) == len(good) and {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_search_takes_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(2)
    for width in (1, 4, 64):
        centroids = rng.integers(-5, 6, (40, width))
        rows = rng.integers(-6, 7, (500, width))
        distances = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, best = clusters.NearestCentroid(centroids).find(rows)
        assert (nearest == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert clusters.cluster(empty).count() == 0
    few = spark.createDataFrame([(i, [i / 10] * 64) for i in range(3)] + [(2, [0.2] * 64)], "vec_id bigint, embedding array<float>")
    assert [r.distance for r in clusters.cluster(few).collect()] == [0] * 4
