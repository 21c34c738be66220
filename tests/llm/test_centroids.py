"""Clustering against plain Python with every distance measured."""

import hashlib
import random

import numpy as np
import pytest

from clickweave.llm.centroids import cluster, clustered_vectors, nearest


def clusters_by_hand(vectors, count, rounds):
    points = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min((apart(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [points[i] for i, (_, c) in found.items() if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


@pytest.mark.parametrize("spread", [2, 50, 10_000])
def test_search_finds_the_nearest_and_smallest(spread):
    rng = np.random.default_rng(spread)
    points, centroids = rng.integers(-spread, spread, (700, 3)), rng.integers(-spread, spread, (30, 3))
    centroids[7] = centroids[3]
    apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
    found, distance = nearest(points, centroids)
    assert found.tolist() == apart.argmin(axis=1).tolist() and distance.tolist() == apart.min(axis=1).tolist()


def test_clusters_of_all_sound_vectors(spark, tmp_path):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(i % 9, 0.3) for _ in range(64)] for i in range(500)}
    vectors |= {i: vectors[1] for i in range(500, 700)}
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64), (906, [1e30] * 64)]
    rows = [(i, v, 1) for i, v in [*vectors.items(), *odd]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = clustered_vectors(spark, str(tmp_path)).collect()
    want, centroids = clusters_by_hand(vectors, 40, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    spread = {k: sum(d for c, d in want.values() if c == k) for k in range(40)}
    for r in got:
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (spread[r.cluster], sum(spread.values()), digest)


def test_few_repeated_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0], "a"), (1, [0.0, 1.0], "a"), (2, [5.0, 5.0], None)], "vec_id long, embedding array<float>, distance string")
    found, centroids = cluster(frame, count=3, rounds=2, size=2)
    rows = found.collect()
    assert found.columns == ["vec_id", "embedding", "cluster", "distance"]
    assert len(rows) == 3 and len(centroids) == 3 and all(r.distance == 0 for r in rows)
    found, centroids = cluster(frame.where("vec_id > 5"), count=3, rounds=2, size=2)
    assert found.collect() == [] and len(centroids) == 0
