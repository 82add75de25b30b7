"""Clusters of embeddings against a plain version with Python integers."""

import hashlib
import math

import pytest

from ordermart.llm import clustering, jobs


def plain(vectors, clusters=8, rounds=10, scale=1024):
    x = [(i, [math.floor(scale * c) for c in v]) for i, v in vectors]
    first = sorted(x, key=lambda p: (p[0] is None, hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in x:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in x]
    inertia = [sum(d for _, k, d in found if k == n) for n in range(len(centroids))]
    return sorted(((i, k, d, inertia[k], sum(inertia), centroids[k]) for i, k, d in found), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_equal_the_plain_version(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    expected = plain([(r.vec_id, r.embedding) for r in rows if r.embedding is not None])
    digest = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in expected]
    assert sorted((tuple(r) for r in jobs.vector_clusters(spark, f"{data_root}/{folder}").collect()), key=str) == digest


def test_odd_vectors(spark):
    good = [(1, [0.5, -0.25]), (1, [0.5, -0.25]), (None, [0.1, 0.1]), (2, [-0.0, 0.0]), (3, [3.0, 4.0]), (4, [0.5, 0.5])]
    bad = [(5, None), (6, [1.0]), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("-inf"), 1.0]), (10, []), (11, [1e30, 0.0])]
    schema = "vec_id long, embedding array<double>, x int, dots string"

    def cluster(rows, clusters):
        df = spark.createDataFrame([(*r, 0, "") for r in rows], schema)
        return sorted((tuple(r) for r in clustering.cluster_vectors(df, clusters=clusters, dimensions=2).collect()), key=str)

    assert cluster(good + bad, 3) == plain(good, 3)
    assert cluster(good, 20) == plain(good, 20)
    assert cluster(bad, 3) == []
