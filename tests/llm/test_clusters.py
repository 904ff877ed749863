"""Clusters against a plain computation on Python's whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from marketlens.llm import clusters, jobs


def plain(vectors, k, rounds, scale):
    """id -> (cluster, distance), and the centroids; ``vectors`` holds the ones to keep."""
    rows = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in vectors]
    start = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in rows:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for c, vs in zip(centroids, own)]
    return sorted(((i, *reversed(nearest(v))) for i, v in rows), key=str), centroids


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_equal_a_plain_computation(spark, partitions, monkeypatch):
    monkeypatch.setattr(clusters, "SLICE_VECTORS", 50)
    rng = np.random.default_rng(2)
    good = [(i, v) for i, v in enumerate(np.float32(rng.normal(0, 3, (300, 5))).tolist())]
    good += [(i, [1.5] * 5) for i in range(300, 420)] + [good[4], (None, good[7][1]), (500, [-0.0, 1e6, -1e6, 0.25, 0.5])]
    bad = [(600, None), (601, []), (602, [1.0] * 4), (603, [1.0] * 6), (604, [1.0, None, 1.0, 1.0, 1.0]), (605, [math.nan] * 5), (606, [0.0, 0.0, 0.0, 0.0, -math.inf])]
    rows = [(i, v, 9, "x") for i, v in good + bad]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, id string").repartition(partitions)
    found, centroids = clusters.clustered(df, k=6, dims=5, scale=8)
    expected, centres = plain(good, 6, 3, 8)
    assert centroids.tolist() == centres
    assert sorted(map(tuple, found.collect()), key=str) == expected


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found, centroids = clusters.clustered(df, dims=2)
    assert len(centroids) == 2 and {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    found, centroids = clusters.clustered(df.where("false"), dims=2)
    assert len(centroids) == 0 and found.count() == 0
    with pytest.raises(Exception, match="would not fit"):
        clusters.clustered(spark.createDataFrame([(1, [1e300, 0.0])], df.schema), dims=2)


def test_vector_clusters(spark, odd):
    rows = jobs.vector_clusters(spark, odd).collect()
    data = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    expected, centres = plain([(i, v) for i, v in data if v is not None and len(v) == 64 and None not in v and all(map(math.isfinite, v))], 16, 3, 64)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == expected
    for r in rows:
        assert r.inertia == sum(d for *_, d in expected) and r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
