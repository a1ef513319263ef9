"""Clustering against plain k-means in Python's own integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from replaylab.llm import centroids as C

VECTOR = "vec_id bigint, embedding array<float>, cluster string"


def plain_k_means(rows: list[tuple], size: int, clusters: int, rounds: int) -> tuple[list, list]:
    points = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(64 * x) < 2**26 for x in v)]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centers = [p[1] for p in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centers[j] = [sum(column) // len(members) for column in zip(*members)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in points), key=repr), centers


def made_up_vectors(size: int, spread: float) -> list[tuple]:
    """Vectors around a few centres, made for this test, with ties, repeated rows and unusable ones."""
    pick = random.Random(size)
    middles = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(9)]
    rows: list[tuple] = [(i, [float(np.float32(x + pick.gauss(0, spread))) for x in pick.choice(middles)], "a") for i in range(600)]
    rows += [(1000 + i, [float(i % 2)] + [0.0] * (size - 1), "b") for i in range(40)]
    rows += [(2000, None, ""), (2001, [], ""), (2002, [1.0] * (size + 1), ""), (2003, [None] + [1.0] * (size - 1), ""),
             (2004, [math.nan] * size, ""), (2005, [math.inf] * size, ""), (2006, [3e38] * size, ""), (None, [0.5] * size, "")]
    return rows + rows[:20]


@pytest.mark.parametrize("size,clusters,spread", [(64, 16, 0.05), (5, 7, 1.0), (3, 1, 0.3), (2, 12, 0.01)])
def test_same_as_plain_k_means(spark, size, clusters, spread):
    rows = made_up_vectors(size, spread)
    members, centers = plain_k_means(rows, size, clusters, 3)
    found = C.cluster_vectors(spark.createDataFrame(rows, VECTOR).repartition(3), size=size, clusters=clusters)
    assert sorted(map(tuple, found.members.collect()), key=repr) == members
    table = sorted(found.clusters.collect())
    assert [row.centroid for row in table] == centers
    assert [(row.size, row.inertia) for row in table] == [
        (sum(c == j for _, c, _ in members), sum(d for _, c, d in members if c == j)) for j in range(len(centers))]


def test_search_skips_only_what_cannot_win():
    pick = np.random.default_rng(3)
    centers = pick.integers(-9, 9, (20, 3))
    centers[7] = centers[2]
    points = pick.integers(-9, 9, (4000, 3))
    gaps = np.sqrt(np.stack([C.squares(centers, x) for x in centers]))
    first, second = pick.integers(0, 20, 4000), pick.integers(1, 20, 4000)
    second = (first + second) % 20
    for got, want in zip(C.search(points, centers, gaps, first, second), C.first_search(points, centers)):
        assert (got == want).all()


def test_no_or_few_vectors(spark):
    empty = C.cluster_vectors(spark.createDataFrame([(1, None, "")], VECTOR))
    assert empty.members.collect() == [] and empty.clusters.collect() == []
    few = C.cluster_vectors(spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], "")], VECTOR), size=2)
    assert sorted((r.vec_id, r.distance) for r in few.members.collect()) == [(1, 0), (2, 0)]
    assert few.clusters.count() == 2


def test_digest_columns(spark, tmp_path):
    from replaylab.llm.queries import vector_clusters

    rows = made_up_vectors(64, 0.1)
    spark.createDataFrame(rows, VECTOR).write.parquet(str(tmp_path / "embeddings.parquet"))
    members, centers = plain_k_means(rows, 64, 16, 3)
    total = sum(d for _, _, d in members)
    expected = [(i, c, d, sum(x for _, other, x in members if other == c), total,
                 hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for i, c, d in members]
    assert sorted(map(tuple, vector_clusters(spark, str(tmp_path)).collect()), key=repr) == expected
