"""Exact k-means over vectors of integers, with Shallot's bounds and search.

Every vector remembers its centroid and the second-nearest one, with an upper
bound on the distance to the first and a lower bound on that to all others.
When the centroids have moved, the bounds are widened by their moves; as long
as they don't overlap, the vector stays where it is. Otherwise the search
starts from the closer of the two remembered centroids and goes through that
one's neighbours by distance. By the triangle inequality, neighbours beyond a
ball around the start can't come second; the ball shrinks with each better
centroid found. Distances that decide are compared as integers.

The vectors are stored with their bounds after each pass; the centroids, few
and of fixed size, are all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.sources.sinks import cut_lineage

POINT_TYPE = ("vec_id bigint, parts array<bigint>, cluster int, second int, upper double, lower double, distance bigint")
CLUSTER_TYPE = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
LARGEST_PART = 1 << 26
# Distances are rounded when a root is taken; bounds closer than this share of them don't decide.
ROUNDING = 1e-9


class Clusters(NamedTuple):
    """``members``: one row per vector; ``clusters``: one row per centroid."""

    members: DataFrame
    clusters: DataFrame


def squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of the points to one centroid, or of each to its own."""
    gap = points - centroid
    return np.einsum("ij,ij->i", gap, gap)


def first_search(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each point, and both squared distances, by trying all."""
    near = np.zeros(len(points), np.int64)
    best = squares(points, centroids[0])
    second, next_best = np.full(len(points), -1), np.full(len(points), np.iinfo(np.int64).max)
    for j in range(1, len(centroids)):
        take(np.arange(len(points)), j, squares(points, centroids[j]), near, best, second, next_best)
    return near, second, best, next_best


def take(rows: np.ndarray, j: int, found: np.ndarray, near: np.ndarray, best: np.ndarray, second: np.ndarray,
         next_best: np.ndarray) -> None:
    """Put centroid ``j``, at squared distances ``found``, in its place for ``rows``; of equal ones the smaller number wins."""
    first = (found < best[rows]) | ((found == best[rows]) & (j < near[rows]))
    a = rows[first]
    second[a], next_best[a] = near[a], best[a]
    near[a], best[a] = j, found[first]
    later = ~first & ((found < next_best[rows]) | ((found == next_best[rows]) & (j < second[rows])))
    second[rows[later]], next_best[rows[later]] = j, found[later]


def search(points: np.ndarray, centroids: np.ndarray, gaps: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same as ``first_search``, starting from two remembered centroids; ``gaps`` are distances between centroids."""
    near, second = near.copy(), second.copy()
    best, next_best = squares(points, centroids[near]), squares(points, centroids[second])
    swap = (next_best < best) | ((next_best == best) & (second < near))
    near[swap], second[swap] = second[swap], near[swap]
    best[swap], next_best[swap] = next_best[swap], best[swap]
    starts, others, reach = near.copy(), second.copy(), np.sqrt(best)
    for start in np.unique(starts):
        rows = np.flatnonzero(starts == start)
        for j in np.argsort(gaps[start], kind="stable"):
            rows = rows[gaps[start, j] <= (reach[rows] + np.sqrt(next_best[rows])) * (1 + ROUNDING)]
            if not len(rows):
                break
            if j != start:
                new = rows[others[rows] != j]
                take(new, j, squares(points[new], centroids[j]), near, best, second, next_best)
    return near, second, best, next_best


def assigner(centroids: np.ndarray, before: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A pass over stored points that moves them to their nearest centroids; ``before`` are the last pass's centroids."""
    gaps = np.sqrt(np.stack([squares(centroids, x) for x in centroids]))
    alone = len(centroids) == 1
    half_gap = np.full(len(centroids), np.inf) if alone else np.sort(gaps, axis=1)[:, 1] / 2
    moves = None if before is None else np.sqrt(squares(centroids, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if moves is None:
                near, second, best, next_best = first_search(points, centroids)
                upper, lower = np.sqrt(best), np.sqrt(next_best)
            else:
                near, second, upper, lower = (np.array(batch.column(i)) for i in range(2, 6))
                upper, lower = upper + moves[near], lower - moves.max()
                limit = np.maximum(lower, half_gap[near]) * (1 - ROUNDING)
                upper = np.where(upper < limit, upper, np.sqrt(squares(points, centroids[near])))
                open_rows = np.flatnonzero(upper >= limit)
                if len(open_rows) and not alone:
                    a, b, best, next_best = search(points[open_rows], centroids, gaps, near[open_rows], second[open_rows])
                    near[open_rows], second[open_rows] = a, b
                    upper[open_rows], lower[open_rows] = np.sqrt(best), np.sqrt(next_best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(near, pa.int32()), pa.array(second, pa.int32()), pa.array(upper),
                 pa.array(lower), pa.array(squares(points, centroids[near]))],
                ["vec_id", "parts", "cluster", "second", "upper", "lower", "distance"])
    return run


def usable_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors of ``size`` finite numbers, each multiplied by ``scale`` and rounded down to an integer."""
    values = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    fits = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST_PART))
    return values.where((F.size("v") == size) & fits).select(
        "vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("parts"))


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> Clusters:
    """Group vectors around centroids: k-means over integers, exact and the same on every run.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, in that order. In each round all vectors go to their
    nearest centroid (the smaller number, if two are as near), and each
    centroid with vectors becomes their rounded-down mean. At last the
    vectors are assigned once more.

    ``members`` has ``vec_id``, ``cluster`` and ``distance`` (squared) for each
    usable vector, repeated rows included; ``clusters`` has ``cluster``,
    ``centroid``, ``size`` and ``inertia`` (distances summed), also for empty
    clusters. Vectors that are null, have another length than ``size``, or
    hold a null, non-finite or huge number (2^26 or more when scaled) are left
    out. With fewer vectors than ``clusters``, each begins one. Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    points = usable_points(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(order, "parts").limit(clusters).collect()
    if not first:
        return Clusters(points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")),
                        spark.createDataFrame([], CLUSTER_TYPE))
    centroids, before = np.array([row.parts for row in first], np.int64), None
    blank = [F.lit(None).cast(kind).alias(name) for kind, name in (x.split()[::-1] for x in POINT_TYPE.split(", ")[2:])]
    stored = points.select("vec_id", "parts", *blank)
    for last in [False] * rounds + [True]:
        stored = cut_lineage(spark, stored.mapInArrow(assigner(centroids, before), POINT_TYPE), "points")
        sums = [F.sum(F.get("parts", F.lit(i))) for i in range(size)]
        totals = stored.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("inertia"), F.array(*([] if last else sums)).alias("sums")).collect()
        before = centroids.copy()
        if not last:
            for row in totals:
                centroids[row.cluster] = [total // row.size for total in row.sums]
    filled = {row.cluster: (row.size, row.inertia) for row in totals}
    table = [(i, x, *filled.get(i, (0, 0))) for i, x in enumerate(centroids.tolist())]
    return Clusters(stored.select("vec_id", "cluster", "distance"), spark.createDataFrame(table, CLUSTER_TYPE))
