"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.sources.sinks import cut_lineage

EDGE_TYPE = "a bigint, b bigint"


class Forest:
    """Union-find over any hashable nodes; the smallest node stands for its tree."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        parent = self.parent
        root = node
        while (up := parent.get(root, root)) != root:
            root = up
        while node != root:
            parent[node], node = root, parent.get(node, node)
        return root

    def join(self, a: int, b: int) -> bool:
        """Put two trees together; false if they were one already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True

    def edges(self) -> list[tuple[int, int]]:
        return [(node, self.find(node)) for node in list(self.parent) if self.find(node) != node]


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*edges) if edges else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep as many edges as connect what these edges connect."""
    forest, seen = Forest(), 0
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
        if len(forest.parent) > 1_000_000:  # bounds the memory of a task
            yield edge_batch(forest.edges())
            forest = Forest()
    yield edge_batch(forest.edges())


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs under one other only, and that one under none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    places = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return places.where("above > 1 or (above = 1 and below = 1)").isEmpty()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge to another.

    ``edges`` has two bigint columns ``a`` and ``b``. Every task first drops
    edges that connect nothing new. Then nodes are hung under the smallest
    node in their reach, larger neighbours and smaller ones by turns, until
    all of a component hang under one. Each pass is written to the shared
    folder.
    """
    now = cut_lineage(spark, edges.where("a <> b").mapInArrow(_thin, EDGE_TYPE).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(now):
        # Larger neighbours go under the smallest neighbour.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        now = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then every node and its smaller neighbours go under the smallest of them.
        least = now.groupBy("a").agg(F.min("b").alias("low"))
        moved = now.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = cut_lineage(spark, least.select("a", F.col("low").alias("b")).union(moved).distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b"), F.col("b")).distinct())
