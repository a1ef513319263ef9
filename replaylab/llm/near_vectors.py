"""Finding near-copies among embeddings by cross-polytope hashing.

A vector is rotated at random (signs are flipped and a fast Hadamard
transform applied, three times over); its hash is the axis it then lies
closest to. Several hashes make a bucket, and a vector also goes into the
buckets in which one hash is replaced by its second-best axis. Vectors that
meet in a bucket are compared by their exact cosine.

Longer vectors get more tables of buckets, so that about 2 in 100,000 pairs
with a cosine of 0.9 don't meet (estimated from random pairs of 8 to 1,024
dimensions). Closer pairs are missed less often, and lower limits miss more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.block_pairs import compare_chunks, plan_chunks
from replaylab.llm.components import EDGE_TYPE, Forest, components, edge_batch
from replaylab.llm.pieces import scatter_bits
from replaylab.sources.sinks import cut_lineage

HASHES = 3
MAX_MEMBERS = 2_000
TOGETHER = 200  # most buckets hold two or three vectors, so many are compared at once


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; their length is a power of two."""
    n, step = rows.shape[1], 1
    while step < n:
        pairs = rows.reshape(len(rows), n // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        step *= 2
    return rows


def table_count(size: int) -> int:
    """Tables for vectors of ``size`` dimensions, a power of two: 20 for 64, 26 for 128, 44 for 1,024."""
    doublings = size.bit_length() - 1
    return max(10, 4 * doublings - 4, 6 * doublings - 16)


@lru_cache(maxsize=4)
def _signs(size: int, tables: int, hashes: int) -> np.ndarray:
    return np.random.default_rng(size).choice([-1.0, 1.0], (tables, hashes, 3, size))


def bucket_keys(vectors: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """For each vector, the keys of its buckets: per table its own and one per second-best axis."""
    dims = vectors.shape[1]
    size = 1 << max(1, (dims - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :dims] = vectors
    keys = []
    for table, flips in enumerate(_signs(size, table_count(size), hashes)):
        best, second = [], []
        for rounds in flips:
            turned = padded
            for flip in rounds:
                turned = hadamard(turned * flip) / np.sqrt(size)
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            values = np.take_along_axis(turned, order, axis=1)
            swap = np.abs(values[:, 0]) < np.abs(values[:, 1])
            order[swap], values[swap] = order[swap][:, ::-1], values[swap][:, ::-1]
            axes = (2 * order + (values < 0)).astype(np.uint64)
            best.append(axes[:, 0])
            second.append(axes[:, 1])
        for changed in range(-1, hashes):
            key = np.full(len(vectors), table * 1_000_003 + dims, np.uint64)
            for i in range(hashes):
                key = scatter_bits(key + (second[i] if i == changed else best[i]) + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def unit_rows(data: list[bytes]) -> np.ndarray:
    """Unit vectors, in double precision, of the stored doubles."""
    rows = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def counted_rows(stored: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many rows have each stored vector, and the unit vectors; a count goes before each vector."""
    counts = np.array([np.frombuffer(x, np.int64, 1)[0] for x in stored])
    return counts, unit_rows([x[8:] for x in stored])


def _matrix(members: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, unit vectors and groups of those members whose stored vectors have ``length`` bytes."""
    ids, data, groups = zip(*(x for x in members if len(x[1]) == length))
    return np.array(ids), counted_rows(data)[1], np.array(groups)


def _join_linked(forest: Forest, ids: np.ndarray, other_ids: np.ndarray, linked: np.ndarray) -> None:
    """Join every two ids that ``linked`` (rows by columns) marks.

    Among many near-copies nearly all links are between vectors that are
    joined already. So each row and column is first joined by one link only,
    and then just the links between different trees are left.
    """
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return
    ids, other_ids, linked = ids[rows], other_ids[columns], linked[rows][:, columns]

    def join(some: np.ndarray, others: np.ndarray) -> None:
        for a, b in zip(some.tolist(), others.tolist()):
            forest.join(a, b)

    join(ids, other_ids[linked.argmax(axis=1)])
    join(ids[linked.argmax(axis=0)], other_ids)
    trees, other_trees = (np.array([forest.find(x) for x in some.tolist()]) for some in (ids, other_ids))
    i, j = np.nonzero(linked & (trees[:, None] != other_trees))
    join(ids[i], other_ids[j])


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes after their counts, with their buckets."""
    for batch in batches:
        lists = batch.column(3)
        data = [np.array(x, np.float64).tobytes() for x in lists.to_pylist()]
        buckets: list = [None] * len(data)
        lengths = np.array([len(x) for x in data], np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for row, keys in zip(rows.tolist(), bucket_keys(unit_rows([data[i] for i in rows])).tolist()):
                buckets[row] = keys
        data = [np.int64(n).tobytes() + x for n, x in zip(batch.column(1).to_pylist(), data)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(data, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            ["id", "copies", "lowest", "data", "buckets"])


def link_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Links between near-copies: adds ``n_links``, ``component_id`` and ``kept`` to ``vec_id``.

    ``n_links`` counts the other vectors with a cosine of ``min_cosine`` or
    more, ``component_id`` is the smallest ``vec_id`` that links reach, and
    ``kept`` marks it. Vectors that are null, empty or zero, or hold nulls or
    non-finite numbers, link with nothing; vectors of different lengths don't
    link. Rows repeated whole are one vector, each with its row in the result.
    Of pairs with a cosine of just 0.9, about 2 in 100,000 don't meet in a
    bucket; such a pair is missed unless other links connect it.
    """
    spark = vectors.sparkSession
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v")).withColumn(
        "id", F.when(usable, F.xxhash64("v")))

    # Exact copies are compared once and counted for each of their rows.
    known = rows.where("id is not null")
    copies = known.select("id", "vec_id").distinct().groupBy("id").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    distinct = copies.join(known.select("id", "v").dropDuplicates(["id"]), "id").select("id", "copies", "lowest", "v")
    stored = cut_lineage(spark, distinct.mapInArrow(
        _store, "id bigint, copies bigint, lowest bigint, data binary, buckets array<bigint>"), "vectors")

    # Each vector has one row here, so a bucket can only be repeated within its row.
    members = stored.select(F.explode(F.array_distinct("buckets")).alias("grp"), "id")
    in_buckets = plan_chunks(members, MAX_MEMBERS, least=2).join(stored.select("id", "data"), "id")

    def connect(left: list, right: list | None) -> pa.RecordBatch:
        forest = Forest()
        for length in {len(data) for _, data, _ in left}:  # the same within a group
            ids, a, own = _matrix(left, length)
            other_ids, b, other = _matrix(right, length) if right else (ids, a, own)
            for at in range(0, len(a), TOGETHER):
                rows = slice(at, at + TOGETHER)
                near = (a[rows] @ b.T >= min_cosine) & (own[rows, None] == other) & (ids[rows, None] != other_ids)
                _join_linked(forest, ids[rows], other_ids, near)
        return edge_batch(forest.edges())

    groups = cut_lineage(spark, components(spark, compare_chunks(in_buckets, connect, EDGE_TYPE, TOGETHER)), "groups")

    # Linked vectors are in one component, so counting within components misses none.
    def count(left: list, right: list | None) -> pa.RecordBatch:
        ids, data, _ = zip(*left)
        counts, a = counted_rows(data)
        if right is None:
            near = a @ a.T >= min_cosine
            np.fill_diagonal(near, False)
            return edge_batch(list(zip(ids, (near @ counts).tolist())))
        other_ids, other, _ = zip(*right)
        other_counts, b = counted_rows(other)
        near = a @ b.T >= min_cosine
        return edge_batch([*zip(ids, (near @ other_counts).tolist()), *zip(other_ids, (counts @ near).tolist())])

    named = groups.withColumnsRenamed({"node": "id", "component": "grp"})
    in_groups = plan_chunks(named, MAX_MEMBERS).join(stored.select("id", "data"), "id")
    links = compare_chunks(in_groups, count, EDGE_TYPE).groupBy(F.col("a").alias("id")).agg(F.sum("b").alias("others"))
    placed = stored.select("id", "copies", "lowest").join(groups.withColumnRenamed("node", "id"), "id", "left").join(
        links, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = placed.join(lowest, "component").select(
        "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "id").join(found, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), own.alias("component_id"),
        (F.col("vec_id") == own).alias("kept"))
