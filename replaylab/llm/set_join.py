"""Joining texts whose sets of word n-grams (shingles) are alike, by prefix trees.

Shingles are ordered by their 64-bit keys, so each text is a sorted set.

Candidates: sets of similar size are cut into parts by the range of their
mixed keys, and texts meet where a part is the same. Two sets above the
similarity limit differ in so few shingles that many parts are the same; so
many parts are used that a pair is missed less than once in a million.

Comparison: the sets that may belong together are stored in a prefix tree.
Going down the tree with a set, the overlap with a shared beginning is
counted once for all sets below it, and a branch is left as soon as the
shingles still to come can't reach the limit, or if all its sets are linked
to the set already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.arrow_text import byte_slices, unspaced_bytes, words
from replaylab.llm.block_pairs import compare_chunks, plan_chunks
from replaylab.llm.components import EDGE_TYPE, Forest, components, edge_batch
from replaylab.llm.pieces import scatter_bits
from replaylab.sources.sinks import cut_lineage

MAX_MEMBERS, MAX_SHINGLES = 1_000, 4_000_000
BATCH_EDGES = 100_000
FILTER_BITS = 1 << 26
SAME_PARTS = 14


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle keys of joined texts, and where each text's keys begin.

    A text of fewer than ``n`` words has all of them as its only shingle.
    """
    _, _, keys, firsts = words(data, offsets, unspaced_bytes())
    counts = np.diff(firsts)
    texts = np.repeat(np.arange(len(counts)), counts)
    with np.errstate(over="ignore"):
        mixed = [scatter_bits(keys + np.uint64(2 * i + 1)) for i in range(n)]
        whole = np.arange(len(keys)) + n <= firsts[1:][texts] if len(keys) else np.empty(0, bool)
        at = np.flatnonzero(whole)
        made = [scatter_bits(sum((mixed[i][at + i] for i in range(1, n)), mixed[0][at]))]
        owners = [texts[at]]
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            total = np.array([sum(int(mixed[i][firsts[t] + i]) for i in range(counts[t])) + int(counts[t]) & (1 << 64) - 1
                              for t in short], np.uint64)
            made.append(scatter_bits(total))
            owners.append(short)
    shingles, owner = np.concatenate(made), np.concatenate(owners)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


@lru_cache(maxsize=4)
def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lowest set size of each band; sets that can be linked lie in one band or in neighbouring ones."""
    lows = [1]
    while lows[-1] < largest:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 // percent)))
    return np.array(lows)


@lru_cache(maxsize=4)
def part_plan(percent: int) -> np.ndarray:
    """For the sets of each band: cells to cut them into, cells that are used, and how often it is done anew.

    A pair at the limit differs in a known number of shingles, so the chance
    is known that a cell is the same in both and holds two shingles or more.
    Enough cells are used to expect ``SAME_PARTS`` such cells.
    """
    plan = []
    lows = size_bands(percent)
    for low, above in zip(lows.tolist(), lows[1:].tolist()):
        most = (above - 1) * (100 - percent) // percent
        if not most:
            plan.append((1, 0, 0))  # sets this small are linked only if they are equal
            continue
        cells = np.arange(2, max(3, most * 3 // 4) + 1) if most < 100 else np.array([most * 3 // 4])
        filled = low / cells
        chance = (1 - 1 / cells) ** most * (1 - np.exp(-filled) * (1 + filled))
        best = int(np.argmax(chance))
        total = SAME_PARTS / chance[best]
        times = int(np.ceil(total / cells[best]))
        plan.append((int(cells[best]), int(np.ceil(total / times)), times))
    return np.array(plan)


def part_keys(shingles: np.ndarray, firsts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of parts of each set, and the set of each key.

    A set is cut up for its own band and, if it may be the larger of a pair,
    for the band below.
    """
    lows, plan = size_bands(percent), part_plan(percent)
    sizes = np.diff(firsts)
    band = np.searchsorted(lows, sizes, "right") - 1
    lower = np.flatnonzero((band > 0) & (sizes * percent <= (lows[band] - 1) * 100))
    sets = np.concatenate([np.flatnonzero(sizes > 0), lower])
    bands = np.concatenate([band[sizes > 0], band[lower] - 1])
    all_keys, all_sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for turn in range(int(plan[bands, 2].max(initial=0))):
        again = plan[bands, 2] > turn
        sets, bands = sets[again], bands[again]
        cells, used = plan[bands, 0].astype(np.uint64), plan[bands, 1]
        total = np.concatenate([[0], np.cumsum(sizes[sets])])
        owner = np.repeat(np.arange(len(sets)), sizes[sets])
        own = shingles[np.repeat(firsts[:-1][sets] - total[:-1], sizes[sets]) + np.arange(total[-1])]
        with np.errstate(over="ignore"):
            own = scatter_bits(own + np.uint64(turn))
            place = ((own >> np.uint64(32)) * cells[owner] >> np.uint64(32)).astype(np.int64)
            taken = place < used[owner]
            own, cell = own[taken], (owner[taken] << 32) + place[taken]
            order = np.argsort(cell, kind="stable")
            own, cell = own[order], cell[order]
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.empty(0, np.int64)
            full = np.diff(np.append(starts, len(cell))) > 1
            if not full.any():
                continue
            cell = cell[starts[full]]
            label = (bands[cell >> 32] * 64 + turn << 32) + (cell & 0xFFFFFFFF) + 1
            all_keys.append(scatter_bits(np.add.reduceat(own, starts)[full] + scatter_bits(label.astype(np.uint64))))
            all_sets.append(sets[cell >> 32])
    return np.concatenate(all_keys), np.concatenate(all_sets)


def set_keys(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One key for each set (0 if it is empty)."""
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scatter_bits(shingles + np.uint64(77)))])
        sizes = np.diff(firsts)
        return np.where(sizes > 0, scatter_bits(sums[firsts[1:]] - sums[firsts[:-1]] + sizes.astype(np.uint64)), 0).view(np.int64)


def meet(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets with equal part keys: pairs of each with the first of its key, and one set for every key."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = sets[new][np.cumsum(new) - 1]
    linked = first != sets
    return sets[linked], first[linked], keys[new], sets[new]


def _edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.empty((0, 2), np.int64)
    return pairs[:, 0], pairs[:, 1]


@dataclass(eq=False)
class Node:
    """A run of shingles that all sets below share; ``member`` ends here."""

    run: np.ndarray
    least: int
    most: int
    sample: int
    member: int | None = None
    mixed: bool = False
    below: dict[int, Node] = field(default_factory=dict)


class PrefixTree:
    """Sorted sets by their shared beginnings; links a set to those that are alike."""

    def __init__(self, percent: int, forest: Forest):
        self.percent, self.forest = percent, forest
        self.root = Node(np.empty(0, np.uint64), 1 << 60, 0, 0, mixed=True)

    def _one_class(self, node: Node) -> bool:
        """Whether all sets below are known to be linked."""
        if node.mixed:
            find = self.forest.find
            top = find(node.sample)
            node.mixed = any(x.mixed or find(x.sample) != top for x in node.below.values()) or (
                node.member is not None and find(node.member) != top)
        return not node.mixed

    def link(self, name: int, own: np.ndarray) -> None:
        """Join ``name`` with every stored set that is alike."""
        find, percent, size = self.forest.find, self.percent, len(own)
        # A node with what went before it: the shared shingles, all shingles, and those of ``own`` passed over.
        stack = [(x, 0, 0) for x in self.root.below.values()]
        while stack:
            node, shared, depth = stack.pop()
            if find(node.sample) == find(name) and self._one_class(node):
                continue
            places = np.searchsorted(own, node.run)
            shared += int((own[np.minimum(places, size - 1)] == node.run).sum())
            depth += len(node.run)
            passed = int(np.searchsorted(own, node.run[-1], "right"))
            # What is still to come on either side bounds the overlap.
            coming = size - passed
            if (100 + percent) * (shared + min(coming, node.most - depth)) < percent * (size + node.least):
                continue
            if (100 + percent) * (node.most - depth + shared) < percent * (size + node.most):
                continue
            if node.member is not None and (100 + percent) * shared >= percent * (size + depth):
                self.forest.join(name, node.member)
            stack.extend((x, shared, depth) for x in node.below.values())

    def add(self, name: int, own: np.ndarray) -> None:
        node, at, size = self.root, 0, len(own)
        while True:
            node.least, node.most, node.mixed = min(node.least, size), max(node.most, size), True
            if at == size:
                if node.member is None:
                    node.member = name
                else:
                    self.forest.join(name, node.member)
                return
            child = node.below.get(int(own[at]))
            if child is None:
                node.below[int(own[at])] = Node(own[at:], size, size, name, name)
                return
            length = min(len(child.run), size - at)
            differs = np.flatnonzero(child.run[:length] != own[at:at + length])
            same = int(differs[0]) if len(differs) else length
            if same < len(child.run):
                upper = Node(child.run[:same], child.least, child.most, child.sample, below={int(child.run[same]): child})
                child.run = child.run[same:]
                node.below[int(own[at])] = child = upper
            node, at = child, at + same


def _link_sets(percent: int):
    def compare(left: list, right: list | None) -> pa.RecordBatch:
        forest = Forest()
        tree = PrefixTree(percent, forest)
        sets = lambda rows: sorted(((len(x), name, np.frombuffer(x, np.uint64)) for name, x, _ in rows), key=lambda x: x[:2])
        for _, name, own in sets(left):
            if right is None:
                tree.link(name, own)
            tree.add(name, own)
        for _, name, own in sets(right or []):
            tree.link(name, own)
        return edge_batch(forest.edges())

    return compare


def likely_members(rows: DataFrame, members: DataFrame, key: str, inside: bool = True) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``members``, so that fewer are moved by a join.

    With ``inside=False`` the others: rows that are surely not in it. The
    members set bits in a bitmap of fixed size, ``FILTER_BITS``, which is all
    that reaches the tasks however many members there are.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    part, place = F.shiftright(bit, 15), bit.bitwiseAND(F.lit(32_767))
    bitmap = members.groupBy(part.alias("bit_part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    octet = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (place % 8).cast("int") + 1)
    found = F.coalesce(octet.bitwiseAND(mask) != 0, F.lit(False))
    marked = rows.withColumn("bit_part", part).join(F.broadcast(bitmap), "bit_part", "left")
    return marked.where(found if inside else ~found).select(rows.columns)


def _edge_batches(a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(a), BATCH_EDGES):
        yield pa.RecordBatch.from_arrays([pa.array(a[at:at + BATCH_EDGES]), pa.array(b[at:at + BATCH_EDGES])], ["a", "b"])


PART_TYPES = [pa.int32(), pa.binary(), pa.binary()]
PARTS = ["doc_id", "n_shingles", "set_key", "bucket", "part_keys", "part_sets"]
FOUND_TYPE = "doc_id bigint, n_shingles bigint, set_key bigint, bucket int, part_keys binary, part_sets binary"


def similar_texts(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of ``words_each``-word shingles are alike.

    Two texts link when their sets have at least ``percent`` per cent of
    their union in common; a group is what links connect. Words are parted by
    white space, and A-Z is lower-cased. Returns ``doc_id``, ``n_shingles``
    (size of the set) and ``component_id`` (smallest ``doc_id`` of the
    group) for every row of ``docs``. A null text, or one without words, has
    an empty set and links with nothing. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(1)):
                shingles, firsts = shingle_sets(data, offsets, words_each)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(firsts) - 1), pa.array(np.diff(firsts)), pa.array(set_keys(shingles, firsts))],
                    ["doc_id", "n_shingles", "set_key"])

    rows = cut_lineage(spark, texts.mapInArrow(name_sets, "doc_id bigint, n_shingles bigint, set_key bigint"), "sets")
    candidates = components(spark, _candidate_edges(texts, words_each, percent)).withColumnsRenamed({"node": "set_key", "component": "grp"})

    # One text stands for all that have the same set.
    distinct = rows.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    wanted = cut_lineage(spark, plan_chunks(distinct.join(candidates, "set_key"), MAX_MEMBERS, MAX_SHINGLES).select(
        "doc_id", "grp", "set_key", "chunks"), "candidates")

    def make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(3)):
                shingles, firsts = shingle_sets(data, offsets, words_each)
                own = [shingles[x:y].tobytes() for x, y in zip(firsts, firsts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(row, len(own)) for x in batch.columns[:3]), pa.array(set_keys(shingles, firsts)), pa.array(own, pa.binary())],
                    ["grp", "set_key", "chunks", "id", "data"])

    # Where a doc_id is repeated with another text, the set tells which one is meant.
    sets = likely_members(texts, wanted, "doc_id").join(wanted, "doc_id").select("grp", "set_key", "chunks", "text").mapInArrow(
        make_sets, "grp bigint, set_key bigint, chunks int, id bigint, data binary").where("id = set_key")
    linked = components(spark, compare_chunks(sets, _link_sets(percent), EDGE_TYPE)).withColumnsRenamed({"node": "set_key", "component": "grp"})

    # Empty sets are alone; texts with the same set are together even if it is like no other.
    grouped = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("low")).join(linked, "set_key", "left")
    lowest = grouped.groupBy(F.coalesce("grp", "set_key").alias("grp")).agg(F.min("low").alias("component_id"))
    named = grouped.select("set_key", F.coalesce("grp", "set_key").alias("grp")).join(lowest, "grp").select("set_key", "component_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _candidate_edges(texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Edges between the keys of sets that have a part in common, as many as connect them.

    The parts of many texts travel together: one row holds those of a batch
    that go to the same bucket.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for _, data, offsets in byte_slices(batch.column(0)):
                shingles, firsts = shingle_sets(data, offsets, words_each)
                own_keys, own_sets = part_keys(shingles, firsts, percent)
                keys.append(own_keys)
                sets.append(set_keys(shingles, firsts)[own_sets])
            # Sets that meet within the batch are linked here, and one of them is sent on for each part.
            a, b, keys, sets = meet(np.concatenate(keys), np.concatenate(sets))
            a, b = _edges(a, b)
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(i, keys[order[x:y]].tobytes(), sets[order[x:y]].tobytes()) for i, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
            # Links have negative buckets, also spread over all tasks.
            rows.append((-1 - (int(a[0]) % buckets if len(a) else 0), a.tobytes(), b.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "keys", "sets"])

    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            for bucket, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    yield from _edge_batches(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64))
                else:
                    keys.append(np.frombuffer(x, np.uint64))
                    sets.append(np.frombuffer(y, np.int64))
        a, b, _, _ = meet(np.concatenate(keys), np.concatenate(sets))
        yield from _edge_batches(*_edges(a, b))

    return texts.select("text").mapInArrow(find_parts, "bucket int, keys binary, sets binary").repartition(
        buckets, "bucket").mapInArrow(join_parts, EDGE_TYPE)


def keep_lowest(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group of ``similar_texts``, that with the smallest ``doc_id``; repeated rows stay once.

    Only documents that may have to go are moved between tasks.
    """
    known = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("low"))
    doubtful = cut_lineage(docs.sparkSession, known.where("n > 1 or low <> doc_id").select(
        "doc_id", (F.col("low") == F.col("doc_id")).alias("stays")), "doubtful")
    settled = likely_members(docs, doubtful, "doc_id", inside=False)
    checked = likely_members(docs, doubtful, "doc_id").join(doubtful, "doc_id", "left").where("coalesce(stays, true)")
    return settled.union(checked.dropDuplicates(["doc_id", "text"]).select(docs.columns))


