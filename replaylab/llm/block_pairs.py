"""Comparing the members of each group with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_chunks(members: DataFrame, max_members: int, max_size: int | None = None, least: int = 1) -> DataFrame:
    """Adds ``chunks``, the number of chunks that each group is cut into, so that none is too large.

    ``members`` has ``grp`` and, with ``max_size``, ``size`` (both bigint). A
    chunk holds about ``max_members`` members whose sizes add up to about
    ``max_size``. Groups with fewer than ``least`` members are left out.
    """
    chunks = F.ceil(F.count("*") / max_members)
    if max_size:
        chunks = F.greatest(chunks, F.ceil(F.sum("size") / max_size))
    sizes = members.groupBy("grp").agg(chunks.cast("int").alias("chunks"), F.count("*").alias("n")).where(F.col("n") >= least)
    return members.join(sizes.select("grp", "chunks"), "grp")


def compare_chunks(members: DataFrame, compare: Callable[[list, list | None], pa.RecordBatch], schema: str, together: int = 1) -> DataFrame:
    """Run ``compare`` so that any two members of a group meet exactly once.

    ``members`` has ``grp``, ``id``, ``chunks`` and ``data`` (binary). Every
    two chunks of a group meet in a task of their own, so no task holds a
    whole large group. ``compare`` gets a chunk as a list of (id, data, grp)
    and a second one, or None when the members of the first are to be compared
    with each other. Groups that were not cut come several at a time, until
    they have ``together`` members or more; only members with the same ``grp``
    are then to be compared.
    """
    chunk = F.pmod(F.xxhash64("id", F.lit(7)), F.col("chunks")).cast("int")
    spread = (members.withColumn("own", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, ([], [])

        def done() -> pa.RecordBatch:
            return compare(held[0], None if key[1] == key[2] else held[1])

        for batch in batches:
            for grp, low, high, own, member, data in zip(*(x.to_pylist() for x in batch.columns)):
                if (grp, low, high) != key:
                    if key and (len(held[0]) >= together or grp == key[0] or key[1] != key[2] or low != high):
                        yield done()
                        held = ([], [])
                    key = (grp, low, high)
                held[own != low].append((member, data, grp))
        if key:
            yield done()

    return spread.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high").mapInArrow(run, schema)
