"""A stored decision count table that new uploads are merged into.

The store is a folder of versions ``v=<n>``. Each version is one Parquet
table holding the whole state: the count rows (games and wins per seat,
land count and mulligan flags; ``source_file`` null) and the log of merged
uploads (one row per file; counts null). A merge reads the latest version
below the one it writes, drops uploads already in the log, adds the counts
of the rest key by key and writes the next version whole, so

* an upload is never counted twice, whatever the merge order or batches;
* a merge that is re-run with the same version number (for example a
  micro-batch replayed after a crash) rewrites the same result;
* a crash during a write leaves only a hidden temporary folder, which
  readers skip.

Every version holds at most one row per key (bounded) plus one per merged
upload, so merging costs the same whatever the size of the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

MERGE_KEYS = ["on_play", "lands", "player_mulligan", "opp_mulligan"]
COUNT_COLUMNS = [*MERGE_KEYS, "games", "wins"]

STORE_SCHEMA = StructType([
    StructField("on_play", IntegerType()),
    StructField("lands", IntegerType()),
    StructField("player_mulligan", BooleanType()),
    StructField("opp_mulligan", BooleanType()),
    StructField("games", LongType()),
    StructField("wins", LongType()),
    StructField("source_file", StringType()),
])


def _versions(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        with_version = StructType([*STORE_SCHEMA.fields, StructField("v", LongType())])
        return spark.read.schema(with_version).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, store: str, below: int | None = None) -> int | None:
    """Highest committed version number (below ``below`` when given), or None for an empty store."""
    versions = _versions(spark, store)
    if versions is None:
        return None
    if below is not None:
        versions = versions.where(F.col("v") < below)
    return versions.agg(F.max("v")).first()[0]


def read_state(spark: SparkSession, store: str, version: int | None) -> DataFrame:
    """The whole state at ``version``; empty when ``version`` is None."""
    if version is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(os.path.join(store, f"v={version}"))


def read_counts(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """Count rows of a version (the latest by default)."""
    version = latest_version(spark, store) if version is None else version
    return read_state(spark, store, version).where(F.col("source_file").isNull()).select(*COUNT_COLUMNS)


def merge_counts(spark: SparkSession, store: str, features: DataFrame, files: DataFrame,
                 version: int | None = None) -> int:
    """Merge the counts of ``files`` into the store and return the version written.

    ``features`` holds per-game rows (``source_file``, ``MERGE_KEYS``,
    ``won``) of the accepted uploads; ``files`` lists the uploads being
    merged (``source_file``), including any with no game rows. Uploads
    already in the log are skipped. ``version`` defaults to one above the
    latest.
    """
    if version is None:
        latest = latest_version(spark, store)
        version = 0 if latest is None else latest + 1
    previous = read_state(spark, store, latest_version(spark, store, below=version))
    done = previous.where(F.col("source_file").isNotNull()).select("source_file")
    new_files = files.select("source_file").distinct().join(done, "source_file", "left_anti")
    fresh = features.join(new_files, "source_file", "left_semi").groupBy(*MERGE_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
    )
    counts = (
        previous.where(F.col("source_file").isNull()).select(*COUNT_COLUMNS)
        .unionByName(fresh)
        .groupBy(*MERGE_KEYS)
        .agg(F.sum("games").cast("bigint").alias("games"), F.sum("wins").cast("bigint").alias("wins"))
        .withColumn("source_file", F.lit(None).cast("string"))
    )
    log = done.unionByName(new_files).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields if f.name != "source_file"],
        "source_file",
    )
    state = counts.unionByName(log)
    state.write.mode("overwrite").parquet(os.path.join(store, f"v={version}"))
    return version
