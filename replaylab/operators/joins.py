"""Equi-joins that stay balanced when one key carries a large share of rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the left side would make one task read a third of the data.
``skew_safe_join`` splits such keys off:

1. Hot keys are found on a sample of the left side's key columns. The
   sample only picks keys; every row is still joined. At most ``max_hot``
   keys are split off (the most frequent ones); any other key takes the
   normal path, which is slower but still exact.
2. Rows of other keys take a plain shuffle join.
3. Rows of hot keys are spread over ``salts`` tasks by a salt on the left
   side, and the right side's rows of those keys are copied once per salt.
   The salt is a hash of the whole left row, so a task recomputed after a
   lost executor gives every row the same salt again (a row counter would
   not, once the input order changes).

The result is the same multiset of rows as ``left.join(right, keys)``.

Tables that are joined again and again can be stored for it instead:
``store_for_joining`` writes both in buckets by key, hot keys spread over all
buckets, and ``join_stored`` then joins them without moving a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# A key is hot when it is expected to hold at least this many left rows.
HOT_ROWS = 5_000_000
MAX_HOT = 1_000


def hot_keys(left: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS,
             fraction: float = SAMPLE_FRACTION, max_hot: int = MAX_HOT, seed: int = 17) -> list[tuple]:
    """Keys expected to hold at least ``hot_rows`` rows of ``left``, most frequent first."""
    threshold = max(1, int(hot_rows * fraction))
    sampled = left.select(*keys).sample(fraction=fraction, seed=seed).groupBy(*keys).count()
    rows = sampled.where(F.col("count") >= threshold).orderBy(F.desc("count")).limit(max_hot).collect()
    return [tuple(r[k] for k in keys) for r in rows]


def skew_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], salts: int | None = None,
                   hot_rows: int = HOT_ROWS, fraction: float = SAMPLE_FRACTION,
                   max_hot: int = MAX_HOT) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys``, splitting hot left keys.

    ``salts`` defaults to the session's shuffle partition count.
    """
    keys = list(keys)
    hot = hot_keys(left, keys, hot_rows=hot_rows, fraction=fraction, max_hot=max_hot)
    if not hot:
        return left.join(right, keys, "inner")
    spark = left.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_df = F.broadcast(spark.createDataFrame(hot, left.select(*keys).schema))

    cold = left.join(hot_df, keys, "left_anti").join(right.join(hot_df, keys, "left_anti"), keys, "inner")

    salted_left = left.join(hot_df, keys, "left_semi").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)))
    copied_right = right.join(hot_df, keys, "left_semi").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    hot_part = salted_left.join(copied_right, [*keys, "_salt"], "inner").drop("_salt")
    return cold.unionByName(hot_part)


def store_for_joining(left: DataFrame, right: DataFrame, keys: Sequence[str], names: tuple[str, str], folder: str, buckets: int) -> None:
    """Store both tables under ``folder``, in buckets by ``keys``, and enter them in the session's catalogue as ``names``.

    ``left`` should be a stored table, as its keys are counted first. Keys
    with more rows than an average bucket are hot; there are fewer of them
    than buckets. Their rows on the left are dealt over ``buckets`` parts, and
    those on the right are copied to each part.
    """
    counts = left.groupBy(*keys).count()
    hot = counts.where(F.col("count") * buckets > left.count()).select(*keys, F.lit(True).alias("hot"))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(*left.columns), F.lit(buckets)).cast("int")).otherwise(0)
    copies = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    for table, name, value in ((left, names[0], part), (right, names[1], F.explode(copies))):
        rows = table.join(F.broadcast(hot), list(keys), "left").select(*table.columns, value.alias("part"))
        # With one task for each bucket, each bucket is one file.
        rows.repartition(buckets, *keys, "part").write.bucketBy(buckets, *keys, "part").sortBy(*keys).option(
            "path", f"{folder}/{name}").saveAsTable(name)


def join_stored(spark: SparkSession, keys: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Inner join of two tables from ``store_for_joining``."""
    left, right = (spark.table(name) for name in names)
    return left.join(right, [*keys, "part"]).drop("part")
