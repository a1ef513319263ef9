"""Dropping lines that many documents repeat, with an index kept as levels of sorted runs.

The corpus comes in batches, those with the largest ids first. The index
holds, for each line seen so far, in how many documents it was found and which
of them keeps it. Each batch is counted on its own, merge-anti-joined with the
runs so far (lines that are already known to be common need no second entry),
and written as a new run. When a level holds several runs they are merged into
one run of the next level, so a batch never meets more than a few runs.

Lines are told apart by two 64-bit hashes. Everything runs in Spark's own
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.sources.sinks import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["hash", "check"]
COMMON_SHARE = 0.001


def line_key(line: Column) -> Column:
    """The line without blanks around it and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is much faster than translate() but also changes letters beyond ASCII.
    return F.when(F.octet_length(line) == F.length(line), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, SMALL))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Place and hashes of every line whose key has ``min_chars`` or more characters."""
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    key = line_key(F.col("line"))
    return lines.where(F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars).select(
        "doc_id", "version", "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"))


class LineIndex:
    """For each line the number of documents that hold it (``docs``) and the largest of their ids (``last``).

    Batches must not share documents. The counts of lines found in
    ``min_docs`` documents or more may be too low, but never below that limit.
    """

    def __init__(self, min_docs: int, runs_per_level: int = 3):
        self.min_docs, self.runs_per_level = min_docs, runs_per_level
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Count a batch's lines, leave out those that the runs settle, and add the rest as a run."""
        batch = lines.groupBy(*LINE).agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
        for run in sum(self.levels, []):
            settled = run.where(F.col("docs") >= self.min_docs).select(*LINE, F.col("last").alias("kept_in"))
            batch = batch.join(settled.hint("merge"), (batch.hash == settled.hash) & (batch.check == settled.check) & (
                settled.kept_in >= batch.last), "left_anti")
        self._store(batch, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(cut_lineage(rows.sparkSession, rows.sortWithinPartitions(*LINE), f"line_run_{level}"))
        if len(runs) == self.runs_per_level:
            self._store(self._merge(runs), level + 1)
            self.levels[level] = []

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*LINE).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def common(self) -> DataFrame:
        """The lines found in ``min_docs`` documents or more."""
        return self._merge(sum(self.levels, [])).where(F.col("docs") >= self.min_docs)


def _with_batches(lines: DataFrame, docs: DataFrame, batches: int) -> DataFrame:
    """Number the batches by ``doc_id``: 0 holds the largest ids, and all hold about as many documents."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx(F.col("doc_id").cast("bigint"), shares).alias("cuts")).first().cuts or []
    return lines.withColumn("batch", sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0)))


def _dropped(lines: DataFrame, common: DataFrame) -> DataFrame:
    """Per document, the places of its common lines, in order, unless it is the one that keeps them."""
    # No more than 1 / COMMON_SHARE lines can each make up that share of all lines, and this finds every one of them.
    # They are few enough to send to each task; the others are joined by hash.
    frequent = lines.freqItems(["hash"], COMMON_SHARE).first()[0]
    is_frequent = F.col("hash").isin(frequent)
    parts = [
        lines.where(is_frequent).join(F.broadcast(common.where(is_frequent)), LINE),
        lines.where(~is_frequent).join(common.where(~is_frequent), LINE),
    ]
    found = reduce(DataFrame.union, [x.where("doc_id < last").select("doc_id", "version", "position") for x in parts])
    return found.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("position")).alias("dropped"))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6) -> DataFrame:
    """Take lines out of ``text`` that many documents hold, except in the largest ``doc_id`` with the line.

    Lines are alike if they differ only in blanks around them and in the case
    of A-Z. A line of ``min_chars`` or more characters (blanks around it not
    counted) that ``min_docs`` or more documents hold goes, each time it
    stands in one of the others. All columns stay; ``n_lines`` (before
    dropping) and ``n_dropped`` are added, or replace columns of these names.

    A null text reads as an empty one, which is one empty line. Rows repeated
    whole, or that share a ``doc_id``, count as one document. Rows without a
    ``doc_id`` don't count and lose nothing.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col("doc_id").cast("bigint"), "text")
    lines = cut_lineage(spark, _with_batches(long_lines(ids, min_chars), ids, batches), "lines", by=["batch"])
    index = LineIndex(min_docs)
    for batch in range(batches):
        index.add(lines.where(F.col("batch") == batch))
    common = cut_lineage(spark, index.common(), "common_lines")

    whole = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("version"))
    dropped = _dropped(lines, common).withColumnRenamed("doc_id", "id")
    places = whole.join(dropped, ["id", "version"], "left").withColumn("lines", text_lines(F.col("doc.text")))
    # What stays are the stretches between one dropped line and the next.
    ends = places.withColumn("ends", F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines"))))
    stretches = F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda end, i: F.slice(
        "lines", end + 2, F.get("ends", i + 1) - end - 1))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
    added = {"text": kept, "n_lines": F.size("lines").cast("bigint"),
             "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint")}
    names = docs.columns + [name for name in added if name not in docs.columns]
    return ends.select(*[added.get(name, F.col("doc").getField(name)).alias(name) for name in names])
