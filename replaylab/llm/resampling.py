"""Drawing documents so that their words are spread like those of a target text collection.

Words (or runs of words) are hashed into buckets. How much more frequent a
bucket is in the target than in the corpus is its gain; all gains fit in one
array, which scores each document by the mean gain of its words. Random noise
that depends on the id alone turns the highest scores into a weighted draw
without replacement.

The scores are ranked by parallel sorting with regular sampling: sorted runs
are sampled at regular steps, the samples give splitters, each segment between
two of them is sorted on its own, and the sizes of the segments before it say
where its ranks begin.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from replaylab.llm.arrow_text import alphanumeric_bytes, byte_slices, lower_table
from replaylab.sources.sinks import cut_lineage

LONG_WORD = 64
SAMPLES_PER_SEGMENT = 100


@lru_cache(maxsize=1)
def _crc_table() -> np.ndarray:
    """CRC-32's effect of one byte on the lowest byte of its state."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of each span of bytes, all spans advancing together."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    state, table = np.full(len(order), 0xFFFFFFFF, np.uint32), _crc_table()
    for i in range(min(LONG_WORD, int(sizes[0]) if len(sizes) else 0)):
        live = int(np.searchsorted(-sizes, -i))
        now = state[:live]
        state[:live] = table[(now ^ data[at[:live] + i]) & 255] ^ (now >> 8)
    state = ~state
    for i in range(int(np.searchsorted(-sizes, -LONG_WORD))):
        state[i] = zlib.crc32(data[at[i]:at[i] + sizes[i]].tobytes())
    found = np.empty_like(state)
    found[order] = state
    return found


def text_features(data: np.ndarray, offsets: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, ...]:
    """Words per text, and the text and CRC-32 of every run of ``shortest`` to ``longest`` consecutive words."""
    low = lower_table()[data]
    inside = alphanumeric_bytes()[low]
    inside = np.append(inside, False)
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    begin[cuts] = inside[cuts]
    starts = np.flatnonzero(begin)
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begin[1:])) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.bincount(text, minlength=len(offsets) - 1)
    if longest > 1:
        # Write the words anew with one blank after each, so that a run of words is one span.
        sizes = ends - starts
        new = np.concatenate([[0], np.cumsum(sizes + 1)])
        joined = np.full(new[-1], 32, np.uint8)
        joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = low[inside[:-1]]
        low, starts, ends = joined, new[:-1], new[1:] - 1
    texts, crcs = [], []
    for n in range(shortest, longest + 1):
        first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:]) if len(text) >= n else np.empty(0, np.int64)
        texts.append(text[first])
        crcs.append(span_crcs(low, starts[first], ends[first + n - 1]))
    return counts, np.concatenate(texts), np.concatenate(crcs)


def bucket_counts(texts: DataFrame, buckets: int, shortest: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column(0)):
                _, _, crcs = text_features(data, offsets, shortest, longest)
                total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_corpus + buckets) / ((s + 1) * (in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from the hash of seed and id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))


def score_texts(docs: DataFrame, gains: np.ndarray, shortest: int, longest: int) -> DataFrame:
    """Per document: words, features and ``weight``, the rounded-down mean gain of its features."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, sums = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, data, offsets in byte_slices(batch.column(1)):
                counts, texts, crcs = text_features(data, offsets, shortest, longest)
                here = slice(row, row + len(counts))
                words[here] = counts
                features[here] = np.bincount(texts, minlength=len(counts))
                np.add.at(sums[here], texts, gains[crcs % len(gains)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(sums // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def segment_of(scores: np.ndarray, ids: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many splitters (rows of score and id, best first) come before each row or equal it."""
    # Ranks run from high scores to low ones, and among equal scores from small ids to large ones.
    low = np.searchsorted(-splitters[:, 0], -scores, "left")
    high = np.searchsorted(-splitters[:, 0], -scores, "right")
    segment = low.copy()
    for at in np.unique(low[low < high]):
        rows = np.flatnonzero((low == at) & (low < high))
        segment[rows] += np.searchsorted(splitters[at:high[rows[0]], 1], ids[rows], "right")
    return segment


def top_ranks(rows: DataFrame, wanted: int, total: int, segments: int) -> DataFrame:
    """Add ``rank`` to ``rows`` (with ``score`` and ``doc_id``): 1 for the highest score, null beyond ``wanted``.

    ``total`` is the number of rows. ``segments`` is how many parts are sorted at once.
    """
    order = [F.desc("score"), F.asc("key")]
    runs = cut_lineage(rows.sparkSession, rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).sortWithinPartitions(*order), "runs")
    # A row's place in its run is in the lower 33 bits of this number.
    place = F.monotonically_increasing_id()
    step = max(1, total // (SAMPLES_PER_SEGMENT * segments))
    samples = runs.select("score", "key", place.alias("place")).where(F.pmod("place", F.lit(step)) == step // 2)
    found = sorted(samples.select("score", "key").collect(), key=lambda row: (-row.score, row.key))
    splitters = np.array(found[SAMPLES_PER_SEGMENT::SAMPLES_PER_SEGMENT], np.int64).reshape(-1, 2)

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = segment_of(np.array(batch.column("score")), np.array(batch.column("key")), splitters)
            yield batch.append_column("segment", pa.array(segment, pa.int64()))

    placed = cut_lineage(rows.sparkSession, runs.mapInArrow(place_rows, StructType([*runs.schema, StructField("segment", LongType())])), "segments")
    sizes = {row.segment: row["count"] for row in placed.groupBy("segment").count().collect()}
    before, starts = 0, []
    for segment in sorted(sizes):
        if before < wanted:
            starts.append((segment, before))
        before += sizes[segment]
    begins = rows.sparkSession.createDataFrame(starts, "segment bigint, before bigint")
    inside = Window.partitionBy("segment").orderBy(*order)
    ranked = placed.join(F.broadcast(begins), "segment").withColumn("rank", F.col("before") + F.row_number().over(inside))
    rest = placed.join(F.broadcast(begins), "segment", "left_anti").withColumn("rank", F.lit(None).cast("bigint"))
    names = [*rows.columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint").alias("rank")]
    return ranked.select(*names).union(rest.select(*names))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000,
             shortest: int = 1, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, those more like ``target`` with a higher chance.

    Features are all runs of ``shortest`` to ``longest`` words. Returns one row
    per document with ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 for the first drawn; null for those not drawn).
    Only documents with ``min_words`` words or more can be drawn; of equal
    scores the smaller ``doc_id`` comes first.

    A null text has no words, and no words weigh 0. Repeated rows are ranked
    one after the other; rows without a ``doc_id`` come before others of their
    score. Other columns are ignored. If there are no documents, the result is
    empty; an empty ``target`` favours rare words.
    """
    spark = docs.sparkSession
    gains = bucket_gains(*(bucket_counts(x, buckets, shortest, longest) for x in (docs, target)))
    scored = cut_lineage(spark, score_texts(docs, gains, shortest, longest).withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    drawn = top_ranks(able, percent * total // 100, total, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return drawn.union(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint")))
