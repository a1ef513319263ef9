"""Telling the language of texts with error-correcting output codes.

Every language gets a codeword of bits. For each bit a linear classifier
over byte trigrams learns which languages have it set. A text gets the
language whose codeword is nearest to its predicted bits, where bits that
were learned well weigh more; a close runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.llm.arrow_text import byte_slices

FEATURES = 4_096
SAMPLE_ROWS = 2_000
SMOOTHING = 1e-3
UNSURE_BELOW = 0.6
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-cases A-Z and turns every other ASCII sign but letters into a blank."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the square roots of its hashed trigrams' shares: unit vectors, or zero for short texts."""
    n = len(offsets) - 1
    low = _letters()[data].astype(np.uint32)
    if len(low) < 3:
        return np.zeros((n, FEATURES), np.float32)
    codes = ((low[:-2] | low[1:-1] << 8 | low[2:] << 16) * np.uint32(2_654_435_761)) >> np.uint32(20)
    texts = np.repeat(np.arange(n), np.diff(offsets))
    whole = texts[:-2] == texts[2:]
    counts = np.bincount(texts[:-2][whole] * FEATURES + codes[whole], minlength=n * FEATURES).reshape(n, FEATURES)
    counts[:, _blanks()] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@lru_cache(maxsize=1)
def _blanks() -> int:
    """The feature of three blanks, which say nothing about a language."""
    return (0x202020 * 2_654_435_761 & 0xFFFFFFFF) >> 20


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language: all ways to part few languages, random parts of many."""
    if n <= 7:
        parts = np.arange(1, 1 << max(0, n - 1))
        return np.where(parts[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    return np.random.default_rng(n).choice([-1.0, 1.0], (n, int(np.ceil(12 * np.log2(n)))))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword for each text, and its share of the certainty (0 to 1)."""
        bits = features @ self.weights
        losses = np.maximum(0, 1 - bits[:, None, :] * self.codes[None]) @ self.trust if self.codes.shape[1] else np.zeros(
            (len(features), len(self.codes)))
        odds = np.exp(-8 * (losses - losses.min(axis=1, keepdims=True)))
        return losses.argmin(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def fit_model(features: np.ndarray, names: list[str]) -> LanguageModel:
    """Fit one regularised least-squares classifier per bit."""
    languages = sorted(set(names))
    codes = codewords(len(languages))
    wanted = codes[np.searchsorted(languages, names)]
    x = features.astype(np.float64)
    known = x @ x.T
    solved = np.linalg.solve(known + SMOOTHING * len(x) * np.eye(len(x)), wanted)
    right = ((known @ solved > 0) == (wanted > 0)).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, (x.T @ solved).astype(np.float32), trust / max(trust.sum(), 1e-9))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on about ``sample_rows`` rows, as many of each language as there are; None without labels.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a
    language or a letter are left out. The rows are picked by a hash of
    ``doc_id``. Whole texts are turned into features where they lie; only
    those of the picked rows reach the driver.
    """
    usable = labelled.where("lang is not null").where(has_letter(F.col("text")))
    sizes = labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("size"))
    each = -(-sample_rows // max(1, sizes.count()))
    # Only rows with low hashes are ranked, some more than needed, so that no task ranks a whole language.
    share = (F.xxhash64("doc_id") / F.lit(2.0 ** 64)) + 0.5
    low = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(share * F.col("size") <= 2 * each + 50)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (low.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= each).select("doc_id", "lang").distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column(1)):
                shares = trigram_shares(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(shares)), pa.array([x.tobytes() for x in shares], pa.binary())], ["lang", "features"])

    rows = usable.join(F.broadcast(picked), ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(
        features, "lang string, features binary").collect()
    if not rows:
        return None
    return fit_model(np.stack([np.frombuffer(x.features, np.float32) for x in rows]), [x.lang for x in rows])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, from whole texts alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model. Columns with these names are replaced.
    """
    added = {"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0), "ambiguous": has_letter(F.col("text"))}
    rows = docs.drop(*added).withColumns(added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            known = np.asarray(batch.column(batch.num_columns - 1).to_pylist(), bool)
            if model:
                for row, data, offsets in byte_slices(batch.column(batch.schema.get_field_index("text")), 1_000_000):
                    end = row + len(offsets) - 1
                    best, scores[row:end] = model.predict(trigram_shares(data, offsets))
                    names[row:end] = np.array(model.languages, object)[best]
            names[~known], scores[~known] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(names, pa.string()), pa.array(scores), pa.array(known & (scores < UNSURE_BELOW))],
                batch.schema.names)

    return rows.mapInArrow(predict, rows.schema)
