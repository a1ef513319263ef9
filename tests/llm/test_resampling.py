"""Weighted drawing of documents against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from replaylab.llm import resampling as R

TEXT = "doc_id bigint, text string, rank string, n_words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None, shortest: int, longest: int) -> tuple[int, list[str]]:
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs: list[tuple], target: list[tuple], shortest: int = 1, longest: int = 1, buckets: int = 10_000) -> list[tuple]:
    def count(rows):
        counts = [0] * buckets
        for row in rows:
            for feature in features(row[1], shortest, longest)[1]:
                counts[zlib.crc32(feature.encode()) % buckets] += 1
        return counts

    s, t = count(docs), count(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    scored = []
    for doc_id, text, *_ in docs:
        n_words, found = features(text, shortest, longest)
        weight = sum(gains[zlib.crc32(x.encode()) % buckets] for x in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((x for x in scored if x[1] >= 20), key=lambda x: (-x[4], -1 if x[0] is None else x[0]))
    drawn = [(*x, i + 1) for i, x in enumerate(able[:10 * len(able) // 100])]
    rest = able[len(drawn):] + [x for x in scored if x[1] < 20]
    return sorted(drawn + [(*x, None) for x in rest], key=repr)


def made_up_texts(n: int) -> list[tuple]:
    """Random words, made up for this test, with odd texts and repeated rows."""
    pick = random.Random(n)
    words = ["Ölung", "THE", "the", "a1", "x" * 70, "ab", "straße", "42", "don't", "naïve"] + [f"w{i}" for i in range(50)]
    rows: list[tuple] = [(i, pick.choice([" ", ", ", "\n"]).join(pick.choices(words, k=pick.randint(0, 60))), "r", 1) for i in range(n)]
    rows += [(n + 1, None, "r", 1), (n + 2, "", "r", 1), (n + 3, "  ,", "r", 1), (n + 4, "w1 " * 300_000, "r", 1), (None, "w2 " * 30, "r", 1),
             (n + 5, "y" * 100_000, "r", 1)]
    return rows + rows[:9]


@pytest.mark.parametrize("shortest,longest", [(1, 1), (1, 3), (2, 2)])
def test_same_as_plain_draw(spark, shortest, longest):
    docs, target = made_up_texts(700), [(1, "the w1 w2 w3", "", 0), (2, "w4 the w5 Straße " * 9, "", 0), (3, None, "", 0)]
    found = R.resample(spark.createDataFrame(docs, TEXT).repartition(6), spark.createDataFrame(target, TEXT), shortest=shortest, longest=longest)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_draw(docs, target, shortest, longest)


def test_ranks_over_many_equal_scores(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice([5, 5, 5, 5, 6, pick.randint(0, 9)])) for i in range(9000)]
    ranked = R.top_ranks(spark.createDataFrame(rows, "doc_id bigint, score bigint").repartition(7), 4000, 9000, segments=16)
    best = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert sorted(map(tuple, ranked.where("rank is not null").collect()), key=lambda x: x[2]) == [
        (*x, i + 1) for i, x in enumerate(best[:4000])]
    assert ranked.count() == 9000


def test_segments_follow_the_order():
    splitters = np.array([(9, 4), (5, 1), (5, 7), (5, 7), (2, 0)])
    rows = [(10, 99), (9, 3), (9, 4), (9, 5), (5, 0), (5, 1), (5, 6), (5, 7), (5, 8), (3, 0), (2, 0), (1, 5)]
    scores, ids = np.array(rows).T
    assert R.segment_of(scores, ids, splitters).tolist() == [0, 0, 1, 1, 1, 2, 2, 4, 4, 4, 5, 5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXT)
    assert R.resample(none, none).collect() == []
    docs = made_up_texts(30)
    assert sorted(map(tuple, R.resample(spark.createDataFrame(docs, TEXT), none).collect()), key=repr) == plain_draw(docs, [])
