"""License notices against a plain version of the same rules, on made-up texts with overlapping and very many notices."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from replaylab.llm import licenses

PARTS = ["MIT License", "released under the", "GNU Lesser General Public License", "Apache License, version 2.0", "CC BY-SA 4.0", "cc  by",
         "GNU\nGeneral Public License", "all rights reserved", "the", "river", "(BSD)", "SPDX-License-Identifier: MIT", "submit licenses", "licence", "é"]


def plain_notices(text: str) -> list[tuple]:
    """Every rule tried on the whole text, every two detections compared."""
    text, found = text.lower(), []
    for by_word in licenses.signature_rules().values():
        for rules in by_word.values():
            for rule in rules:
                found += [(rule["label"], x.start(), x.end(), rule["priority"]) for x in re.finditer(rule["regex"], text, re.ASCII)]
    covers = lambda y, x: y[1] <= x[1] and y[2] >= x[2] and (y[3] > x[3] or (y[3] == x[3] and y[2] - y[1] > x[2] - x[1]))
    return sorted(x for x in found if not any(covers(y, x) for y in found))


def test_notices_equal_trying_every_rule(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(150)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in licenses.scan_licenses(frame).collect():
        assert sorted(tuple(x)[:4] for x in row.notices or []) == plain_notices(row.text), row.text
        phrases = [(label, x.start(), x.end()) for phrase, label in licenses.PHRASES.items()
                   for x in re.finditer(licenses.phrase_regex(phrase), row.text.lower())]
        assert sorted(map(tuple, row.phrases or [])) == sorted(phrases)


def test_texts_full_of_notices_take_time_in_proportion(spark):
    many = 20_000
    frame = spark.createDataFrame([(1, "MIT License, " * many)], "doc_id bigint, text string")
    licenses.license_summary(frame.where("doc_id = 0")).collect()
    start = time.perf_counter()
    row = licenses.license_summary(frame).first()
    assert time.perf_counter() - start < 10
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (2 * many, many, 0, 2 * many - 2, "mit")
    assert licenses.scan_licenses(frame).select(F.size("notices")).first()[0] == many
