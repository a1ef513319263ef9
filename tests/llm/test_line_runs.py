"""Dropping common lines against a plain version, over few and many batches."""

from __future__ import annotations

import hashlib
import random

import pytest

from replaylab.llm.line_runs import BLANKS, CAPITALS, SMALL, drop_common_lines

LONG = "a line that is long enough to count as one"
TEXT = "doc_id bigint, text string, lang string"


def expected(rows: list[tuple], min_chars: int, min_docs: int) -> list[tuple]:
    lower = str.maketrans(CAPITALS, SMALL)
    holders: dict[str, set[int]] = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            holders.setdefault(line.strip(BLANKS).translate(lower), set()).add(doc_id)
    result = []
    for doc_id, text, lang in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(BLANKS).translate(lower) for line in lines]
        kept = [line for line, key in zip(lines, keys) if doc_id is None or len(key) < min_chars
                or len(holders[key]) < min_docs or max(holders[key]) == doc_id]
        result.append((doc_id, "\n".join(kept), lang, len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def made_up_rows() -> list[tuple]:
    """Texts put together for this test from few lines, with odd ones among them."""
    pick = random.Random(5)
    lines = [f"{LONG}, number {i}" for i in range(12)] + ["short", "", " \t", "É" * 41, "é" * 41, "x" * 39, "  " + "x" * 39]
    rows: list[tuple] = [(i, "\n".join(pick.choices(lines, k=pick.randint(1, 9))), "en") for i in range(60)]
    rows += [(i, f"\t{LONG.upper()} \r\nonly here {i} {LONG}", None) for i in range(100, 140)]
    rows += [(200, None, "en"), (201, "", "en"), (202, "\n", "en"), (203, "word " * 200_000 + f"\n{LONG}\n" * 300, "de"), (None, LONG, "en")]
    return rows + rows[:3] + [(7, LONG, "another text of this id")]


@pytest.mark.parametrize("batches", [1, 6, 10])
def test_common_lines_stay_in_the_last_document(spark, batches):
    rows = made_up_rows()
    found = drop_common_lines(spark.createDataFrame(rows, TEXT).repartition(5), batches=batches)
    assert found.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, 40, 5)


def test_no_documents(spark):
    assert drop_common_lines(spark.createDataFrame([], TEXT)).collect() == []


def test_columns_named_like_added_or_inner_ones(spark):
    docs = spark.createDataFrame([(i, f"{LONG}\n{i}", i, "kept", "x", "y") for i in range(5)],
                                 "doc_id int, text string, n_lines int, dropped string, hash string, doc string")
    rows = sorted(map(tuple, drop_common_lines(docs).collect()))
    assert rows == [(i, f"{i}" if i < 4 else f"{LONG}\n4", 2, "kept", "x", "y", int(i < 4)) for i in range(5)]


def test_digest_columns(spark, tmp_path):
    from replaylab.llm.queries import lines_once

    rows = made_up_rows()
    spark.createDataFrame(rows, TEXT).write.parquet(str(tmp_path / "documents.parquet"))
    digests = sorted(((d, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, text, _, n, gone in expected(rows, 40, 5)), key=repr)
    assert sorted(map(tuple, lines_once(spark, str(tmp_path)).collect()), key=repr) == digests
