"""The stages from raw documents to token ids, each on columns named like those that operators add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

ITEM = "one two three four five six seven eight nine ten eleven twelve"
OWN = ["score", "lang_pred", "stays", "bit_part", "n_words", "items", "hit_spans", "ids", "n_tokens", "document", "decoded"]


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents: two near-copies, one text without letters, one null, one with a benchmark item, and a repeated row."""
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(1, long, "en"), (2, f"{long} more", None), (3, "12 !", "en"), (4, None, "en"), (5, f"Before it all stand these words. {ITEM} " + "and so on " * 20, "en"),
            (6, "", "en"), (7, "Nothing like the others", "en"), (7, "Nothing like the others", "en")]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in OWN}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {"known_language": [1, 2, 5, 7, 7], "one_of_each_group": [1, 5, 7], "without_test_items": [1, 5, 7], "token_ids": [1, 5, 7]}
    for name, stage in P.STAGES:
        after = P.cut_lineage(spark, stage(spark, docs, folder), name)
        rows = after.collect()
        assert sorted(r.doc_id for r in rows) == kept[name]
        assert after.columns[:len(docs.columns)] == docs.columns
        assert all(r[column] == f"{column}{r.doc_id}" for r in rows for column in OWN)
        docs = after
    texts = {r.doc_id: r for r in rows}
    assert texts[5].text.startswith("Before it all stand these words. \n and so on") and texts[5].n_chars == len(texts[5].text)
    assert all(r.text_n_tokens == len(r.text_ids) > 0 for r in rows)


def test_whole_pipeline_on_no_documents(spark, folder, tmp_path):
    empty = tmp_path / "empty"
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert P.run(spark, str(empty)).collect() == []
