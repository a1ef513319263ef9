"""The jobs over stored tables: checksums against plain versions, repeated rows, and tables without rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import regex
import tiktoken
import tokenizers

from replaylab.llm import pieces, queries, token_counts

ITEM = "one two three four five six seven eight nine ten eleven"
# Made-up texts: one holds a test item, one is null, one is empty, and the last row is repeated.
TEXTS = {1: f"Before it all, {ITEM.upper()}. And after.", 2: None, 3: "", 4: "It's  über 漢字\n\nthen 12", 5: "say " * 500}
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
JOBS = [
    queries.near_vector_links, queries.page_texts, queries.url_verdicts, queries.document_languages, queries.similar_documents,
    queries.license_labels, queries.token_file_digests, queries.benchmark_leaks, queries.bpe_digests, queries.unigram_token_counts,
    queries.lines_once, queries.vector_clusters, queries.benchmark_like_documents]


def store(spark, path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.fixture
def folder(spark, tmp_path):
    rows = [(i, text, "en", "s", len(text or "")) for i, text in [*TEXTS.items(), (5, TEXTS[5])]]
    return store(spark, tmp_path, {"documents": rows, "benchmark": [(10, ITEM), (9, f"zero {ITEM}"), (8, None)]})


def digest(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_checksums_of_benchmark_leaks(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).collect()}
    split = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    assert found == {i: (len(split(text)), 11, 2, digest("10,9"), True) if i == 1 else (len(split(text)), 0, 0, digest(""), False)
                     for i, text in TEXTS.items()}


def test_checksums_of_token_ids(spark, folder):
    whole, start = tokenizers.Tokenizer.from_file(path_of("byte_bpe_50k.json")), 0
    rows = sorted(queries.token_file_digests(spark, folder).collect())
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 5, 5]
    for row in rows:
        ids = np.array([*whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_checksums_of_decoded_texts(spark, folder):
    with open(path_of("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = queries.bpe_digests(spark, folder).collect()
    assert len(rows) == 6
    for row in rows:
        ids = plain.encode_ordinary(TEXTS[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(TEXTS[row.doc_id] or ""))


def test_unigram_counts_of_whole_texts(spark, folder):
    scores = token_counts.rank_scores(path_of("byte_bpe_50k.tiktoken"))
    rows = queries.unigram_token_counts(spark, folder).collect()
    assert len(rows) == 6
    for row in rows:
        parts = regex.findall(pieces.SPLIT_PATTERN, TEXTS[row.doc_id] or "")
        assert tuple(row)[1:] == (len(parts), sum(token_counts.unigram_counts([x.encode() for x in parts], scores)))


def test_tables_without_rows_give_none(spark, tmp_path):
    empty = store(spark, tmp_path, {})
    assert {job.__name__: job(spark, empty).count() for job in JOBS} == {job.__name__: 0 for job in JOBS}
