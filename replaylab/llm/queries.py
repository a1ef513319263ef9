"""Jobs of ``(spark, folder)`` over the stored tables of texts, pages and vectors."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylab.llm import (
    bpe_tree, centroids, decontaminate, languages, licenses, line_runs, near_vectors, page_text, resampling, set_join, token_counts,
    token_files, url_rules)
from replaylab.llm.shipping import ship_library
from replaylab.sources.sinks import new_run_dir
from replaylab.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, for work that also runs Python on the executors."""
    ship_library(spark)
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: how many near-copies it has and which vector stands for its group."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the text of its article."""
    found = page_text.extract_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


# Allow and block rules for hosts (with their subdomains) and the start of paths.
SITE_RULES = [
    url_rules.Rule("allow", "org/"), url_rules.Rule("block", "example.org/es/"), url_rules.Rule("block", "example.org/en/1"),
    url_rules.Rule("allow", "com/fr/"), url_rules.Rule("block", "com/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, and by which rule."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(~held_out))
    predicted = languages.predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of documents that share nine tenths of their three-word shingles."""
    return set_join.similar_texts(read_table(spark, folder, "documents"), words_each=3, percent=90)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses that it names."""
    return licenses.license_summary(spark.read.parquet(table_path(folder, "documents")))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back, and list each document's place and checksum."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words belong to passages of test items, and of which items."""
    found = decontaminate.find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, x: total + x[1] - x[0])
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and list checksums of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe_tree.code_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its pre-tokens and its tokens under a unigram segmentation."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that five or more documents hold from all but the last of them; list counts and a checksum of what stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return line_runs.drop_common_lines(docs, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its cluster, with how close-knit that cluster and all of them are."""
    members, clusters = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), size=64, clusters=16, rounds=3)
    totals = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                             F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, weighted by how much their words are those of the benchmark."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
