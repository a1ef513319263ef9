"""From raw documents to token ids: four stages, each on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.llm import bpe_tree, decontaminate, languages, set_join
from replaylab.llm.queries import tokenizer_file
from replaylab.llm.shipping import ship_library
from replaylab.sources.sinks import cut_lineage
from replaylab.sources.tables import table_path


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``lang``, and all columns but the text in one, so that none meets a name of an operator's own."""
    return docs.select("doc_id", "text", "lang", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns of the packed documents, those in ``new`` with new values; names not among them are added."""
    old = {c: F.col("text") if c == "text" else F.col("document").getField(c) for c in columns}
    return docs.select(*[value.alias(name) for name, value in (old | new).items()])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language (null, or without a letter) and fills in missing ``lang`` values."""
    ship_library(spark)
    model = languages.learn_languages(docs)
    told = languages.predict_languages(_packed(docs), model).where(languages.has_letter(F.col("text")))
    return _unpacked(told, docs.columns, lang=F.coalesce("lang", "lang_pred"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group of near-copies; repeated rows stay once."""
    ship_library(spark)
    return _unpacked(set_join.keep_lowest(_packed(docs), set_join.similar_texts(docs)), docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts, and drops documents that are little else."""
    ship_library(spark)
    clean = decontaminate.remove_leaks(_packed(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _unpacked(clean, docs.columns, n_chars=F.length("text").cast("bigint"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts: adds ``n_tokens`` and ``ids``; ``text`` is what the ids decode to.

    If the documents have columns of these names, those stay and the new ones
    are called ``text_n_tokens`` and ``text_ids``.
    """
    ship_library(spark)
    coded = bpe_tree.code_texts(_packed(docs), tokenizer_file("byte_bpe_50k.tiktoken"))
    added = {"n_tokens": F.size("ids").cast("bigint"), "ids": F.col("ids")}
    return _unpacked(coded.withColumn("text", F.col("decoded").cast("string")), docs.columns,
                     **{f"text_{c}" if c in docs.columns else c: value for c, value in added.items()})


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_test_items", without_test_items),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, sf_dir), name)
    return docs
