"""The corpus operators applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrforge.llm import (block_naming, jaccard_join, language_mixture, mixing, packing, quality_ranking, secrets,
                          url_rules)

#: Hosts and paths that a crawl takes or leaves.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a Jaccard index of 0.9 on three-word shingles."""
    return jaccard_join.jaccard_components(documents(spark, folder), shingle_words=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    return block_naming.exact_copies(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file(), capacity=2048)
    digests = pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digests, capacity=2048)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by weighted sources takes."""
    return mixing.mix_sources(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def _fold(folds: int) -> Column:
    """A fold number that depends on doc_id alone; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, by a model that never saw one fold in four."""
    docs = documents(spark, folder)
    model = language_mixture.fit_languages(docs.where(_fold(4) != 2))
    found = language_mixture.language_mixtures(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "languages", "shares")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, by a model that never saw one fold in three."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(3) != 1).select("doc_id", "quality")
    model = quality_ranking.fit_quality(docs, labels)
    found = quality_ranking.quality_scores(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and by Markov models."""
    docs = documents(spark, folder)
    ratio = secrets.fit_letter_pairs(secrets.labelled_tokens(docs))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda span: span["kind"] < secrets.KINDS.index("random"))
    return secrets.find_secrets(docs, ratio).select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.span_text(fixed), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL by URL_RULES; pages that no rule covers are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return url_rules.judge_urls(pages, rules).withColumnRenamed("id", "page_id")
