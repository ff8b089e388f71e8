"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is written and
read again as the next one's docs. All but the last keep the columns of the
documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ctrforge.llm import block_naming, jaccard_join, language_mixture, mixing, packing
from ctrforge.llm.queries import documents, tokenizer_file
from ctrforge.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    return language_mixture.drop_unknown_language(docs, language_mixture.fit_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return block_naming.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts linked by a Jaccard index of 0.8 on five-word shingles."""
    return jaccard_join.keep_one_per_component(docs, shingle_words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target sizes."""
    return mixing.apply_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, 16 bits each, and their places in sequences of 2048."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(), capacity=2048, id_bytes=2), capacity=2048)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored in the shared working folder."""
    docs, base = documents(spark, folder), work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
