"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the same columns; the last returns the packed pieces. Every stage
is stored before the next one reads it, so a lost executor costs no earlier
stage, and a stage reads exactly what its predecessor kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from accessatlas.llm import language, line_dedup, mixing, packing, shingle_join
from accessatlas.llm.common import documents, shared_dir


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled rows teach."""
    return language.keep_recognised(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and documents made of such lines alone."""
    return line_dedup.drop_repeated_lines(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Store the documents in an order that mixes their sources evenly."""
    return mixing.in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens, in their stored order."""
    return packing.pack_stored_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", recognised_language),
    ("line dedup", unique_lines),
    ("near duplicates", unique_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
