"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.decontaminate import drop_contaminated
from hrlake.llm.exact_dedup import drop_exact_duplicates
from hrlake.llm.language_id import language_predictor, train_language_model
from hrlake.llm.packing import pack_documents
from hrlake.llm.similar_sets import drop_similar_documents
from hrlake.session import fresh_location


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach.

    A row without an id gets a negative one, the digest of its text, by which
    the later stages tell it from others.
    """
    predict = language_predictor(train_language_model(docs))
    digest = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))
    named = F.coalesce("doc_id", digest.cast(docs.schema["doc_id"].dataType))
    return docs.where(predict("text")["accepted"]).withColumn("doc_id", named)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, that with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    return drop_similar_documents(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the pieces of every document in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_location(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
