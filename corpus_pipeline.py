"""Clean a document table for language-model training, stage by stage.

Every stage takes (spark, docs, source_dir) and works on all documents that its
predecessor kept.  The first four return the columns of the document table; the last
returns the tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.llm.byte_pairs import encode_texts
from larder.llm.decontaminate import drop_leaks
from larder.llm.minhash_dedup import near_duplicates
from larder.llm.quality import drop_rejected
from larder.llm.suffix_dedup import drop_repeated_strings
from larder.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    return drop_rejected(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes or more that occur more than once."""
    return drop_repeated_strings(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeats),
    ("benchmark decontamination", drop_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is stored before the next stage reads it."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
