"""Prepare a training corpus: score, deduplicate, decontaminate and encode documents.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``, with the same
columns; the last one returns piece ids.  A stage's result is written as Parquet and read
again for the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, exact_duplicates, near_duplicates, pieces, quality
from tidewater.llm.jobs import vocabulary_path
from tidewater.session import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, labels)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_duplicates.drop_exact_duplicates(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of benchmark items, and count the characters anew."""
    clean = decontamination.remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as piece ids."""
    return pieces.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("SimHash near-dedup", keep_one_variant),
    ("benchmark decontamination", cut_benchmark),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage is written to the shared folder."""
    base = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
