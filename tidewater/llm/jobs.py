"""Text-preparation jobs: each reads the tables of a folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, exact_duplicates, languages, near_duplicates, periodic_runs, personal_data, pieces,
                           quality, secrets, toxicity, url_rules, warc)
from tidewater.session import shared_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which document with the same text stays, and how many have that text."""
    return exact_duplicates.copy_groups(_read(spark, folder, "documents"))


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: how many of its words lie in ten-word passages of benchmark items, and of which."""
    found = decontamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")


def _hash_part(parts: int) -> Column:
    """A fixed division of documents into parts, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out of training."""
    held = _hash_part(4) == 2
    scored = toxicity.score_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels is held out of training."""
    held = _hash_part(5) == 0
    scored = quality.score_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~held))
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of every document; a fifth of the documents is held out of training."""
    docs, held = _read(spark, folder, "documents"), _hash_part(5) == 0
    found = languages.identify_languages(docs, languages.learn_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "spans")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by patterns and by the formats learned from their matches."""
    docs = _read(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("patterns", 256).alias("base_sha256"), "spans")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text.

    The environment variable TOKENIZER_DIR names the folder of the public vocabulary.
    """
    return pieces.encode_texts(_read(spark, folder, "documents"), vocabulary_path())


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by patterns and by a tagger trained on their matches."""
    docs = _read(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("patterns", 256).alias("base_sha256"),
                        "spans")


#: host, path and verdict of each rule
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules for its address and for the addresses it is an alias of."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_pages(_read(spark, folder, "pages"), rules)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives in the shared folder, and list the captures read back from them."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(_read(spark, folder, "pages"), archives)
    # the list needs sizes and digests of the pages only, so their text isn't shuffled
    records = warc.read_records(spark, archives).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    return warc.page_captures(warc.assemble_captures(records))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the one with most repeats, and digests of the runs and of what is left."""
    found = periodic_runs.find_repeats(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("first"), (-r["period"]).alias("shortest"), r.alias("run"))))
    return found.withColumn("best", best["run"]).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
