"""The operators applied to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedweave.llm import (
    decontaminate,
    jaccard_join,
    merkle,
    mixing,
    page_text,
    repeated_text,
    secrets,
    sharding,
    token_files,
    toxicity,
    warc,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and other secrets in every document."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language of every document."""
    return toxicity.toxic_severity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document in compressed files, as read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_file_round_trip(_table(spark, folder, "documents"), tokenizer)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """WARC records of every page, as read back from the archives."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return merkle.edited_and_next(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.into_shards(_table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main components, in units of their deviations."""
    return whitening.whitened_entries(_table(spark, folder, "embeddings"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_text.repeats_removed(_table(spark, folder, "documents"))
