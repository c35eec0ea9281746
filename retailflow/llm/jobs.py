"""Ready-to-run corpus jobs: each takes (spark, source_dir), a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (decontamination, distribution_rules, license_scan, line_dedup, mixing, near_dedup,
                            quality_classifier, secret_scan, simhash_dedup, token_counts, web_archive, whitening)
from retailflow.session import run_folder


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one, and how many it lost."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, lost="lines_lost")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document holds, also with other numbers, names and units."""
    return decontamination.benchmark_overlap(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"))


def distribution_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents judged by their distance from the character and word use of their language."""
    return distribution_rules.judge_documents(table(spark, source_dir, "documents"))


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and statements in each document."""
    return license_scan.scan_licenses(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mixing.mix_report(table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for each document, learned from labelled ones."""
    return quality_classifier.quality_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials in each document."""
    return secret_scan.scan_secrets(table(spark, source_dir, "documents"))


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document in the byte-level encoding of the folder TOKENIZER_DIR."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives in the shared folder and list the records read back."""
    path = run_folder(spark, "archive")
    web_archive.write_archive(table(spark, source_dir, "pages"), path)
    return web_archive.read_archive(spark, path, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of each document and the component of linked fingerprints it is in."""
    return simhash_dedup.simhash_components(table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding on the leading principal components, scaled to unit variance."""
    return whitening.whitening_report(table(spark, source_dir, "embeddings"))
