"""The text jobs over stored tables: one function ``(spark, folder) -> DataFrame`` each.

``folder`` holds the tables as ``<name>.parquet``.  Every job reads its tables
whole and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docket.llm import (
    balanced_mix,
    decontaminate,
    lattice_model,
    merkle_manifest,
    pattern_packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    tokenizer_alignment,
    toxicity,
    web_packages,
)
from docket.sources.tables import read_table


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return substring_dedup.passage_report(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and its group of near copies."""
    return simhash_dedup.near_duplicate_report(read_table(spark, folder, "documents"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a subword model learned from six sevenths of them."""
    return lattice_model.score_held_out(read_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document shows passwords, keys and tokens."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages in packages and report what reads back."""
    return web_packages.archive_round_trip(read_table(spark, folder, "pages"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from labelled ones."""
    return quality_classifier.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of the sources by weight."""
    return balanced_mix.mix_report(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document repeats word for word."""
    return decontaminate.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, the rules it fails and whether it is kept."""
    return quality_rules.rule_verdicts(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    return pattern_packing.pack_documents(read_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual their token pairs are."""
    return tokenizer_alignment.alignment_report(read_table(spark, folder, "documents"))


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's leaf and proof in a Merkle manifest, and whether a changed one is found out."""
    return merkle_manifest.tamper_report(read_table(spark, folder, "documents"))
