"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet under the session's checkpoint folder and
reads it back, so a stage that fails or loses executors never costs an
earlier one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docket.llm import balanced_mix, decontaminate, quality_classifier, secret_scan, simhash_dedup
from docket.session import new_workspace
from docket.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality_classifier.keep_good_text(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents whose SimHashes differ in 2 bits or fewer, the one with the smallest id stays."""
    return simhash_dedup.keep_one_per_group(docs, shingle=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with 10 or more words of a benchmark item in a row go."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passwords, keys and tokens are masked; ``n_chars`` follows the new text."""
    return secret_scan.mask_secrets(docs, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source gets its share; ``copies`` says how often a document is used."""
    return balanced_mix.mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    workspace = new_workspace(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{workspace}/stage_{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
