"""Reading the input tables: stored Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def plane_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored plane collection, in its declared schema."""
    return read_table(spark, folder, "plane_docs")


def plane_updates(spark: SparkSession, folder: str) -> DataFrame:
    """An incoming batch of plane reports, typed as JSON inference gives them."""
    return read_table(spark, folder, "plane_updates")


def plane_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON Lines as they arrived: one row per line of each file."""
    return read_table(spark, folder, "plane_lines")


def flight_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Flight delay records."""
    return read_table(spark, folder, "flight_delays")


def plane_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Template plane documents, keyed by ``template_id``."""
    return read_table(spark, folder, "plane_templates")
