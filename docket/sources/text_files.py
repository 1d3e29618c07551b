"""JSON Lines files read from a path, as the line tables the loads take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str, by_time: bool = False) -> DataFrame:
    """The lines of one text file, or of all files in a folder and its subfolders.

    Files follow each other by path, or with ``by_time`` by modification time, then
    path.  ``line_no`` gives a line's place in its file: where the part that Spark
    read begins, and the line's number in it.  Large files are read in parallel.
    A line ends at a line feed, a carriage return or both.  A missing path raises
    an ``AnalysisException``."""
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    arrived = F.col("_metadata.file_modification_time") if by_time else F.lit(None).cast("timestamp")
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part_start"),
        arrived.alias("arrived_at"),
        "value",
    ).select("line_id", "file_name", F.struct("part_start", "line_id").alias("line_no"), "arrived_at", "value")
