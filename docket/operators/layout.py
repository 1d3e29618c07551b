"""Physical layouts of a collection: key buckets and key ranges.

* Bucketed by key: every key lands in the bucket ``pmod(hash(id), n)``, one
  file per bucket, sorted by id.  Joins on the key shuffle only the other
  side, and a single-key lookup reads a single bucket.
* Range-clustered by key: the collection is range-partitioned on ``id`` and
  sorted within each file, so every file covers a narrow, disjoint key range
  and Parquet min/max statistics let a range lookup skip the files and row
  groups whose range misses the bounds.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_AUTO_BUCKETED_SCAN = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


@contextmanager
def bucket_pruning(spark: SparkSession):
    """Within this block, key lookups on bucketed tables read only the bucket
    of the key: Spark's automatic choice to drop bucketed scans (which also
    drops bucket pruning) is switched off, and restored on exit."""
    before = spark.conf.get(_AUTO_BUCKETED_SCAN)
    spark.conf.set(_AUTO_BUCKETED_SCAN, "false")
    try:
        yield
    finally:
        spark.conf.set(_AUTO_BUCKETED_SCAN, before)


def lookup(spark: SparkSession, table: str, key: str, column: str = "id") -> DataFrame:
    """Documents of ``table`` whose key equals ``key``; run inside
    :func:`bucket_pruning` to read only that key's bucket."""
    return spark.table(table).where(F.col(column) == F.lit(key))


def write_range_clustered(df: DataFrame, path: str, files: int, column: str = "id") -> None:
    """Write ``df`` range-partitioned on ``column`` into ``files`` files, each
    sorted by ``column``: every file holds one contiguous key range."""
    (
        df.repartitionByRange(files, F.col(column))
        .sortWithinPartitions(column)
        .write.mode("errorifexists")
        .parquet(path)
    )


def range_lookup(spark: SparkSession, path: str, lo: str, hi: str, column: str = "id") -> DataFrame:
    """Rows with ``lo <= column < hi`` in binary string order, from a
    range-clustered copy.  Both bounds reach the Parquet scan as pushed
    filters."""
    c = F.col(column)
    return spark.read.parquet(path).where((c >= F.lit(lo)) & (c < F.lit(hi)))
