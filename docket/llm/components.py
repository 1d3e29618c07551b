"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.session import checkpoint_root


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link each node's larger neighbours (or its smaller ones and itself) to
    the smallest node among them."""
    sided = _both_ways(links) if all_neighbours else links
    lowest = sided.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = sided.join(lowest, "a")
    if all_neighbours:
        made = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        made = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return made.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Name the component of every linked node after its smallest node.

    ``links`` has two BIGINT columns ``a`` and ``b``; order, repeats and links
    of a node to itself don't matter, and links with a null are ignored.  The
    result has one row ``(node, component)`` per node that some link joins to
    another; without links it is empty.  The number of passes grows with the
    logarithm of the longest chain.  Each pass is written to the session's
    checkpoint folder, so a lost executor costs no earlier pass.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a > b").distinct().checkpoint()
    state = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = _stars(_stars(now, True), False).checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
