"""Comparing a collection with its copy, and repairing the copy, by ranges of keys.

Both are stored by the same ranges of their keys.  Each has a tree of hashes: a
leaf per range, over all documents in it, and above them nodes that hash their
children.  Where two nodes are equal, so is all below them.  So a comparison
goes down the trees, and reads documents only in ranges whose hashes differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.session import written

#: Key ranges at most, and children of a tree node.
MOST_RANGES = 256
FANOUT = 16
RANGE = "key_range"


@dataclass(frozen=True)
class RangedCollection:
    """Documents with unique, non-null ids in a catalog table partitioned by key range.
    ``bounds`` are the first keys of all ranges but the first, in order."""

    spark: SparkSession
    table: str
    bounds: tuple[str, ...]

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """The documents, or only those in some ranges; no other file is opened then."""
        rows = self.spark.table(self.table)
        return (rows if ranges is None else rows.where(F.col(RANGE).isin(ranges))).drop(RANGE)


def key_bounds(docs: DataFrame, ranges: int = MOST_RANGES) -> tuple[str, ...]:
    """Keys that cut ``docs`` into at most ``ranges`` parts of about equal size."""
    dealt = docs.select("id").repartitionByRange(min(ranges, MOST_RANGES), "id")
    first = dealt.groupBy(F.spark_partition_id()).agg(F.min("id").alias("id")).select("id").collect()
    return tuple(sorted((r.id for r in first), key=str.encode)[1:])


def range_of(key: Column, bounds: tuple[str, ...], first: int = 0) -> Column:
    """The number of the range that ``key`` lies in, by halving the bounds."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(key < F.lit(bounds[half]), range_of(key, bounds[:half], first)).otherwise(
        range_of(key, bounds[half + 1 :], first + half + 1))


def store_by_range(spark: SparkSession, docs: DataFrame, table: str, path: str, bounds: tuple[str, ...]) -> RangedCollection:
    """Store ``docs`` as a new table partitioned by these key ranges."""
    ranged = docs.withColumn(RANGE, range_of(F.col("id"), bounds)).repartition(len(bounds) + 1, RANGE)
    ranged.sortWithinPartitions(RANGE, "id").write.partitionBy(RANGE).option("path", path).saveAsTable(table)
    return RangedCollection(spark, table, bounds)


def _row_hashes(columns: list[str]) -> list[Column]:
    # A hash skips nulls, so where they stand is hashed as well.
    missing = F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in columns])
    values = [missing, *[F.col(f"`{c}`") for c in columns]]
    return [F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)]


def hash_tree(docs: RangedCollection) -> DataFrame:
    """``(level, node, digest)`` of all nodes, written.  Level 0 has one node per range; each
    level above has a node per ``FANOUT`` of them, up to one."""
    columns = sorted(docs.read().columns)
    one, two = _row_hashes(columns)
    leaves = docs.spark.table(docs.table).groupBy(F.col(RANGE).cast("long").alias("node")).agg(
        F.struct(F.count("*").alias("n"), F.bit_xor(one).alias("a"), F.bit_xor(two).alias("b")).alias("digest"))
    level = leaves.select(F.lit(0).alias("level"), "node", F.sha2(F.to_json("digest"), 256).alias("digest"))
    nodes, size, height = level, len(docs.bounds) + 1, 0
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
        children = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("node", "digest"))), lambda c: F.concat_ws(":", c["node"], c["digest"])), ",")
        level = level.groupBy(F.expr(f"node div {FANOUT}").alias("node")).agg(F.sha2(children, 256).alias("digest")).select(
            F.lit(height).alias("level"), "node", "digest")
        nodes = nodes.union(level)
    return written(nodes, "hash_tree")


def differing_ranges(one: DataFrame, other: DataFrame) -> list[int]:
    """The ranges whose leaves differ in two trees over the same ranges, found from the root down."""
    level = one.union(other).agg(F.max("level")).first()[0]
    if level is None:
        return []
    nodes = [0]
    while nodes:
        sides = [t.where((F.col("level") == level) & F.col("node").isin(nodes)).select("node", F.col("digest").alias(name))
                 for t, name in ((one, "a"), (other, "b"))]
        found = sides[0].join(sides[1], "node", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("node").collect()
        nodes = sorted(r.node for r in found)
        if level == 0:
            break
        level, nodes = level - 1, [n * FANOUT + i for n in nodes for i in range(FANOUT)]
    return nodes


def differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    """``(id, difference, fields)`` per document that isn't the same in both: ``missing``
    from the copy, ``extra`` in it, or ``changed``, with the names of the fields that differ."""
    fields = sorted({*original.columns, *copy.columns} - {"id"}, key=str.encode)
    a, b = (df.select(F.col("id").alias(f"{side}_id"), F.struct(*[
        (F.col(f"`{c}`") if c in df.columns else F.lit(None)).alias(c) for c in fields]).alias(side)) for df, side in ((original, "a"), (copy, "b")))
    both = a.join(b, F.col("a_id") == F.col("b_id"), "full")
    changed = F.array_compact(F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in fields]))
    kind = F.when(F.col("b_id").isNull(), "missing").when(F.col("a_id").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = both.select(F.coalesce("a_id", "b_id").alias("id"), kind.alias("difference"), F.when(kind == "changed", changed).alias("fields"))
    return found.where(F.col("difference").isNotNull())


def compare(original: RangedCollection, copy: RangedCollection) -> tuple[DataFrame, list[int]]:
    """The :func:`differences` of two collections stored by the same ranges, and the ranges
    that were read to find them."""
    if original.bounds != copy.bounds:
        raise ValueError("both collections must be stored by the same key ranges")
    ranges = differing_ranges(hash_tree(original), hash_tree(copy))
    return differences(original.read(ranges), copy.read(ranges)), ranges


def repair(original: RangedCollection, copy: RangedCollection) -> DataFrame:
    """Make ``copy`` equal to ``original``; returns the differences there were.

    They are written down first.  Then each range that differs is replaced as a whole,
    and no other file of the copy is touched.  A repair that was stopped is
    finished by running it again.  Both must have the same columns."""
    spark = copy.spark
    found, ranges = compare(original, copy)
    found = written(found, "differences")
    if ranges:
        columns = [c for c in spark.table(copy.table).columns if c != RANGE]
        docs = original.read(ranges).select(*columns, range_of(F.col("id"), copy.bounds).alias(RANGE))
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            docs.repartition(len(ranges), RANGE).write.insertInto(copy.table, overwrite=True)
        finally:
            spark.conf.set(setting, before)
        filled = {r[0] for r in docs.select(RANGE).distinct().collect()}
        for emptied in set(ranges) - filled:
            names = ", ".join(f"`{c}`" for c in columns)
            spark.sql(f"INSERT OVERWRITE {copy.table} PARTITION ({RANGE} = {emptied}) SELECT {names} FROM {original.table} WHERE false")
        spark.catalog.refreshTable(copy.table)
    return found
