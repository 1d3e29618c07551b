"""Every version of every document, with the time it was valid.

A history is a table with one row per document and time: ``valid_from``, the
time of the report, and ``valid_to``, that of the next one, null for the newest.
Times are epoch milliseconds.  Rows are stored by id and ``part``, the stretch of
time they begin in, so a document with very many versions is spread over many
files and tasks.  A report that comes in late splits the stored interval it
falls into; only the parts it touches are worked out again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.operators.collection import Collection, create_collection, stage_parts, swap_in
from docket.operators.movements import floor_div
from docket.session import written

DAY_MS = 86_400_000
#: Columns that a history has besides the documents' fields.
OWN_FIELDS = ["valid_from", "valid_to", "origin", "part"]


def create_history(spark: SparkSession, table: str, root: str, fields: T.StructType, buckets: int | None = None) -> Collection:
    """An empty history of documents with these ``fields``, ``id`` among them."""
    own = [T.StructField(name, T.LongType()) for name in OWN_FIELDS]
    return create_collection(spark, table, root, T.StructType([*fields.fields, *own]), None, buckets, ("id", "part"))


def _one_per_time(versions: DataFrame, ties: list[str]) -> DataFrame:
    """One version per id and time: the highest ``origin``, then the greatest in ``ties``, nulls lowest."""
    keys = ["id", "valid_from", "part"]
    rest = [c for c in versions.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct("origin", *ties)).alias("best")
    return versions.groupBy(*keys).agg(best).select(*keys, *[F.col("best")[c].alias(c) for c in rest])


def add_reports(history: Collection, reports: DataFrame, at: Column, origin: int, ties: list[str]) -> None:
    """Add reports that were valid from the time ``at`` on.  Reports without an id or a time are left out.

    Of reports with equal id and time the one with the highest ``origin`` counts, then the
    greatest in ``ties``.  So the history is the same in whatever order, and
    however often, reports are added."""
    fields = [c for c in history.schema().names if c not in OWN_FIELDS]
    new = reports.select(*fields, at.cast("long").alias("valid_from"), F.lit(origin).cast("long").alias("origin")).where(
        F.col("id").isNotNull() & F.col("valid_from").isNotNull())
    new = written(_one_per_time(new.withColumn("part", floor_div(F.col("valid_from"), DAY_MS)), ties), "new_versions")
    stored = history.read()

    # Per id and part, when the next part begins; a new first version also ends the part before it.
    starts = [v.groupBy("id", "part").agg(F.min("valid_from").alias("start"), F.lit(is_new).alias("is_new")) for v, is_new in ((stored, False), (new, True))]
    parts = starts[0].union(starts[1]).groupBy("id", "part").agg(F.min("start").alias("start"), F.max("is_new").alias("is_new"))
    order = Window.partitionBy("id").orderBy("part")
    parts = parts.select("id", "part", F.lead("start").over(order).alias("next_start"), (F.col("is_new") | F.lead("is_new", 1, False).over(order)).alias("is_touched"))
    touched = written(parts.where("is_touched").drop("is_touched"), "touched_parts")

    by_part = ["id", "part"]
    old = stored.drop("valid_to").join(touched, by_part, "left_semi")
    versions = _one_per_time(old.unionByName(new), ties).join(touched, by_part)
    following = F.lead("valid_from").over(Window.partitionBy(*by_part).orderBy("valid_from"))
    changed = versions.withColumn("valid_to", F.coalesce(following, "next_start")).drop("next_start")
    kept = stored.join(touched.select(*by_part).repartition(history.buckets, *by_part), by_part, "left_anti")
    swap_in(history, stage_parts(history, kept, changed, uuid.uuid4().hex))


def as_of(versions: DataFrame, at: int | Column) -> DataFrame:
    """The versions valid at a time: the collection as it was then."""
    at = F.lit(at) if isinstance(at, int) else at
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def as_of_join(rows: DataFrame, versions: DataFrame, at: str, name: str = "version") -> DataFrame:
    """Add to each row the version of its ``id`` that was valid at its time ``at``, as a
    struct ``name``; null if there was none.

    Rows meet only versions that begin in their own part of time, and otherwise the last
    one before it, so no task compares all rows of an id with all its versions."""
    version = F.struct(*[F.col(c) for c in versions.columns if c != "part"])
    events = versions.select("id", "part", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"), version.alias("_v"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select("id", floor_div(F.col(at), DAY_MS).alias("part"), F.col(at).alias("_at"), F.lit(1).alias("_kind"),
                        F.lit(None).cast(events.schema["_v"].dataType).alias("_v"), F.struct(*[F.col(c) for c in rows.columns]).alias("_row"))
    both = events.union(asked)
    parts = both.groupBy("id", "part").agg(F.max_by("_v", F.when(F.col("_kind") == 0, F.col("_at"))).alias("_last"))
    before = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("id").alias("_id"), F.col("part").alias("_part"), F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    within = Window.partitionBy("id", "part").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_v", F.last("_v", ignorenulls=True).over(within)).where("_kind = 1")
    same = found["id"].eqNullSafe(carried["_id"]) & found["part"].eqNullSafe(carried["_part"])
    return found.join(carried, same).select("_row.*", F.coalesce("_v", "_carried").alias(name))
