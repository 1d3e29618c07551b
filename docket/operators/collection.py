"""Keyed document collections stored as bucketed Parquet catalog tables.

A collection is an external catalog table bucketed and sorted by ``id``.  Its
data lives in a version folder under the collection's root folder.  A full
replacement (upsert, reload) writes a complete new version as a staging table
and then points the collection at it with one ``ALTER TABLE ... SET
LOCATION``: readers see either the old or the new version, never a mix and
never nothing.  A stopped replacement is resumed by running it again with the
same ``token``: a finished staging table is found in the catalog and swapped
in without being written again.

Integer fields are stored as BIGINT, the width of a JSON integer, so loads of
JSON documents never need a type change of a stored column; new top-level
fields are added with ``ALTER TABLE ... ADD COLUMNS`` and read as NULL in
older documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.schema import widened

DEFAULT_BUCKETS = 64
MIN_BUCKETS = 16
MAX_BUCKETS = 65536


@dataclass(frozen=True)
class Collection:
    """Handle on a stored collection: a catalog table and its root folder."""

    spark: SparkSession
    table: str
    root: str
    buckets: int
    #: Columns that decide a document's bucket and its order within it.
    layout: tuple[str, ...] = ("id",)

    def read(self) -> DataFrame:
        """The stored documents."""
        return self.spark.table(self.table)

    def count(self) -> int:
        """Number of stored documents, counted across all buckets."""
        return count_documents(self.read())

    def schema(self) -> T.StructType:
        return self.read().schema

    def location(self) -> str:
        return table_location(self.spark, self.table)


def count_documents(df: DataFrame) -> int:
    """Document count of a collection: a partial count per task, merged once."""
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _save(df: DataFrame, table: str, path: str, buckets: int, layout: tuple[str, ...] = ("id",)) -> None:
    """Write ``df`` as a new bucketed table: one file per bucket, sorted by its layout columns."""
    (
        df.repartition(buckets, *layout)
        .write.bucketBy(buckets, *layout)
        .sortBy(*layout)
        .format("parquet")
        .option("path", path)
        .saveAsTable(table)
    )


def suggested_buckets(data: DataFrame | None, partitions_per_bucket: int = 4) -> int:
    """A bucket count that grows with the data: about one bucket per
    ``partitions_per_bucket`` input splits (each split is at most
    ``spark.sql.files.maxPartitionBytes``), rounded up to a power of two
    between 16 and 65536.  Only planning is needed, no data is read."""
    if data is None:
        return MIN_BUCKETS
    splits = data.rdd.getNumPartitions()
    wanted = max(MIN_BUCKETS, -(-splits // partitions_per_bucket))
    return min(MAX_BUCKETS, 1 << (wanted - 1).bit_length())


def create_collection(
    spark: SparkSession,
    table: str,
    root: str,
    schema: T.StructType,
    data: DataFrame | None = None,
    buckets: int | None = None,
    layout: tuple[str, ...] = ("id",),
) -> Collection:
    """Create a collection, empty or holding ``data``.

    ``schema`` gives the columns; INT columns are widened to BIGINT.  Keys of
    ``data`` must be unique and non-null.  Without ``buckets`` the count is
    sized from the data (:func:`suggested_buckets`).  ``layout`` names further
    columns to spread documents by, where many have the same ``id``.
    """
    buckets = suggested_buckets(data) if buckets is None else buckets
    schema = widened(schema)
    if data is None:
        data = spark.createDataFrame([], schema)
    else:
        data = conform_to(data, schema)
    _save(data, table, f"{root}/v-{uuid.uuid4().hex}", buckets, layout)
    return Collection(spark, table, root, buckets, layout)


def _is_wider(old: T.DataType, new: T.DataType) -> bool:
    """Whether every value of ``old`` is one of ``new``, as whole numbers of more bits are."""
    whole = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if type(old) in whole and type(new) in whole:
        return whole.index(type(old)) <= whole.index(type(new))
    return old.simpleString() == new.simpleString()


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to their types;
    columns ``df`` lacks are NULL.  A value that doesn't come back the same when
    it is cast to its new type and back (1.9 as BIGINT, a time of day as DATE,
    a number with more digits than DOUBLE keeps) fails the job.  Types that
    can't be compared, such as maps, must be equal."""
    have = {f.name: f.dataType for f in df.schema.fields}

    def fitted(f: T.StructField) -> F.Column:
        if f.name not in have:
            return F.lit(None).cast(f.dataType)
        value, old = F.col(f"`{f.name}`"), have[f.name]
        if _is_wider(old, f.dataType):
            return value.cast(f.dataType)
        new = value.try_cast(f.dataType)
        refused = F.raise_error(F.concat(F.lit(f"column {f.name} can't hold "), F.coalesce(value.cast("string"), F.lit("a value"))))
        return F.when(new.try_cast(old).eqNullSafe(value), new).otherwise(refused.cast(f.dataType))

    return df.select(*[fitted(f).alias(f.name) for f in schema.fields])


def add_missing_columns(coll: Collection, schema: T.StructType) -> None:
    """Add to the collection the top-level fields of ``schema`` it lacks."""
    have = {f.name for f in coll.schema().fields}
    new = [f for f in widened(schema).fields if f.name not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        coll.spark.sql(f"ALTER TABLE {coll.table} ADD COLUMNS ({cols})")
        coll.spark.catalog.refreshTable(coll.table)


def append(coll: Collection, df: DataFrame) -> None:
    """Append documents (matched by column name) to the collection."""
    add_missing_columns(coll, df.schema)
    rows = conform_to(df, coll.schema()).repartition(coll.buckets, *coll.layout)
    rows.write.insertInto(coll.table)
    coll.spark.catalog.refreshTable(coll.table)


def stage(coll: Collection, new_documents: DataFrame, token: str) -> str:
    """Write ``new_documents`` in full as the staging table of load ``token``
    and return its name.  A staging table that already exists was finished by
    an earlier run of the same load and is kept as it is."""
    add_missing_columns(coll, new_documents.schema)
    name = f"{coll.table}__stage_{token}"
    if not coll.spark.catalog.tableExists(name):
        staged = conform_to(new_documents, coll.schema())
        _save(staged, name, f"{coll.root}/v-{token}-{uuid.uuid4().hex[:8]}", coll.buckets, coll.layout)
    return name


@contextmanager
def bucket_layout_kept(spark: SparkSession) -> Iterator[None]:
    """Within this block, scans of bucketed tables keep their bucket layout
    even where no join or aggregate above asks for it.  A version rewritten
    from a bucketed collection is then written bucket by bucket, one task
    per bucket, with no shuffle of the stored documents."""
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stage_parts(coll: Collection, kept: DataFrame, added: DataFrame, token: str) -> str:
    """Like :func:`stage`, for a new version made of two parts: ``kept``, the
    bulk, laid out by bucket already (so its write shuffles nothing), and
    ``added``, a few new documents appended to it.  The staging table takes
    its final name only once both parts are written, so a stopped run never
    leaves a half-written version that looks finished."""
    add_missing_columns(coll, kept.schema)
    add_missing_columns(coll, added.schema)
    name = f"{coll.table}__stage_{token}"
    if not coll.spark.catalog.tableExists(name):
        schema = coll.schema()
        unique = uuid.uuid4().hex[:8]
        partial = f"{name}__part_{unique}"
        with bucket_layout_kept(coll.spark):
            _save(conform_to(kept, schema), partial, f"{coll.root}/v-{token}-{unique}", coll.buckets, coll.layout)
        conform_to(added, schema).repartition(coll.buckets, *coll.layout).write.insertInto(partial)
        coll.spark.sql(f"ALTER TABLE {partial} RENAME TO {name}")
    return name


def replace(coll: Collection, new_documents: DataFrame, token: str | None = None) -> Collection:
    """Replace the collection's documents with ``new_documents``.

    The new version is written in full as a staging table, then swapped in.
    Running again with the same ``token`` after a stop finishes the swap of
    an already staged version instead of staging again.
    """
    swap_in(coll, stage(coll, new_documents, token or uuid.uuid4().hex))
    return coll


def compact(coll: Collection) -> Collection:
    """Rewrite the collection as one file per bucket.  Appends add up to one
    file per bucket each; after many of them a compaction keeps scans and
    bucket joins cheap.  The stored documents are read bucket by bucket in
    place, so the rewrite shuffles nothing."""
    with bucket_layout_kept(coll.spark):
        return replace(coll, coll.read())


def swap_in(coll: Collection, stage: str) -> None:
    """Point the collection at a finished staging table, then forget the
    staging table's catalog entry (its files are the collection's now)."""
    spark = coll.spark
    staged_at = table_location(spark, stage)
    if coll.location() != staged_at:
        spark.sql(f"ALTER TABLE {coll.table} SET LOCATION '{staged_at}'")
    spark.catalog.refreshTable(coll.table)
    spark.sql(f"DROP TABLE IF EXISTS {stage}")



def bucket_of(key: F.Column, buckets: int) -> F.Column:
    """Bucket number Spark's bucketed writes give a key: a Murmur3 hash of the
    key modulo the bucket count."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")
