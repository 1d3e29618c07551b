"""Jobs that store the plane collection in a chosen layout or hand it to
outside systems: key buckets, key ranges, batched delivery, JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import export as X
from docket.operators import layout as L
from docket.operators.collection import bucket_of, create_collection, suggested_buckets
from docket.schema import COLLECTION_ORDER, declared_schema
from docket.session import new_database, new_workspace
from docket.sources.tables import plane_docs


def key_bucketed_collection(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Store the plane documents bucketed by id into ``buckets`` buckets,
    sorted by id within each, and report each stored document's bucket."""
    db, work = new_database(spark, "bucketed")
    coll = create_collection(spark, f"`{db}`.planes", f"{work}/planes", declared_schema(), plane_docs(spark, folder), buckets)
    return coll.read().select("id", bucket_of(F.col("id"), buckets).alias("bucket"))


def id_range_lookup(spark: SparkSession, folder: str, lo: str = "10", hi: str = "11", files: int | None = None) -> DataFrame:
    """Store the plane documents range-clustered and sorted by id, then fetch
    those with ``lo <= id < hi`` (binary string order).  Without ``files`` their
    number grows with the data."""
    docs = plane_docs(spark, folder)
    path = f"{new_workspace(spark, 'range_clustered')}/planes"
    L.write_range_clustered(docs, path, files or suggested_buckets(docs))
    return L.range_lookup(spark, path, lo, hi).select(*COLLECTION_ORDER)


def batched_document_export(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Hand every stored plane document to an outside sink in batches of at
    most ``batch_size``, and report how many batches each document was in.

    The sink here writes one file per task into a folder; the report is read
    back from those files.  The folder's full address comes from the catalog,
    as tasks write to it without Spark's default file system."""
    db, _ = new_database(spark, "batched_export")
    out = f"{spark.catalog.getDatabase(db).locationUri}/batches"
    X.deliver_batches(plane_docs(spark, folder), X.FolderSink(out), batch_size)
    delivered = spark.read.schema("id string, _batch int").json(out).withColumn("_file", F.input_file_name())
    return delivered.groupBy("id").agg(F.count_distinct("_file", "_batch").cast("int").alias("delivered_batches"))


def export_collection_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the plane collection as JSON Lines files and read them back
    with the declared schema."""
    out = f"{new_workspace(spark, 'json_export')}/planes"
    X.export_json_lines(plane_docs(spark, folder), out, replace=True)
    return spark.read.schema(declared_schema()).json(out).select(*COLLECTION_ORDER)
