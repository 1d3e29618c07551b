"""Full reloads of a collection from JSON Lines, and raw collections.

A full reload replaces a collection with the documents of a set of JSON
Lines files: the first line of each key, in line order, gives the document.
The new documents are staged in a fresh table first; the target is touched
only once the staged version is complete, so a bad input never destroys the
stored documents.

A resumable reload does the same batch by batch: the documents are chosen
once and written partitioned by the batch of the file (in arrival order)
their line came from; each batch appends its partition to the staged
version and is recorded in a progress table.  A restart skips the recorded
batches; a batch stopped between its write and its record is applied again
adding only the keys it had not written yet.

A raw collection stores each document's exact text beside its key
(``id STRING, doc STRING``), with no table schema.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.functions import json_values as J
from docket.operators.collection import (
    Collection,
    add_missing_columns,
    append,
    count_documents,
    create_collection,
    swap_in,
)
from docket.operators.keyed_writes import append_new_keys
from docket.schema import declared_schema, document_schema, widened
from docket.sources.lines import documents, first_per_key, line_order, loadable_documents, parse_lines, with_typed_fields


class NoDocumentError(ValueError):
    """The input of a reload holds no loadable document."""


@dataclass(frozen=True)
class ReloadCounts:
    """Counts reported around a reload."""

    count_before: int
    count_after: int
    lines_read: int


def _empty_stage(coll: Collection, token: str) -> Collection:
    """The staged version of load ``token``: as an earlier run left it, or new
    and empty, with the collection's columns and those of a document."""
    name = f"{coll.table}__stage_{token}"
    if coll.spark.catalog.tableExists(name):
        return Collection(coll.spark, name, coll.root, coll.buckets)
    own = coll.schema()
    added = [f for f in widened(document_schema()).fields if f.name not in own.fieldNames()]
    return create_collection(
        coll.spark, name, f"{coll.root}/v-{token}-{uuid.uuid4().hex[:8]}", T.StructType([*own.fields, *added]), None, coll.buckets
    )


def _finish(coll: Collection, stage: Collection) -> None:
    """Swap a complete staged version in; without documents drop it and fail.
    The collection's columns change only now."""
    if stage.count() == 0:
        coll.spark.sql(f"DROP TABLE {stage.table}")
        raise NoDocumentError("the reload input has no document: every line is blank, unparsable or keyless")
    add_missing_columns(coll, stage.schema())
    swap_in(coll, stage.table)


def reload(coll: Collection, lines: DataFrame, token: str | None = None, preview: int = 5) -> ReloadCounts:
    """Replace the collection with the first document of each key in
    ``lines``.

    The documents are staged in a fresh table and checked before the target
    is touched: with no loadable document :class:`NoDocumentError` is raised
    and the target is left as it was.  The counts before (the fresh, empty version) and after
    the load are printed, with a preview of ``preview`` documents."""
    stage = _empty_stage(coll, token or uuid.uuid4().hex)
    before = stage.count()
    print(f"count before: {before}")
    # A run stopped after this write may have stored some or all documents.
    append_new_keys(stage, loadable_documents(lines))
    after = stage.count()
    print(f"count after: {after}")
    stage.read().orderBy("id").limit(preview).show(truncate=False)
    _finish(coll, stage)
    lines_read = count_documents(lines)
    return ReloadCounts(before, after, lines_read)


def resumable_reload(
    coll: Collection,
    lines: DataFrame,
    token: str,
    batches: int = 8,
    stop_after_batches: int | None = None,
) -> bool:
    """Reload batch by batch, recording the files done, so that a stopped run
    started again with the same ``token`` finishes with exactly the rows of
    one uninterrupted reload.

    The files are dealt to at most ``batches`` batches in arrival order, so
    batches grow with the input, not in number.  The first line of each key is
    chosen once, over all lines, and the documents are written to a prepared
    table partitioned by the batch of the file their line came from.  Each
    batch then appends its partition to the staged version; only that
    partition is read.  The first batch of each run may have been written
    before it was recorded, so it adds only keys the staged version lacks;
    every later batch is appended as it is, since keys are unique over the
    prepared table.

    ``stop_after_batches`` stops the run early (as an interruption would);
    returns True when the reload finished and was swapped in."""
    spark = coll.spark
    progress, files, prepared = (f"{coll.table}__{kind}_{token}" for kind in ("progress", "files", "prepared"))
    if spark.catalog.tableExists(progress) and not spark.catalog.tableExists(f"{coll.table}__stage_{token}"):
        return True  # this load was swapped in before
    stage = _empty_stage(coll, token)

    def save(df: DataFrame, table: str, *partition: str) -> None:
        if not spark.catalog.tableExists(table):
            path = f"{coll.root}/{table.rsplit('__', 1)[1].strip('`')}-{uuid.uuid4().hex[:8]}"
            df.write.partitionBy(*partition).option("path", path).saveAsTable(table)

    save(spark.createDataFrame([], "file_name string, batch int"), progress)
    save(_file_batches(lines, batches), files)
    save(_documents_by_batch(lines, spark.table(files)), prepared, "batch")
    left = spark.table(files).select("batch").distinct().join(spark.table(progress), "batch", "left_anti")
    for run, batch in enumerate(sorted(r["batch"] for r in left.collect())):
        if run == stop_after_batches:
            return False
        docs = spark.table(prepared).where(F.col("batch") == batch).drop("batch")
        if run == 0:
            docs = docs.join(stage.read().select("id"), "id", "left_anti")
        append(stage, docs)
        spark.table(files).where(F.col("batch") == batch).select("file_name", "batch").write.insertInto(progress)
    if stage.count() == 0:
        # Without its progress the load isn't taken for a finished one when it is run again.
        spark.sql(f"DROP TABLE {progress}")
    _finish(coll, stage)
    return True


def _file_batches(lines: DataFrame, batches: int) -> DataFrame:
    """``(file_name, batch)``: ranges of files in arrival order, at most ``batches``."""
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    ranges = files.repartitionByRange(batches, "arrived_at", "file_name")
    return ranges.select("file_name", F.spark_partition_id().alias("batch"))


def _documents_by_batch(lines: DataFrame, file_batches: DataFrame) -> DataFrame:
    """The documents of one full reload, each with the ``batch`` of the file
    its winning line came from.

    The table of files is joined to the documents (one per key) as Spark
    plans it, which broadcasts it only when its measured size allows."""
    cols = [f.name for f in document_schema().fields]
    firsts = first_per_key(documents(lines), "id", line_order(), cols + ["file_name"])
    return firsts.join(file_batches, "file_name").select(*cols, "batch")


def raw_documents(lines: DataFrame) -> DataFrame:
    """``(id, doc)`` per key: the exact text of the first line with that key
    in line order."""
    parsed = parse_lines(lines).where(F.col("status") == "document")
    return first_per_key(parsed, "id", line_order(), ["id", "value"]).withColumnRenamed("value", "doc")


RAW_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("doc", T.StringType())])


def read_raw(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed rows from a raw collection: the key from the ``id`` column, every
    other field of ``schema`` parsed from ``doc`` with exact conversions."""
    parsed = J.parse_once(raw.select("id", "doc"), "doc", "_json").drop("doc")
    fields = T.StructType([f for f in schema.fields if f.name != "id"])
    return with_typed_fields(parsed, fields, json="_json").drop("_json")


def raw_read_schema(inferred: T.StructType, declared: T.StructType | None = None) -> T.StructType:
    """Schema to read a raw collection with: every inferred field, typed as
    declared where a declared type exists (integers as BIGINT)."""
    declared = widened(document_schema() if declared is None else declared)
    known = {f.name: f.dataType for f in declared.fields}
    names = [f.name for f in declared.fields] + [f.name for f in inferred.fields if f.name not in known]
    types = {**{f.name: f.dataType for f in inferred.fields}, **known}
    present = {f.name for f in inferred.fields} | {"id"}
    return T.StructType([T.StructField(n, types[n]) for n in names if n in present or n in known])


def sampled_read_schema(inferred: T.StructType) -> T.StructType:
    """Schema to read a raw collection with when only a sample was inferred: the
    declared fields, whatever the sample shows, and the further fields it holds.
    Fields of known type take that type, as the sample may show only some kinds."""
    declared = widened(declared_schema())
    known = {f.name: f.dataType for f in document_schema().fields}
    further = [f for f in inferred.fields if f.name not in declared.fieldNames()]
    return T.StructType([*declared.fields, *[T.StructField(f.name, known.get(f.name, f.dataType)) for f in further]])
