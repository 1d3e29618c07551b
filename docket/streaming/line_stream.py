"""Continuous loads of JSON Lines files with Structured Streaming.

Arriving files land in a folder as Parquet files of their lines (columns
``line_id, file_name, line_no, arrived_at, value``), one file per arriving
JSON Lines file, in arrival order.  A file source reads them a few files per
micro-batch; ``foreachBatch`` applies each micro-batch to the collection.

Every micro-batch write is safe to replay: Spark re-runs a micro-batch whose
commit was not recorded in the checkpoint, so

* documents are inserted by key (a replay finds its keys stored and adds
  nothing) or swapped in from a staging table named after the batch id,
* side outputs (quarantine, per-file audit, window counts) are deterministic
  per batch and tagged with the batch id; readers drop the repeated rows a
  replay leaves behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docket.functions import json_values as J
from docket.operators import line_checks as C
from docket.operators.collection import Collection, append, stage_parts, swap_in
from docket.operators.keyed_writes import merge_by_key
from docket.schema import LINES_SCHEMA, document_schema
from docket.sources.lines import ORDER_COLUMNS, documents, first_per_key, line_order, parse_lines, with_typed_fields

DOCUMENT_COLUMNS = [f.name for f in document_schema().fields]
LATE_MS = 3_600_000


def read_line_files(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the line files of ``landing`` in arrival order, a few files per
    micro-batch.  Files may sit in subfolders of the landing folder (one per
    day or per arrival, say); folder names are not read as columns."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Run ``handler`` on every micro-batch available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def first_arrival_schema() -> T.StructType:
    """Collection schema of a first-arrival load: the document fields and the
    id of the line that inserted each document."""
    return T.StructType(document_schema().fields + [T.StructField("_line_id", T.LongType())])


def newest_report_schema() -> T.StructType:
    """Collection schema of a newest-report upsert: the document fields and
    the position of the line each document came from."""
    extra = [
        T.StructField("_arrived_at", T.TimestampType()),
        T.StructField("_file_name", T.StringType()),
        T.StructField("_line_no", T.IntegerType()),
    ]
    return T.StructType(document_schema().fields + extra)


class FirstArrivalLoad:
    """Continuous insert-if-absent load: the first line of each key, in
    arrival order, becomes its document; later lines of a loaded key are
    skipped.  Blank, unparsable and keyless lines go to a quarantine side
    output; a per-file audit counts inserted, existing and rejected lines.

    The collection keeps ``_line_id``, the line that inserted each document,
    so the audit of a replayed batch gives the same counts."""

    def __init__(self, coll: Collection, quarantine_path: str, audit_path: str):
        self.coll = coll
        self.quarantine_path = quarantine_path
        self.audit_path = audit_path

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of lines: each line is parsed and typed once,
        kept for the three outputs, then released."""
        typed = with_typed_fields(parse_lines(batch), document_schema()).drop("json")
        # Only lines that are set aside are written as text.
        typed = typed.withColumn("value", F.when(F.col("status") != "document", F.col("value"))).persist()
        try:
            self.write_quarantine(typed, batch_id)
            decided = self.decide(typed).persist()
            try:
                # The insert makes Spark forget what it kept of the collection, so it comes last.
                self.write_audit(typed, decided, batch_id)
                self.insert_documents(decided)
            finally:
                decided.unpersist()
        finally:
            typed.unpersist()

    def write_quarantine(self, typed: DataFrame, batch_id: int) -> None:
        bad = typed.where(F.col("status") != "document").select(
            "line_id", "file_name", "line_no", F.col("status").alias("reason"), "value", F.lit(batch_id).alias("batch_id")
        )
        bad.write.mode("append").parquet(self.quarantine_path)

    def decide(self, typed: DataFrame) -> DataFrame:
        """The first line of each key in the batch, with ``_stored_line``: the
        line that inserted the stored document of that key, if any.  A key
        is new when nothing is stored; the line inserted it when the stored
        document came from this very line (a replayed batch).  Deciding
        again after the insert gives the same answer, so the decision may be
        recomputed at any time.  This is the micro-batch's only read of the
        collection.  The first lines are dealt out by bucket, so the stored keys
        are read in place and the insert moves no document again."""
        docs = typed.where(F.col("status") == "document")
        firsts = first_per_key(docs, "id", line_order(), DOCUMENT_COLUMNS + ["line_id"]).repartition(self.coll.buckets, "id")
        stored = self.coll.read().select(F.col("id").alias("_sid"), F.col("_line_id").alias("_stored_line"))
        joined = firsts.join(stored, firsts["id"] == stored["_sid"], "left")
        return joined.select(*firsts.columns, F.col("_sid").isNotNull().alias("_known"), "_stored_line")

    def insert_documents(self, decided: DataFrame) -> None:
        new = decided.where(~F.col("_known")).select(*DOCUMENT_COLUMNS, F.col("line_id").alias("_line_id"))
        append(self.coll, new)

    def write_audit(self, typed: DataFrame, decided: DataFrame, batch_id: int) -> None:
        inserted_by = decided.where(~F.col("_known") | (F.col("_stored_line") == F.col("line_id")))
        inserting = inserted_by.select(F.col("line_id").alias("_inserting"))
        lines = typed.select("line_id", "file_name", "status")
        joined = lines.join(inserting, lines["line_id"] == inserting["_inserting"], "left")
        is_doc = F.col("status") == "document"
        inserted = is_doc & F.col("_inserting").isNotNull()
        audit = joined.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(inserted).alias("n_inserted"),
            F.count_if(is_doc & ~inserted).alias("n_existing"),
            F.count_if(~is_doc).alias("n_rejected"),
        )
        audit.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.audit_path)

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Run the load over every file available now, then stop."""
        return _run(stream, self.process_batch, checkpoint)

    def documents(self) -> DataFrame:
        return self.coll.read().select(*DOCUMENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        spark = self.coll.spark
        q = spark.read.parquet(self.quarantine_path)
        return q.select("line_id", "file_name", "line_no", "reason", "value").dropDuplicates(["line_id"])

    def audit(self) -> DataFrame:
        spark = self.coll.spark
        a = spark.read.parquet(self.audit_path)
        # A file's lines may span micro-batches; a replayed one counts once.
        counts = ["n_lines", "n_inserted", "n_existing", "n_rejected"]
        return a.dropDuplicates(["batch_id", "file_name"]).groupBy("file_name").agg(*[F.sum(c).alias(c) for c in counts])


class NewestReportUpsert:
    """Continuous upsert: the collection holds, per key, the line with the
    greatest integer ``ts`` (NULL lowest), later lines in arrival order
    winning ties.  A late line never replaces a newer document.

    Each micro-batch writes a new version and swaps it in, staged under a
    name made from the batch id, so a replayed batch finishes the same swap.
    The new version is merged bucket by bucket: stored buckets are read in
    place and only the batch's winners are shuffled to meet them, so the
    cost per micro-batch is one read and one write of the collection, never
    a shuffle of it.  The collection keeps each document's line position
    (``_arrived_at``, ``_file_name``, ``_line_no``) to break ties across
    batches."""

    ORDER = ["_arrived_at", "_file_name", "_line_no"]

    def __init__(self, coll: Collection):
        self.coll = coll

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        docs = documents(batch).select(
            *DOCUMENT_COLUMNS, *[F.col(c).alias(f"_{c}") for c in ORDER_COLUMNS]
        )
        cols = DOCUMENT_COLUMNS + self.ORDER
        rank = F.struct(F.col("ts"), *[F.col(c) for c in self.ORDER])
        winners = docs.groupBy("id").agg(F.max_by(F.struct(*cols), rank).alias("w"))
        winners = winners.select("id", *[F.col("w")[c].alias(c) for c in cols if c != "id"])

        def newer(old, new) -> Column:
            ranked = ["ts"] + self.ORDER
            return F.struct(*[new(c).alias(c) for c in ranked]) > F.struct(*[old(c).alias(c) for c in ranked])

        kept, added = merge_by_key(self.coll.read(), winners, newer, self.coll.buckets)
        swap_in(self.coll, stage_parts(self.coll, kept, added, f"b{batch_id}"))

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return _run(stream, self.process_batch, checkpoint)

    def documents(self) -> DataFrame:
        return self.coll.read().select(*DOCUMENT_COLUMNS)


class QuarantineSummary:
    """Continuous quarantine summary: per arriving file and reason, how many
    lines a load sets aside, the file's line count and their share.

    Each micro-batch counts its own lines per file (one map-side combined
    aggregate) and appends one row per file, tagged with the batch id; no
    state is kept between batches.  The result adds up the rows of each file
    over its batches, once per batch id, so a replayed batch is not counted
    twice and a file whose lines span batches is still counted in full."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = C.quarantine_counts(batch).withColumn("batch_id", F.lit(batch_id))
        counts.write.mode("append").parquet(self.output_path)

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return _run(stream, self.process_batch, checkpoint)

    def result(self) -> DataFrame:
        out = self.spark.read.parquet(self.output_path).dropDuplicates(["batch_id", "file_name"])
        sums = [F.sum(c).alias(c) for c in ["file_lines"] + [f"n_{r}" for r in C.QUARANTINE_REASONS]]
        return C.unfold_quarantine_counts(out.groupBy("file_name").agg(*sums))


def on_time_reports(lines: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Lines that are one JSON object with an integer ``ts`` no more than
    ``late_ms`` before their file's arrival: ``event_time`` (ts as epoch
    milliseconds) and ``dest`` (NULL when missing)."""
    parsed = parse_lines(lines).where(F.col("json").isNotNull())
    ts = J.as_bigint(J.field(F.col("json"), "ts"))
    dest = J.as_string(J.field(F.col("json"), "dest"))
    rows = J.add_once(parsed.select("arrived_at", "json"), {"ts": ts, "dest": dest})
    rows = rows.where(F.col("ts").isNotNull() & (F.col("ts") >= F.unix_millis("arrived_at") - late_ms))
    return rows.select(J.millis_to_time(F.col("ts")).alias("event_time"), "dest")


class WindowCounts:
    """Continuous traffic count: reports per destination in tumbling
    event-time windows.

    Only a line's own arrival decides whether it is late, so one report dated
    far ahead shuts out no other.  Each micro-batch counts its on-time lines
    and appends one row per window and destination, tagged with the batch id;
    no state is kept between batches.  The result adds up the rows once per
    batch id, so a replayed batch is not counted twice.  A window is final once
    its end lies more than ``late_ms`` before the newest arrival."""

    def __init__(self, spark: SparkSession, output_path: str, window: str = "10 minutes", late_ms: int = LATE_MS):
        self.spark = spark
        self.output_path = output_path
        self.window = window
        self.late_ms = late_ms

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = on_time_reports(batch, self.late_ms).groupBy(F.window("event_time", self.window).alias("w"), "dest").agg(
            F.count(F.lit(1)).alias("n_reports"))
        counts.select(F.col("w.start").alias("window_start"), "dest", "n_reports", F.lit(batch_id).alias("batch_id")).write.mode(
            "append").parquet(self.output_path)

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return _run(stream, self.process_batch, checkpoint)

    def result(self) -> DataFrame:
        out = self.spark.read.parquet(self.output_path).dropDuplicates(["batch_id", "window_start", "dest"])
        return out.groupBy("window_start", "dest").agg(F.sum("n_reports").alias("n_reports"))
