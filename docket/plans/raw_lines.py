"""Jobs over raw JSON Lines as they arrive: line counts, repeats, validation,
schema inference and drift, freshness, raw and typed loads, reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions import json_values as J
from docket.operators import keyed_writes as W
from docket.operators import line_checks as C
from docket.operators import reload as R
from docket.operators.collection import add_missing_columns, conform_to, create_collection, suggested_buckets
from docket.operators.document_kinds import field_sets, frequent_closed_sets
from docket.operators.key_sketches import shared_keys, sketch_files
from docket.plans.keyed_loads import stored_planes
from docket.schema import document_schema
from docket.session import new_database, written
from docket.sources.lines import ORDER_COLUMNS, documents, first_per_key, line_order, parse_lines
from docket.sources.tables import plane_docs, plane_lines

DOCUMENT_COLUMNS = [f.name for f in document_schema().fields]


def raw_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file as an unparsed text read gives them, and blank lines."""
    lines = plane_lines(spark, folder)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(J.is_blank(F.col("value"))).alias("n_blank")
    )


def exact_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank line texts delivered more than once, byte for byte."""
    lines = plane_lines(spark, folder).where(~J.is_blank(F.col("value")))
    groups = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min_by("line_id", line_order()).alias("first_line_id"),
    )
    return groups.where(F.col("n_lines") > 1)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a JSON Lines load: quarantine every line a load cannot take,
    with the first reason that applies, and load all the others.

    Lines are parsed, checked and typed in one pass and written once to the
    job's folder; the quarantine (beside the loaded collection) and the load
    both read that copy instead of parsing the JSON again."""
    db, work = new_database(spark, "quarantine")
    lines = plane_lines(spark, folder)
    checked = C.checked_lines(lines)
    checked.write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    bad = checked.where(F.col("reason").isNotNull())
    bad.select("line_id", "file_name", "line_no", "reason", "value").write.parquet(f"{work}/quarantine")
    coll = create_collection(spark, f"`{db}`.planes", f"{work}/planes", document_schema(), None, suggested_buckets(lines))
    docs = checked.where(F.col("reason").isNull())
    W.append_new_keys(coll, first_per_key(docs, "id", line_order(), DOCUMENT_COLUMNS))
    return spark.read.parquet(f"{work}/quarantine")


def declared_schema_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines read with the declared plane schema; broken lines kept, with
    their text in ``corrupt``."""
    return C.declared_scan(plane_lines(spark, folder))


def inferred_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Schema inferred from every line, as a load with an inferred schema sees it."""
    return C.inferred_schema(plane_lines(spark, folder))


def sampled_schema_inference(spark: SparkSession, folder: str, ratio: float = 0.25, seed: int = 7) -> DataFrame:
    """Schema inferred from a random sample of the lines (ratio below 1):
    one pass over a fraction of the documents instead of all of them.
    Rare fields may be missed and rare kinds may not widen a type."""
    lines = plane_lines(spark, folder).sample(fraction=ratio, seed=seed)
    return C.inferred_schema(lines)


def schema_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and field, the JSON value kinds that occur."""
    return C.schema_drift(plane_lines(spark, folder))


LATE_MS = 3_600_000


def file_freshness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: arrival time, documents, their ts range, late documents
    (ts more than an hour before arrival) and seconds-based ts."""
    parsed = parse_lines(plane_lines(spark, folder))
    ts = J.as_bigint(J.field(F.col("json"), "ts"))
    is_doc = F.col("json").isNotNull()
    rows = parsed.select("file_name", "arrived_at", is_doc.alias("_doc"), F.when(is_doc, ts).alias("_ts"))
    return rows.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_if(F.col("_doc")).alias("n_documents"),
        F.min("_ts").alias("min_ts"),
        F.max("_ts").alias("max_ts"),
        F.count_if(F.col("_ts") < F.unix_millis(F.col("arrived_at")) - LATE_MS).alias("n_late"),
        F.count_if(F.col("_ts") < 100_000_000_000).alias("n_seconds_ts"),
    )


def flatten_nested_meta(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse nested ``meta`` object flattened into plain columns."""
    parsed = parse_lines(plane_lines(spark, folder)).where(F.col("json").isNotNull())
    meta = J.field(F.col("json"), "meta")
    with_meta = parsed.where(J.kind(meta) == "object").select("line_id", "id", meta.alias("m"))
    m = F.col("m")
    tags = J.field(m, "tags")
    tag_list = F.try_variant_get(tags, "$", "array<variant>")
    return with_meta.select(
        "line_id",
        "id",
        J.as_string(J.field(m, "src")).alias("meta_src"),
        J.as_double(J.field(m, "q")).alias("meta_q"),
        F.when(J.kind(tags) == "array", F.size(tag_list)).cast("int").alias("n_tags"),
        F.when(J.kind(tags) == "array", J.as_string(F.get(tag_list, 0))).alias("first_tag"),
    )


def airport_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose decoded ``dest`` equals the most frequent destination name
    exactly, whether written with escapes or in raw Unicode."""
    parsed = parse_lines(plane_lines(spark, folder)).where(F.col("json").isNotNull())
    dests = parsed.select("line_id", J.as_string(J.field(F.col("json"), "dest")).alias("dest")).where(
        F.col("dest").isNotNull()
    )
    top = (
        dests.groupBy("dest").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("dest").asc())
        .limit(1)
        .select(F.col("dest").alias("_name"))
    )
    return dests.join(F.broadcast(top), dests["dest"] == top["_name"]).select("line_id", "dest")


def approx_distinct_keys_per_file(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per file, an estimate of its distinct document keys (HyperLogLog++,
    relative standard deviation ``rsd``): one small sketch per file merged
    across tasks instead of a shuffle of every key."""
    parsed = parse_lines(plane_lines(spark, folder))
    key = F.when(F.col("json").isNotNull(), F.col("id"))
    return parsed.groupBy("file_name").agg(F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys"))


def document_kinds(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Which fields occur together in at least one in a hundred documents, and in how many."""
    return frequent_closed_sets(field_sets(plane_lines(spark, folder)), least_share)


def files_sharing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How many document keys each two files have in common, estimated from stored sketches."""
    return shared_keys(written(sketch_files(plane_lines(spark, folder)), "key_sketches"))


def raw_document_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store each document line's exact text under its key in a raw
    collection, the first line per key winning (insert if absent)."""
    raw = _raw_collection(spark, folder, "raw_load")
    return raw.read()


def _raw_collection(spark: SparkSession, folder: str, label: str):
    db, work = new_database(spark, label)
    lines = plane_lines(spark, folder)
    raw = create_collection(spark, f"`{db}`.raw_planes", f"{work}/raw_planes", R.RAW_SCHEMA, None, suggested_buckets(lines))
    W.append_new_keys(raw, R.raw_documents(lines))
    return raw


def raw_collection_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw collection back as typed rows, the schema inferred from
    every stored document and typed as declared where a type is declared."""
    raw = _raw_collection(spark, folder, "raw_typed")
    inferred = C.inferred_struct(raw.read().select(F.col("doc").alias("value")))
    schema = R.raw_read_schema(inferred)
    return R.read_raw(raw.read(), schema).select(*[c for c in DOCUMENT_COLUMNS])


def sampled_collection_read(spark: SparkSession, folder: str, ratio: float = 0.1, seed: int = 7) -> DataFrame:
    """Read the raw collection back as typed rows, its fields found from a random
    share of the documents.  A rare field that the share lacks reads as null."""
    raw = _raw_collection(spark, folder, "raw_sampled").read()
    sample = raw if ratio >= 1 else raw.sample(fraction=ratio, seed=seed)
    inferred = C.inferred_struct(sample.select(F.col("doc").alias("value")))
    rows = R.read_raw(raw, R.sampled_read_schema(inferred))
    return conform_to(rows, document_schema()).select(*DOCUMENT_COLUMNS)


def reload_collection_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Full reload: the stored plane collection replaced by the documents of
    the JSON Lines files, one per key."""
    coll, _ = stored_planes(spark, folder, "reload")
    R.reload(coll, plane_lines(spark, folder))
    return coll.read().select(*DOCUMENT_COLUMNS)


def reload_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts around a full reload: the fresh empty version before, the
    loaded collection after, lines read and lines not loaded."""
    coll, _ = stored_planes(spark, folder, "reload_audit")
    counts = R.reload(coll, plane_lines(spark, folder))
    row = (counts.count_before, counts.count_after, counts.lines_read, counts.lines_read - counts.count_after)
    return spark.createDataFrame([row], "count_before bigint, count_after bigint, lines_read bigint, lines_skipped bigint")


def resume_interrupted_reload(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """A reload in batches of files, stopped after its first batch and then
    started again with the same token; ends as one uninterrupted reload."""
    coll, _ = stored_planes(spark, folder, "resume_reload")
    lines = plane_lines(spark, folder)
    R.resumable_reload(coll, lines, "reload_0001", batches, stop_after_batches=1)
    R.resumable_reload(coll, lines, "reload_0001", batches)
    return coll.read().select(*DOCUMENT_COLUMNS)


def schema_evolving_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert documents carrying the new nested ``meta`` field: the column is
    added to the collection first, so stored rows read it as NULL."""
    coll, _ = stored_planes(spark, folder, "evolving_upsert")
    docs = documents(plane_lines(spark, folder))
    add_missing_columns(coll, document_schema())
    last = F.struct(F.col("ts"), *[F.col(c) for c in ORDER_COLUMNS])
    winners = W.latest_incoming(docs, last).select(*DOCUMENT_COLUMNS)
    W.upsert(coll, winners, F.lit(0))
    return coll.read().select(*DOCUMENT_COLUMNS)



def quarantine_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and reason, how many lines a load would quarantine, with the
    file's line count, to rank the feeds that send bad lines."""
    return C.quarantine_summary(plane_lines(spark, folder))


def late_report_share_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination (NULL when missing), the reports with an integer ts, how
    many arrived more than an hour after their ts, and that share: a sign of
    slow feeds for the routes into that airport."""
    parsed = parse_lines(plane_lines(spark, folder)).where(F.col("json").isNotNull())
    fields = J.add_once(
        parsed.select("arrived_at", "json"),
        {"ts": J.as_bigint(J.field(F.col("json"), "ts")), "dest": J.as_string(J.field(F.col("json"), "dest"))},
    ).where(F.col("ts").isNotNull())
    late = F.col("ts") < F.unix_millis("arrived_at") - LATE_MS
    per_dest = fields.groupBy("dest").agg(F.count(F.lit(1)).alias("n_reports"), F.count_if(late).alias("n_late"))
    return per_dest.select("dest", "n_reports", "n_late", (F.col("n_late") / F.col("n_reports")).alias("late_share"))


def stale_share_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrived file: its document lines, those whose key is stored, how
    many of these are older than the stored document (both ``ts`` integers,
    compared as written) and that share.  A file with a high share replays
    old data that a plain upsert would roll back.

    Lines are first counted per (file, key, ts) on the map side, so repeated
    lines and a plane reported many times shrink before the join with the
    stored keys; the stored side is unique by key, so the join never
    multiplies rows."""
    parsed = parse_lines(plane_lines(spark, folder)).where(F.col("status") == "document")
    rows = J.add_once(parsed.select("file_name", "id", "json"), {"ts": J.as_bigint(J.field(F.col("json"), "ts"))})
    per_key = rows.groupBy("file_name", "id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    stored = plane_docs(spark, folder).select(F.col("id").alias("_sid"), F.col("ts").alias("_sts"))
    joined = per_key.join(stored, per_key["id"] == stored["_sid"], "left")
    n = F.col("_n")
    stale = F.coalesce(F.col("ts") < F.col("_sts"), F.lit(False))
    per_file = joined.groupBy("file_name").agg(
        F.sum(n).alias("n_documents"),
        F.sum(F.when(F.col("_sid").isNotNull(), n).otherwise(0)).alias("n_stored_key"),
        F.sum(F.when(stale, n).otherwise(0)).alias("n_stale"),
    )
    return per_file.select(
        "file_name",
        *[F.col(c).cast("bigint").alias(c) for c in ["n_documents", "n_stored_key", "n_stale"]],
        F.when(F.col("n_stored_key") > 0, F.col("n_stale") / F.col("n_stored_key")).alias("stale_share"),
    )
