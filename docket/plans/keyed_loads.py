"""Jobs that load incoming plane reports into the stored plane collection.

Each job takes ``(spark, folder)``: ``folder`` holds the input tables.  It
stores ``plane_docs`` as a fresh collection in its own database under the
session's checkpoint folder, performs the load for real, and returns what it
reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import keyed_writes as W
from docket.operators.caller_queries import count_queries
from docket.operators.collection import Collection, create_collection
from docket.operators.near_keys import one_error_apart
from docket.operators.partial_update import update_fields
from docket.operators.retention import archive_documents
from docket.plans.plane_reports import epoch_millis
from docket.schema import COLLECTION_ORDER, VALUE_FIELDS, declared_schema, widened
from docket.session import new_database, written
from docket.sources.tables import plane_docs, plane_updates

def stored_planes(spark: SparkSession, folder: str, label: str, buckets: int | None = None) -> tuple[Collection, str]:
    """Store ``plane_docs`` as a new collection (buckets sized from the data
    unless given); returns it and a scratch folder."""
    db, work = new_database(spark, label)
    coll = create_collection(
        spark, f"`{db}`.planes", f"{work}/planes", declared_schema(), plane_docs(spark, folder), buckets
    )
    return coll, work


def _collection_columns(df: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in widened(declared_schema()).fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in COLLECTION_ORDER])


def insert_if_absent_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add incoming plane reports whose key is not stored; keep stored ones.

    For each new key the earliest report is written (smallest ts, nulls
    last; ties by the other fields, nulls first)."""
    coll, _ = stored_planes(spark, folder, "insert_if_absent")
    W.insert_if_absent(coll, plane_updates(spark, folder), W.earliest_report())
    return _collection_columns(coll.read())


def insert_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts before and after an insert-if-absent load, and what happened to
    every incoming row."""
    coll, _ = stored_planes(spark, folder, "insert_audit")
    before = coll.count()
    counts = W.insert_if_absent(coll, plane_updates(spark, folder), W.earliest_report())
    after = coll.count()
    print(f"count before: {before}")
    print(f"count after: {after}")
    row = (before, after, after - before, counts.skipped_stored, counts.skipped_null, counts.skipped_repeat, counts.incoming_rows)
    return spark.createDataFrame(
        [row],
        "count_before bigint, count_after bigint, added bigint, skipped_stored bigint, "
        "skipped_null bigint, skipped_repeat bigint, incoming_rows bigint",
    )


def upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored documents by the latest incoming report of their key
    (even when it is older than the stored one) and add new keys."""
    coll, _ = stored_planes(spark, folder, "upsert")
    W.upsert(coll, plane_updates(spark, folder), W.latest_report())
    return _collection_columns(coll.read())


def upsert_if_newer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert where a stale incoming report never overwrites a newer stored one."""
    coll, _ = stored_planes(spark, folder, "upsert_newer")
    W.upsert(coll, plane_updates(spark, folder), W.latest_report(), only_newer=True)
    return _collection_columns(coll.read())


def resume_interrupted_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """An upsert stopped after staging its result, then run again.

    The first run stages the full new version and stops before the swap; the
    rerun, given the same load token, finds the finished staging table and
    only swaps it in.  A third run of the same batch changes nothing."""
    coll, _ = stored_planes(spark, folder, "resume_upsert")
    incoming = plane_updates(spark, folder)
    token = "batch_0001"
    W.stage_upsert(coll, incoming, W.latest_report(), token)
    W.upsert(coll, incoming, W.latest_report(), token=token)
    W.upsert(coll, incoming, W.latest_report(), token="batch_0001_again")
    return _collection_columns(coll.read())


def collection_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Change report of an upsert: per key after the load, whether it was
    added, replaced (and how many of its ten fields changed) or unchanged."""
    stored = _collection_columns(plane_docs(spark, folder))
    winners = _collection_columns(W.latest_incoming(plane_updates(spark, folder), W.latest_report()))
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in COLLECTION_ORDER])
    w = winners.select(*[F.col(c).alias(f"w_{c}") for c in COLLECTION_ORDER])
    j = s.join(w, s["s_id"] == w["w_id"], "full_outer")
    changed = sum((~F.col(f"s_{c}").eqNullSafe(F.col(f"w_{c}"))).cast("int") for c in VALUE_FIELDS)
    change = (
        F.when(F.col("s_id").isNull(), "added")
        .when(F.col("w_id").isNull(), "unchanged")
        .otherwise("replaced")
    )
    return j.select(
        F.coalesce("w_id", "s_id").alias("id"),
        change.alias("change"),
        F.when(F.col("s_id").isNotNull() & F.col("w_id").isNotNull(), changed).cast("int").alias("n_fields_changed"),
    )


def strict_insert_check(spark: SparkSession, folder: str) -> DataFrame:
    """Strict bulk insert of the incoming batch: the key rule violations found.

    When there are none, the whole batch is appended; otherwise nothing is
    written and the violation groups are returned."""
    coll, work = stored_planes(spark, folder, "strict_insert")
    try:
        return W.strict_insert(coll, plane_updates(spark, folder), f"{work}/violations")
    except W.KeyRuleViolation as refused:
        return refused.violations


def tolerant_insert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Error-tolerant insert: every incoming row with its outcome."""
    coll, work = stored_planes(spark, folder, "tolerant_insert")
    incoming = plane_updates(spark, folder).select(*COLLECTION_ORDER)
    return W.tolerant_insert(coll, incoming, W.earliest_report(), f"{work}/outcomes")


def collection_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of documents in the stored plane collection, across all buckets."""
    docs = plane_docs(spark, folder)
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def stored_documents_of_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents whose key occurs in the incoming batch: a key-list
    lookup against the bucketed collection (a semi join that shuffles only
    the incoming keys, map-side deduplicated)."""
    coll, _ = stored_planes(spark, folder, "key_list_lookup")
    keys = plane_updates(spark, folder).where(F.col("id").isNotNull()).select("id")
    return _collection_columns(coll.read().join(keys, "id", "left_semi"))


def near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming keys that aren't stored but are one typing error away from a stored key,
    with the number of reports that carry them."""
    stored = plane_docs(spark, folder).select("id")
    incoming = plane_updates(spark, folder).where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("n_rows"))
    unknown = written(incoming.join(stored, "id", "left_anti"), "unknown_keys")
    pairs = one_error_apart(unknown.select("id"), stored)
    return pairs.join(unknown, pairs["key"] == unknown["id"]).select(
        F.col("key").alias("incoming_id"), F.col("other").alias("stored_id"), "n_rows")


def partial_update_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming plane reports into the stored documents field by field: each
    field keeps its newest known value."""
    coll, _ = stored_planes(spark, folder, "partial_update")
    update_fields(coll, plane_updates(spark, folder))
    return _collection_columns(coll.read())


def archive_old_documents(spark: SparkSession, folder: str, cutoff_ms: int = 1_778_112_000_000) -> DataFrame:
    """Move documents reported before the cutoff (7 May 2026) into an archive; every
    document with the place where it is now."""
    coll, work = stored_planes(spark, folder, "retention")
    archive = create_collection(spark, f"{coll.table}_archive", f"{work}/archive", declared_schema(), None, coll.buckets)
    archive_documents(coll, archive, epoch_millis(F.col("ts")) < cutoff_ms)
    places = [c.read().withColumn("place", F.lit(place)) for c, place in ((coll, "collection"), (archive, "archive"))]
    both = places[0].unionByName(places[1])
    return both.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_schema().fields], "place")


#: Sample queries of a caller: name, what to read from the collection, what to ask of it.
CALLER_QUERIES = [
    ("boarding", "SELECT * FROM c WHERE c.secsToDep >= 0", "SELECT c.id, c.orig FROM c WHERE c.secsToDep < 600"),
    ("hubs", "SELECT c.dest FROM c WHERE c.secsToDep = -1", "SELECT c.dest FROM c GROUP BY c.dest HAVING COUNT(*) > 9"),
    ("dropped", "SELECT c.id FROM c", "SELECT c.dest FROM c"),
    ("flights", "SELECT * FROM c", "SELECT c.date, c.delay FROM c WHERE c.destination = 'SFO'"),
]


def caller_query_counts(
    spark: SparkSession, folder: str, queries: list[tuple[str, str, str]] = CALLER_QUERIES
) -> DataFrame:
    """How many rows each of the caller's queries returns; why one can't run is printed."""
    coll, _ = stored_planes(spark, folder, "caller_queries")
    counts = count_queries(coll, queries)
    for count in counts:
        if count.error is not None:
            print(f"query {count.name} can't run: {count.error}")
    return spark.createDataFrame([(c.name, c.error is None, c.n_rows) for c in counts], "name string, ok boolean, n_rows bigint")
