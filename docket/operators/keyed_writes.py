"""Writing incoming documents into a collection by key.

The write policies:

* **strict insert** writes the whole batch only when no row breaks the key
  rules (null key, key already stored, key repeated in the batch);
* **insert if absent** adds the first row of each new key and leaves stored
  documents alone;
* **tolerant insert** tries every row, labels each with its outcome
  (``missing_id``, ``conflict``, ``inserted``, ``duplicate``) and appends the
  inserted ones;
* **upsert** replaces each stored document by the last incoming row of its key
  and adds new keys; **upsert if newer** replaces only when the incoming row
  is newer.

"First" and "last" row of a key are given by an ordering column.  All
policies start with one aggregate per key, combined before the shuffle, and
pick winners with ``min_by``/``max_by`` rather than window sorts, so no task
has to hold all rows of a hot key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.operators.collection import Collection, append, stage_parts, swap_in
from docket.schema import TIE_FIELDS
from docket.session import written


def earliest_report() -> Column:
    """Order that makes the earliest report of a plane sort first: smallest
    ``ts`` (nulls last), then the tie fields, nulls first."""
    return F.struct(F.col("ts").isNull(), F.col("ts"), *[F.col(c) for c in TIE_FIELDS])


def latest_report() -> Column:
    """Order that makes the latest report of a plane sort last: greatest
    ``ts`` (nulls lowest), then the tie fields, nulls lowest."""
    return F.struct(F.col("ts"), *[F.col(c) for c in TIE_FIELDS])


def incoming_keys(stored: DataFrame, incoming: DataFrame, key: str = "id", *picked: Column) -> DataFrame:
    """One row per distinct incoming key, NULL included: ``key``, its number of
    rows ``n_rows``, whether it ``is_stored``, and the aggregates ``picked``.

    Rows are combined before the shuffle, so the join with the stored keys
    sees each key once, however often it came in."""
    per_key = incoming.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n_rows"), *picked)
    known = stored.select(F.col(key).alias("stored_key"))
    return per_key.join(known, per_key["key"] == known["stored_key"], "left").withColumn(
        "is_stored", F.col("stored_key").isNotNull()).drop("stored_key")


@dataclass(frozen=True)
class InsertCounts:
    """What an insert-if-absent load did with its incoming rows."""

    incoming_rows: int
    added: int
    skipped_stored: int
    skipped_null: int
    skipped_repeat: int


def insert_if_absent(coll: Collection, incoming: DataFrame, first: Column, key: str = "id") -> InsertCounts:
    """Append the first row (by ``first``) of every incoming key that is not stored.

    Stored documents are never rewritten; rows with a NULL key are not
    written.  The new documents are chosen once and kept in the session's
    checkpoint folder; both the counts and the append read them from there."""
    document = F.min_by(F.struct(*[F.col(f"`{c}`") for c in incoming.columns]), first).alias("document")
    keys = incoming_keys(coll.read(), incoming, key, document)
    is_new = F.col("key").isNotNull() & ~F.col("is_stored")
    keys = written(keys.withColumn("document", F.when(is_new, F.col("document"))), "incoming_keys")
    n = keys.agg(
        F.sum("n_rows").alias("incoming"),
        F.count_if(is_new).alias("added"),
        F.sum(F.when(F.col("is_stored"), F.col("n_rows"))).alias("stored"),
        F.sum(F.when(F.col("key").isNull(), F.col("n_rows"))).alias("null"),
    ).first()
    incoming_rows, added, stored, null = (int(x or 0) for x in n)
    append(coll, keys.where(is_new).select("document.*"))
    return InsertCounts(incoming_rows, added, stored, null, incoming_rows - added - stored - null)


def append_new_keys(coll: Collection, docs: DataFrame, key: str = "id") -> None:
    """Insert-if-absent for documents already unique by key: append those
    whose key is not stored."""
    append(coll, docs.join(coll.read().select(key), key, "left_anti"))


def tolerant_insert(coll: Collection, incoming: DataFrame, first: Column, outcome_path: str, key: str = "id") -> DataFrame:
    """Try every incoming row; append the inserted ones; return every incoming
    row labelled with its outcome.

    Outcomes are decided and written to ``outcome_path`` before the append,
    so the returned rows do not change once the target holds the new keys.

    Incoming rows are numbered and written first, so the row that wins a key is
    known by its number.  The join that labels the rows reads two written
    tables, which lets Spark split a key with very many rows; rows with a NULL
    key stay out of it."""
    cols = incoming.columns
    rows = written(incoming.withColumn("__row", F.monotonically_increasing_id()), "incoming_rows")
    named = rows.where(F.col(key).isNotNull())
    winner = F.min_by("__row", F.struct(first, F.col("__row"))).alias("winner")
    keys = written(incoming_keys(coll.read(), named, key, winner), "incoming_keys")
    outcome = (
        F.when(F.col("is_stored"), "conflict")
        .when(F.col("__row") == F.col("winner"), "inserted")
        .otherwise("duplicate")
    )
    labels = keys.select(F.col("key").alias("__key"), "is_stored", "winner")
    labelled = named.join(labels, named[key] == labels["__key"]).select(*[named[c] for c in cols], outcome.alias("outcome"))
    nameless = rows.where(F.col(key).isNull()).select(*cols, F.lit("missing_id").alias("outcome"))
    labelled.unionByName(nameless).write.mode("errorifexists").parquet(outcome_path)
    decided = coll.spark.read.parquet(outcome_path)
    append(coll, decided.where(F.col("outcome") == "inserted").select(*cols))
    return decided


class KeyRuleViolation(Exception):
    """A strict insert found rows that break the key rules; nothing was written."""

    def __init__(self, violations: DataFrame, count: int):
        super().__init__(f"strict insert refused: {count} key rule violation group(s)")
        self.violations = violations
        self.count = count


def key_violations(stored: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Violation groups of a strict insert: ``missing_id`` (all rows with a
    NULL key), ``conflict`` (per stored key) and ``duplicate`` (per new key
    found on more than one incoming row)."""
    reason = (
        F.when(F.col("key").isNull(), "missing_id")
        .when(F.col("is_stored"), "conflict")
        .when(F.col("n_rows") > 1, "duplicate")
    )
    found = incoming_keys(stored, incoming, key).select(reason.alias("reason"), F.col("key").alias("id"), "n_rows")
    return found.where(F.col("reason").isNotNull())


def strict_insert(coll: Collection, incoming: DataFrame, violations_path: str, key: str = "id") -> DataFrame:
    """Append the whole batch only when it breaks no key rule.

    Every rule is checked before anything is written.  Violations are written
    to ``violations_path``; when there are any the target is left unchanged
    and :class:`KeyRuleViolation` is raised, carrying them."""
    key_violations(coll.read(), incoming, key).write.mode("errorifexists").parquet(violations_path)
    found = coll.spark.read.parquet(violations_path)
    n = found.count()
    if n:
        raise KeyRuleViolation(found, n)
    append(coll, incoming)
    return found


def latest_incoming(incoming: DataFrame, last: Column, key: str = "id") -> DataFrame:
    """One row per non-null incoming key: the row that sorts last by ``last``.

    The key is taken from the grouping column, so the result stays
    hash-partitioned by key for a join that follows."""
    cols = incoming.columns
    payload = F.struct(*[F.col(c) for c in cols])
    winners = incoming.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, last).alias("_w"))
    return winners.select(*[(F.col(key) if c == key else F.col("_w")[c]).alias(c) for c in cols])


def merge_by_key(
    stored: DataFrame,
    winners: DataFrame,
    take_new: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
    buckets: int,
    key: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Merge ``winners`` (unique by key) into stored documents, in two parts:

    * ``kept``: every stored document, replaced by the winner of its key where
      ``take_new(s, w)`` holds (``s(c)`` and ``w(c)`` give column ``c`` of
      the stored and of the winning row);
    * ``added``: the winners whose key is not stored.

    Winners are hash-partitioned by key into the collection's bucket count,
    so the join reads a bucketed collection in place and ``kept`` stays laid
    out by bucket: writing it back as a bucketed table needs no shuffle of
    the stored documents.  Only the incoming side is ever shuffled."""
    cols = list(dict.fromkeys(stored.columns + winners.columns))
    laid_out = winners.repartition(buckets, key)
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns])
    w = laid_out.select(*[F.col(c).alias(f"_w_{c}") for c in winners.columns])
    joined = s.join(w, s[f"_s_{key}"] == w[f"_w_{key}"], "left")

    def old(c: str) -> Column:
        return F.col(f"_s_{c}") if c in stored.columns else F.lit(None)

    def new(c: str) -> Column:
        return F.col(f"_w_{c}") if c in winners.columns else F.lit(None)

    replace = F.col(f"_w_{key}").isNotNull() & take_new(old, new)
    kept = joined.select(
        *[(old(c) if c == key else F.when(replace, new(c)).otherwise(old(c))).alias(c) for c in cols]
    )
    added = laid_out.join(stored.select(key), key, "left_anti")
    return kept, added


def _always(old: Callable[[str], Column], new: Callable[[str], Column]) -> Column:
    return F.lit(True)


def newer_ts(ts: str = "ts") -> Callable[[Callable[[str], Column], Callable[[str], Column]], Column]:
    """Replace only when the incoming ``ts`` is greater, or the stored one is
    NULL and the incoming one is not."""

    def take(old: Callable[[str], Column], new: Callable[[str], Column]) -> Column:
        return (new(ts) > old(ts)) | (old(ts).isNull() & new(ts).isNotNull())

    return take


def stage_upsert(coll: Collection, incoming: DataFrame, last: Column, token: str, only_newer: bool = False) -> str:
    """First step of an upsert: write the full result as load ``token``'s
    staging table (kept as it is if an earlier run finished it).

    The last incoming row of each key replaces the stored document (with
    ``only_newer``, only when its ``ts`` is newer) or is added."""
    winners = latest_incoming(incoming, last)
    kept, added = merge_by_key(coll.read(), winners, newer_ts() if only_newer else _always, coll.buckets)
    return stage_parts(coll, kept, added, token)


def upsert(coll: Collection, incoming: DataFrame, last: Column, token: str | None = None, only_newer: bool = False) -> Collection:
    """Upsert ``incoming`` into the collection through a staged swap.

    Applying the same batch again changes nothing, and a stopped run is
    finished by running again with the same ``token``."""
    swap_in(coll, stage_upsert(coll, incoming, last, token or uuid.uuid4().hex, only_newer))
    return coll
