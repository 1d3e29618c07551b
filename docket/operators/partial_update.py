"""Upserts that merge field by field, so that a missing field never erases a known value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.operators.collection import Collection, stage_parts, swap_in


def latest_values(incoming: DataFrame, key: str = "id", time: str = "ts") -> DataFrame:
    """One row per non-null key.  Each other column holds a struct with its newest
    non-null value ``v`` and that row's time ``t``; the greatest value wins a tie.

    The aggregate combines rows before the shuffle, so a hot key stays small."""
    fields = [c for c in incoming.columns if c != key]
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("t"), F.col(c).alias("v")))) for c in fields]
    return incoming.where(F.col(key).isNotNull()).groupBy(key).agg(*[n.alias(c) for n, c in zip(newest, fields, strict=True)])


def update_fields(coll: Collection, incoming: DataFrame, token: str | None = None, key: str = "id", time: str = "ts") -> None:
    """Merge ``incoming`` into the collection, each field decided by itself.

    A field takes its newest non-null value by ``time`` (null is oldest); on equal
    times an incoming value beats the stored one.  New keys are added.  The stored
    documents are read bucket by bucket in place, and the new version is swapped
    in whole, so a stopped run leaves the target as it was.  The same ``token``
    finishes a stopped run; applying a batch again changes nothing."""
    stored = coll.read()
    new = latest_values(incoming, key, time).repartition(coll.buckets, key)
    fields = [c for c in dict.fromkeys([*stored.columns, *new.columns]) if c != key]
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns])
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in new.columns])
    joined = s.join(n, F.col(f"_s_{key}") == F.col(f"_n_{key}"), "left")

    def merged(c: str) -> Column:
        if c not in new.columns:
            return F.col(f"_s_{c}")
        value = F.col(f"_n_{c}")["v"]
        if c not in stored.columns:
            return value
        own, was, now = F.col(f"_s_{c}"), F.col(f"_s_{time}"), F.col(f"_n_{c}")["t"]
        wins = own.isNull() | was.isNull() | F.coalesce(now >= was, F.lit(False))
        return F.when(F.col(f"_n_{c}").isNotNull() & wins, value).otherwise(own)

    kept = joined.select(F.col(f"_s_{key}").alias(key), *[merged(c).alias(c) for c in fields])
    added = new.join(stored.select(key), key, "left_anti").select(
        key, *[F.col(c)["v"].alias(c) for c in new.columns if c != key])
    swap_in(coll, stage_parts(coll, kept, added, token or uuid.uuid4().hex))
