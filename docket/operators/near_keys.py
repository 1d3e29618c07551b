"""Keys that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.session import written

#: How many characters at either end of long keys are compared first.
END = 8


def _without(key: Column, place: Column) -> Column:
    """``key`` without its character number ``place``, from 1; whole for place 0."""
    return F.when(place == 0, key).otherwise(
        F.concat(F.substring(key, F.lit(1), place - 1), F.substring(key, place + 1, F.length(key))))


def _shortened(keys: DataFrame, side: str) -> DataFrame:
    """Each key as it is and without each of its characters in turn.  Both texts are
    hashes, so that long keys take no more room than short ones."""
    key = F.col("key")
    placed = keys.select(key, F.xxhash64(key).alias(f"{side}_hash"), F.explode(F.sequence(F.lit(0), F.length(key))).alias(f"{side}_place"))
    return placed.select(f"{side}_hash", f"{side}_place", F.xxhash64(_without(key, F.col(f"{side}_place"))).alias("rest"))


def _ends(keys: DataFrame) -> DataFrame:
    """Each long key with a hash of its first and one of its last characters."""
    key, size = F.col("key"), F.length("key")
    first = F.xxhash64(F.lit("first"), F.substring(key, F.lit(1), F.lit(END)))
    last = F.xxhash64(F.lit("last"), F.substring(key, size - END + 1, F.lit(END)))
    return keys.where(size > 2 * END).select("key", F.explode(F.array(first, last)).alias("end"))


def _shared_ends(keys: DataFrame, others: DataFrame) -> DataFrame:
    """The ends that long keys of both inputs have, written.

    They are mostly few.  Spark sees that from the files, and then sends them to the keys
    instead of shuffling the keys."""
    both = _ends(keys).select("end", F.lit(1).alias("side")).union(_ends(others).select("end", F.lit(2)))
    return written(both.groupBy("end").agg(F.bit_or("side").alias("sides")).where("sides = 3").select("end"), "key_ends")


def _near_by_end(keys: DataFrame, others: DataFrame, ends: DataFrame) -> DataFrame:
    """``keys`` without those that can't be one error away from any of ``others``: short
    ones by their length, long ones by the ``ends`` that both inputs have.

    One error changes a key's length by one at most.  It changes the first or the last
    characters of a long key, never both."""
    size = F.length("key")
    # A key one error away may be one character shorter.
    is_long = size > 2 * END + 1
    # Only lengths of short keys, so these are a few rows for any number of keys.
    near_sizes = others.where(size <= 2 * END + 2).select(F.explode(F.array(size - 1, size, size + 1)).alias("near_size")).distinct()
    short = keys.where(~is_long).join(F.broadcast(near_sizes), size == F.col("near_size"), "left_semi")
    return short.unionByName(_ends(keys.where(is_long)).join(ends, "end", "left_semi").select("key").distinct())


def _named(met: DataFrame, keys: DataFrame, side: str) -> DataFrame:
    """``met`` with the keys that its hashes stand for."""
    return met.join(keys.select(F.xxhash64("key").alias(f"{side}_hash"), F.col("key").alias(f"{side}_key")), f"{side}_hash")


def one_error_apart(keys: DataFrame, others: DataFrame) -> DataFrame:
    """All pairs ``(key, other)`` of which one becomes the other by inserting, removing or
    replacing one character, or by swapping two neighbours.

    Both inputs have one column of distinct, non-null keys.  Two keys one error apart are
    equal once at most one character is taken out of each, so an equality join finds
    them.  Only keys that differ in one place meet there: no key brings
    together more than its length times the number of different characters."""
    keys, others = keys.toDF("key"), others.toDF("key")
    ends = _shared_ends(keys, others)
    keys, others = _near_by_end(keys, others, ends), _near_by_end(others, keys, ends)
    place_a, place_b = F.col("a_place"), F.col("b_place")
    one_is_shorter = (place_a == 0) != (place_b == 0)
    both = (place_a > 0) & (place_b > 0)
    neighbours = F.abs(place_a - place_b) == 1
    met = _shortened(keys, "a").join(_shortened(others, "b"), "rest").where(
        (F.col("a_hash") != F.col("b_hash")) & (one_is_shorter | both & ((place_a == place_b) | neighbours))).drop("rest")
    # Hashes only bring keys together; the texts decide.
    met = _named(_named(met, keys, "a"), others, "b")
    taken_a, taken_b = (F.substring(F.col(f"{s}_key"), F.col(f"{s}_place"), F.lit(1)) for s in "ab")
    found = met.where(
        (F.col("a_key") != F.col("b_key")) & (one_is_shorter | (place_a == place_b) | (taken_a == taken_b))
        & (_without(F.col("a_key"), place_a) == _without(F.col("b_key"), place_b)))
    return found.select(F.col("a_key").alias("key"), F.col("b_key").alias("other")).distinct()
