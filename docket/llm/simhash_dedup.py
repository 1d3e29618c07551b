"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A SimHash is a 64-bit fingerprint in which near copies differ in few bits.
To find all pairs within ``radius`` bits, fingerprints are grouped by what
2 ** (radius + 1) - 1 bit masks leave of them.  The masks are built so that
for any ``radius`` bit positions at least one mask hides them all: every pair
within the radius has equal masked values in some table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.llm.components import connected_components
from docket.session import numbered, written

BITS = 64
_SEED = 42


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` of the 64 bits.

    Bit ``i`` has a non-zero vector over GF(2) with ``radius + 1``
    coordinates, and so has each mask; the mask shows the bits whose vector
    has an odd product with its own.  For ``radius`` vectors there is always
    a mask vector with even products with all of them.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = zip(*[words[i:] for i in range(shingle)], strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(x), _SEED) for x in joined], "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row ``(id, fingerprint BIGINT)`` per document.

    Letters A-Z count as lower case; words are runs of anything but ASCII
    blanks.  Every shingle of ``shingle`` words votes with its XXH64, repeats
    included.  A shorter text is one shingle.  A null, empty or blank text
    has fingerprint 0.
    """

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("id"), F.arrow_udf(each, "bigint")(F.col(text_col)).alias("fingerprint"))


def _flips(hidden: int, most: int) -> list[int]:
    """All values with at most ``most`` bits set, all of them in ``hidden``."""
    bits, found = [1 << i for i in range(BITS) if hidden >> i & 1], {0}
    for _ in range(most):
        found |= {f | b for f in found for b in bits}
    return sorted(found)


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints within ``radius`` bits.

    Not every close pair gets a link of its own, but any two close
    fingerprints are joined by links.

    Fingerprints meet in the covering tables.  Those that share a masked value
    with another are compared through hubs: a hub is a fingerprint with up to
    half the radius (rounded up) of its hidden bits changed.  Two fingerprints
    are within the radius exactly if they share a hub that is within half the
    radius, rounded down, of one of them.  So a crowded table entry costs rows
    in proportion to its members, not to its pairs, and a hub has no more
    members than a fingerprint has hubs.
    """
    masks = covering_masks(radius)
    table = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shown"))
        for i, m in enumerate(masks)]))
    keyed = prints.select("fingerprint").distinct().select("fingerprint", table.alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("mask", "shown").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    flips = F.array(*[
        F.array(*[F.lit(_signed(f)) for f in _flips(~m & (1 << BITS) - 1, (radius + 1) // 2)]) for m in masks])
    hubs = keyed.join(shared, ["mask", "shown"], "left_semi").select(
        "fingerprint", "mask", F.explode(F.element_at(flips, F.col("mask") + 1)).alias("flip"))
    close = F.when(F.bit_count("flip") <= radius // 2, F.col("fingerprint"))
    groups = hubs.groupBy("mask", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("hub")).agg(
        F.min(close).alias("a"), F.collect_set("fingerprint").alias("members"))
    return groups.filter(F.size("members") > 1).select("a", F.explode("members").alias("b")).filter("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents linked by chains of fingerprints within ``radius`` bits.

    One row per document: ``(id, fingerprint, component)``, where
    ``component`` is the smallest id in the group, the document's own included.

    Documents without words share fingerprint 0 and so one group.  Repeated
    rows each get their row.  A row without an id is grouped like any other
    but never names the group; a group without any id has a null name.  Only
    the id and text columns are read, so other columns can't clash.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(link_fingerprints(prints, radius))
    named = first.join(parts, first["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
    names = named.groupBy("part").agg(F.min("first_id").alias("component"))
    groups = written(named.join(names, "part").select("fingerprint", "component"), "groups")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Fingerprint in hexadecimal and group of each document: 3-word shingles, 2 bits."""
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """The documents without near copies of an earlier one, columns unchanged.

    Of each group exactly one row stays: one with the smallest id, or if none
    has an id, any.
    """
    rows = numbered(docs, "documents")
    number = rows.columns[-1]
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(number).alias("row"))
    groups = near_duplicate_groups(rows.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text", shingle, radius)
    first = groups.filter("id.row = component.row").select(F.col("id.row").alias(number))
    return rows.join(first, number, "left_semi").select(docs.columns)
