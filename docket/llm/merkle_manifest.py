"""A Merkle manifest of a dataset: a hash per row, a root, and a proof per row.

Rows are ranked within their group, and the digits of a rank say where the row
stands in the tree.  Grouping the lowest digit away nests sibling nodes in their
parent; after a few digits one row holds a whole block of the tree.  Blocks are
the leaves of the next, much smaller, tree.  On the way back each block gets
the path of its own node from above and hands it to its nodes, so proofs come
out of a transform and an explode: only one row per block is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.llm.expressions import let
from docket.session import written

#: Nodes that one parent hashes.
FANOUT = 3
#: Levels nested in one block, which then has ``FANOUT ** LEVELS`` nodes.
LEVELS = 5
_SIBLINGS = "array<struct<left:string,right:string>>"


def sha256(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def framed(value: Column) -> Column:
    """A value with its length in UTF-8 before it, ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: list[Column]) -> Column:
    """A hash that changes with any value, and when text moves between columns."""
    return sha256(*[framed(c) for c in columns])


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, level: sha256(level["left"], node, level["right"]))


def proof_hash(siblings: Column) -> Column:
    """One hash of all siblings, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _ranked(nodes: DataFrame, order: list[str], label: str) -> DataFrame:
    """Number the nodes of each group from 0 by ``order`` (``nth``), and count them (``n``).

    Rows are dealt out by ranges of group and order, and a row's place in its range
    is written with it.  So a group with a third of all rows is spread over many
    tasks; what is added up afterwards is one row per group and range."""
    tagged = nodes.withColumn("apart", F.monotonically_increasing_id())
    dealt = tagged.repartitionByRange("group", *order, "apart").sortWithinPartitions("group", *order)
    placed = written(dealt.drop("apart").withColumn("at", F.monotonically_increasing_id()), label)
    placed = placed.withColumn("range", F.shiftright("at", 33))
    ranges = placed.groupBy("group", "range").agg(F.min("at").alias("low"), F.count("*").alias("many"))
    group = Window.partitionBy("group")
    shifts = ranges.select(
        F.col("group").alias("of_group"), F.col("range").alias("of_range"), F.sum("many").over(group).alias("n"),
        (F.sum("many").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("many") - F.col("low")).alias("shift"))
    joined = placed.join(shifts, F.col("group").eqNullSafe(F.col("of_group")) & (F.col("range") == F.col("of_range")))
    return joined.select("group", "hash", "own", (F.col("at") + F.col("shift")).alias("nth"), "n")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes in blocks: one row ``(group, n, block, hash, below)`` each.

    ``nodes`` has ``group, nth, n, hash, own``.  All steps work on the one shuffle by
    group and block.  Where a group has a single node left, it goes up as it is."""
    digits = [F.expr(f"nth div {FANOUT**i} % {FANOUT}").alias(f"digit_{i}") for i in range(LEVELS)]
    level = nodes.select("group", "n", F.expr(f"nth div {FANOUT**LEVELS}").alias("block"), *digits, "hash", F.col("own").alias("below"))
    level = level.repartition("group", "block")
    for i in range(LEVELS):
        rest = ["group", "n", "block", *[f"digit_{j}" for j in range(i + 1, LEVELS)]]
        nested = level.groupBy(*rest).agg(F.sort_array(F.collect_list(F.struct(f"digit_{i}", "hash", "below"))).alias("below"))
        parent = F.sha2(F.array_join(F.col("below.hash"), ""), 256)
        level = nested.withColumn("hash", F.when(F.col("n") > FANOUT**i, parent).otherwise(F.col("below")[0]["hash"]))
    return level


def _climb(nodes: DataFrame, label: str) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks' roots, and so on up to one row per group."""
    rounds = []
    while True:
        blocks = written(_in_blocks(nodes), label)
        rounds.append(blocks)
        if (blocks.agg(F.max("n")).first()[0] or 0) <= FANOUT**LEVELS:
            return rounds
        nodes = blocks.select(
            "group", "hash", F.col("block").alias("nth"), F.ceil(F.col("n") / FANOUT**LEVELS).alias("n"),
            F.struct(F.col("block").alias("nth")).alias("own"))


def _unnested(children: Column, level: int, siblings: Column) -> Column:
    """All nodes below ``children`` with the siblings on their way up."""

    def child(node: Column, i: Column) -> Column:
        left = F.array_join(F.slice(children, 1, i)["hash"], "")
        right = F.array_join(F.slice(children, i + 2, FANOUT)["hash"], "")
        own = F.array(F.struct(left.alias("left"), right.alias("right")))
        path = F.concat(F.when(F.col("n") > FANOUT**level, own).otherwise(F.array().cast(_SIBLINGS)), siblings)
        if level == 0:
            return F.struct(node["hash"].alias("hash"), node["below"].alias("own"), path.alias("siblings"))
        return let(path, lambda way: _unnested(node["below"], level - 1, way))

    found = F.transform(children, child)
    return F.flatten(found) if level else found


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand the paths in ``tops`` (one row ``(group, siblings, subroot, root)`` per
    group) down to all nodes: ``(group, own, hash, siblings, subroot, root)``."""
    above = tops.withColumn("nth", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        up = above.select(F.col("group").alias("of_group"), F.col("nth").alias("of_block"), "siblings", "subroot", "root")
        joined = blocks.join(up, F.col("group").eqNullSafe(F.col("of_group")) & (F.col("block") == F.col("of_block")))
        nodes = joined.select("group", "subroot", "root", F.explode(_unnested(F.col("below"), LEVELS - 1, F.col("siblings"))).alias("node"))
        below = nodes.select("group", "subroot", "root", "node.*")
        above = below if blocks is rounds[0] else below.withColumn("nth", F.col("own.nth"))
    return above


def merkle_manifest(rows: DataFrame, group: str, order: str, columns: list[str], carried: dict[str, Column] | None = None) -> DataFrame:
    """A leaf per row, a subroot per group, one root over all, and each row's proof.

    A leaf hashes the values of ``columns``.  The leaves of a ``group`` ascend by
    ``order``, the groups by their name, null first; every ``FANOUT`` nodes in a row
    become their hash until one is left.  The result has ``order``, ``leaf``,
    ``subroot``, ``root``, ``siblings`` and the ``carried`` columns.  ``siblings``
    has, per level up to the root, the hashes left and right of the row's own node;
    :func:`folded` leads from a leaf back to the root.

    Nulls are values of their own.  Rows with equal or null ``order`` follow each
    other by their leaf, so equal rows get each other's places at most; an empty table gives an
    empty result.  Texts are hashed whole, whatever their length, and don't leave
    the first task.  Other columns are ignored, whatever their names.
    """
    extra = carried or {}
    leaves = rows.select(
        F.col(group).alias("group"), row_hash([F.col(c) for c in columns]).alias("hash"),
        F.struct(F.col(order).alias("key"), *[c.alias(f"carried_{name}") for name, c in extra.items()]).alias("own"))
    # Ranking looks at its rows twice, so texts are hashed before it.
    leaves = written(leaves, "manifest_hashes")
    rounds = _climb(_ranked(leaves, ["own.key", "hash"], "manifest_leaves"), "manifest_blocks")
    subroots = rounds[-1].select(F.lit(0).alias("group"), "hash", F.struct(F.col("group").alias("name")).alias("own"))
    over_groups = _climb(_ranked(subroots, ["own.name"], "manifest_subroots"), "manifest_groups")
    start = over_groups[-1].select(
        "group", F.array().cast(_SIBLINGS).alias("siblings"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    tops = _descend(over_groups, start).select(
        F.col("own.name").alias("group"), "siblings", F.col("hash").alias("subroot"), "root")
    return _descend(rounds, tops).select(
        F.col("own.key").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "siblings",
        *[F.col(f"own.carried_{name}").alias(name) for name in extra])


def tamper_report(docs: DataFrame) -> DataFrame:
    """A manifest of ``docs``, checked against rows some of which have been changed.

    Every document whose ``doc_id`` has an even CRC-32 is taken as having lost its
    line feeds after the manifest was made.  ``folded_root`` is the root its leaf now
    leads to; ``verified`` says whether that is still the manifest's.  A document
    without an id isn't changed.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    lost = [F.replace(F.col("text"), F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in columns]
    found = merkle_manifest(docs, "source", "doc_id", columns, {"now": F.when(changed, row_hash(lost))})
    checked = found.select(
        "doc_id", "leaf", "subroot", "root", proof_hash(F.col("siblings")).alias("proof_sha256"),
        folded(F.coalesce("now", "leaf"), F.col("siblings")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
