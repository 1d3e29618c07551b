"""Which fields occur together in raw documents.

Documents are first counted by their exact set of fields, so what follows works
on the few different sets, not on documents.  From the sets that hold some
fields, the fields that all of them hold are read off.  That gives a closed
set: no field can be added without losing documents.  Adding each further field
that is frequent enough leads to all other closed sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docket.functions import json_values as J
from docket.session import written
from docket.sources.lines import parse_lines


def field_sets(lines: DataFrame) -> DataFrame:
    """``(fields, n)``: how many documents hold exactly these top-level fields, nulls not counted."""
    parsed = parse_lines(lines).where(F.col("json").isNotNull())
    held = F.map_filter(J.fields_map(F.col("json")), lambda name, value: J.kind(value) != "null")
    return parsed.select(F.array_sort(F.map_keys(held)).alias("fields")).groupBy("fields").agg(F.count("*").alias("n"))


def frequent_closed_sets(sets: DataFrame, least_share: float) -> DataFrame:
    """``(fields, n_docs)``: every non-empty set that at least ``least_share`` of all documents
    hold and that no larger set shares with exactly the same documents.

    ``sets`` has distinct ``fields`` and their number of documents ``n``.  Each round adds one
    field to the sets found in the last one and is written."""
    sets = written(sets, "field_sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    least = max(1, math.ceil(Fraction(str(least_share)) * total))
    common = sets.select(F.explode("fields").alias("field"), "n").groupBy("field").agg(F.sum("n").alias("held")).where(F.col("held") >= least)
    numbered = sets.withColumn("set", F.monotonically_increasing_id())
    kept = written(numbered, "numbered_sets").select("set", "n", F.explode("fields").alias("field")).join(common, "field")
    # ``node`` names a set of fields by the way it was found; its rows are the document sets that hold them.
    members = written(kept.groupBy("set").agg(F.first("n").alias("n"), F.collect_list("field").alias("fields")).select(
        F.lit("").alias("node"), "fields", "n"), "members")
    found = sets.sparkSession.createDataFrame([], "fields array<string>, n_docs long")
    while not members.isEmpty():
        held = members.select("node", "n", F.explode("fields").alias("field")).groupBy("node", "field").agg(F.sum("n").alias("held"))
        size = members.groupBy("node").agg(F.sum("n").alias("n_docs"))
        held = written(held.join(size, "node"), "held")
        shared = F.array_sort(F.collect_list(F.when(F.col("held") == F.col("n_docs"), F.col("field")))).alias("fields")
        closed = held.groupBy("node", "n_docs").agg(shared).groupBy("fields", "n_docs").agg(F.min("node").alias("node"))
        new = written(closed.join(found.select("fields"), "fields", "left_anti"), "closed_sets")
        further = held.where((F.col("held") >= least) & (F.col("held") < F.col("n_docs"))).join(new.select("node"), "node", "left_semi")
        longer = members.select("node", "n", "fields", F.explode("fields").alias("field")).join(further.select("node", "field"), ["node", "field"])
        members = written(longer.select(F.sha2(F.concat("node", "field"), 256).alias("node"), "fields", "n"), "members")
        found = written(found.union(new.select("fields", "n_docs")), "found_sets")
    # Documents may have no field in common at all.
    return found.where((F.size("fields") > 0) & (F.col("n_docs") >= least))
