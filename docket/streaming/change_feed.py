"""A change feed: every addition and replacement of a document, as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from docket.functions import json_values as J
from docket.sources.lines import parse_lines
from docket.streaming.additions import Additions

CHANGE_COLUMNS = "line_id long, id string, version long, change string, ts long, previous_ts long"


def changes(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """The changes that newly arrived lines make, one row each, given the ``feed`` of all
    changes before them.

    A line changes the collection if it is the first of its key or has a greater
    integer ``ts`` than every earlier line of the key.  The feed itself says how many
    changes a key had and which ``ts`` is its newest.  Spark sorts the lines of a key, on
    disk where they are many."""
    parsed = parse_lines(lines).where(F.col("status") == "document")
    timed = J.add_once(parsed, {"ts": J.as_bigint(J.field(F.col("json"), "ts"))})
    arrived = timed.select("id", "ts", F.lit(0).cast("long").alias("known"), "arrived_at", "file_name", "line_no", "line_id")
    # Known changes have no arrival, so they come first in their key.
    known = feed.select("id", "ts", F.col("version").alias("known"))
    rows = known.unionByName(arrived, allowMissingColumns=True)
    by_arrival = Window.partitionBy("id").orderBy("arrived_at", "file_name", "line_no", "line_id")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_arrival.rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.select("*", F.max("ts").over(earlier).alias("previous_ts"), F.count("*").over(earlier).alias("n_earlier"))
    is_newer = F.col("ts").isNotNull() & (F.col("previous_ts").isNull() | (F.col("ts") > F.col("previous_ts")))
    is_change = F.col("line_id").isNotNull() & ((F.col("n_earlier") == 0) | is_newer)
    version = F.max("known").over(so_far) + F.count_if("is_change").over(so_far)
    found = seen.withColumn("is_change", is_change).withColumn("version", version).where("is_change")
    change = F.when(F.col("version") == 1, "added").otherwise("replaced").alias("change")
    return found.select("line_id", "id", "version", change, "ts", "previous_ts")


def write_changes(lines: DataFrame, feed: str, checkpoint: str) -> StreamingQuery:
    """Append the changes of all lines available now to the Parquet folder ``feed``.

    Each change appears once, also after a restart from ``checkpoint``.  Each micro-batch
    reads the feed's keys and times once, so few large micro-batches cost less than many."""
    out = Additions(lines.sparkSession, feed, CHANGE_COLUMNS, ["line_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        before = out.read()
        if out.may_repeat:
            before = before.join(batch.select("line_id"), "line_id", "left_anti")
        out.add(changes(batch, before))

    return out.run(lines, process_batch, checkpoint)
