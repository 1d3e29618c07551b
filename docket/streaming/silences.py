"""Alarms for planes that fall silent, raised while their reports stream in."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docket.functions import json_values as J
from docket.sources.lines import parse_lines
from docket.streaming.additions import Additions

# Tasks get this module's code by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIMIT_MS = 86_400_000
LATE_MS = 3_600_000
ALARM = "id string, silent_since long"
_TIMES = "id string, ts long"


def settle(times: list[int], watermark: int, limit: int) -> tuple[list[int], list[int]]:
    """Which of a plane's report times begin a silence, and which ones still matter.

    ``times`` ascend; every report to come is later than ``watermark``.  A time begins a
    silence once no report up to ``limit`` later can come any more.  It still matters
    while that is open, or while a late report may come in before it."""
    silent, kept = [], []
    for at, following in zip(times, [*times[1:], None], strict=True):
        is_open = following is None or following - at > limit
        if is_open and at + limit <= watermark:
            silent.append(at)
        elif is_open or at > watermark:
            kept.append(at)
    return silent, kept


def timely_reports(lines: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """``id`` and ``ts`` of lines with a key and an integer ``ts`` that is not
    after their file's arrival and at most ``late_ms`` before it."""
    parsed = parse_lines(lines).where(F.col("status") == "document")
    timed = J.add_once(parsed.select("id", "arrived_at", "json"), {"ts": J.as_bigint(J.field(F.col("json"), "ts"))})
    arrived = F.unix_millis("arrived_at")
    return timed.where((F.col("ts") <= arrived) & (F.col("ts") >= arrived - late_ms)).select("id", "ts")


def settled(reports: DataFrame, limit_ms: int = LIMIT_MS, late_ms: int = LATE_MS) -> DataFrame:
    """Per plane, ``silent``: its report times that begin a silence, and ``kept``: those that
    still matter, given all ``reports`` (``id``, ``ts``) that mattered before or are new.

    A silence is settled once any plane's report is more than ``limit_ms + late_ms`` later.
    A plane with very many reports costs a task no more memory than its different times
    within ``late_ms``, and those of one micro-batch."""

    @F.udf("silent array<long>, kept array<long>", useArrow=True)
    def settle_plane(times, watermark):
        return settle(sorted(int(t) for t in times), int(watermark), limit_ms)

    # Every report to come is later than this: none is older than late_ms when it arrives.
    watermark = reports.agg((F.max("ts") - (late_ms + 1)).alias("watermark"))
    planes = reports.groupBy("id").agg(F.collect_set("ts").alias("times")).crossJoin(F.broadcast(watermark))
    return planes.select("id", settle_plane("times", "watermark").alias("settled")).select("id", "settled.*")


def write_alarms(lines: DataFrame, alarms: str, checkpoint: str, limit_ms: int = LIMIT_MS, late_ms: int = LATE_MS) -> StreamingQuery:
    """Append the alarms of all lines available now to the Parquet folder ``alarms``: one row
    ``(id, silent_since)`` per silence, a report with none of the same plane up to ``limit_ms`` later.

    Each alarm appears once, also after a restart from ``checkpoint``, where the times that
    still matter are kept after each micro-batch.  A plane whose silence is reported has none."""
    spark = lines.sparkSession
    out = Additions(spark, alarms, ALARM, ["id", "silent_since"])

    def times_after(batch_id: int) -> str:
        return f"{checkpoint}/report_times/{batch_id}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        reports = timely_reports(batch, late_ms)
        if batch_id > 0:
            reports = reports.unionByName(spark.read.schema(_TIMES).parquet(times_after(batch_id - 1)))
        reports = reports.distinct().persist()
        found = settled(reports, limit_ms, late_ms).persist()
        try:
            out.add(found.select("id", F.explode("silent").alias("silent_since")))
            # Run again after a stop, this adds the same times once more, which changes nothing.
            found.select("id", F.explode("kept").alias("ts")).write.mode("append").parquet(times_after(batch_id))
        finally:
            found.unpersist()
            reports.unpersist()

    return out.run(lines, process_batch, checkpoint)
