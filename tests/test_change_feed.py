"""The change feed, also where a micro-batch runs again and where keys are many."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from docket.schema import LINES_SCHEMA
from docket.streaming.change_feed import CHANGE_COLUMNS, changes, write_changes
from docket.streaming.line_stream import read_line_files
from docket.streaming.silences import ALARM, settled, write_alarms

HOUR = 3_600_000
START = 1_777_900_000_000


def land(spark, folder, files):
    """``files``: per file, an hour or more apart, its hour and its reports ``(id, ts)``."""
    for i, (hour, rows) in enumerate(files):
        at = dt.datetime.fromtimestamp(START / 1000 + hour * 3600, dt.timezone.utc)
        lines = [(10 * i + j, f"f{i}", j, at, json.dumps({"id": k, "ts": t})) for j, (k, t) in enumerate(rows)]
        spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i}")
        for name in os.listdir(f"{folder}/{i}"):
            os.utime(f"{folder}/{i}/{name}", (1_000_000 + 10 * i,) * 2)


def forget_last_commit(checkpoint):
    """Leaves a checkpoint as a stop just before the last micro-batch's commit does."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_a_micro_batch_that_runs_again_adds_no_change_twice(spark, scratch):
    land(spark, f"{scratch}/in", [(0, [("a", 5), ("a", None), ("b", None)]), (1, [("a", 5), ("a", 9), ("a", 7), ("b", 1), ("a", 10)])])
    want = [(0, "a", 1, "added", 5, None), (2, "b", 1, "added", None, None), (11, "a", 2, "replaced", 9, 5),
            (13, "b", 2, "replaced", 1, None), (14, "a", 3, "replaced", 10, 9)]
    for _ in range(2):
        write_changes(read_line_files(spark, f"{scratch}/in"), f"{scratch}/feed", f"{scratch}/checkpoint")
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/feed").collect())) == want
        forget_last_commit(f"{scratch}/checkpoint")


def test_a_micro_batch_that_runs_again_raises_no_alarm_twice(spark, scratch):
    at = [START + h * HOUR for h in (0, 30, 60)]
    land(spark, f"{scratch}/in", [(0, [("a", at[0]), ("b", at[0])]), (30, [("b", at[1])]), (60, [("c", at[2])])])
    for _ in range(2):
        write_alarms(read_line_files(spark, f"{scratch}/in"), f"{scratch}/alarms", f"{scratch}/checkpoint")
        found = spark.read.schema(ALARM).parquet(f"{scratch}/alarms").collect()
        assert sorted(map(tuple, found)) == [("a", at[0]), ("b", at[0]), ("b", at[1])]
        forget_last_commit(f"{scratch}/checkpoint")
    # Planes whose silence is reported have no times left.
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/checkpoint/report_times/2").collect()} == {("c", at[2])}


def test_no_key_costs_a_python_call(spark):
    """Spark sorts and compares the lines itself; alarms go to Python many planes at a time."""
    lines = spark.range(10).select(
        F.col("id").alias("line_id"), F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), F.current_timestamp().alias("arrived_at"),
        F.format_string('{"id": "k%d", "ts": 1}', "id").alias("value"))
    feed = changes(lines, spark.createDataFrame([], CHANGE_COLUMNS))
    alarms = settled(spark.range(10).select(F.col("id").cast("string"), F.col("id").alias("ts")))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (feed, alarms)]
    assert "Python" not in plans[0] and "Pandas" not in plans[0]
    assert "ArrowEvalPython" in plans[1] and "InPandas" not in plans[1]
