"""Silences are found once each, whatever the micro-batches and restarts."""

from __future__ import annotations

import json
import os
import random

import pytest

from docket.schema import LINES_SCHEMA
from docket.streaming.line_stream import read_line_files
from docket.streaming.silences import ALARM, settle, write_alarms

HOUR = 3_600_000
LIMIT = 24 * HOUR


def expected(files):
    """``files``: (arrival, [(id, ts)])."""
    counted = {(k, t) for arrived, rows in files for k, t in rows if t is not None and arrived - HOUR <= t <= arrived}
    newest = max(t for _, t in counted)
    return sorted((k, t) for k, t in counted
                  if t + LIMIT + HOUR < newest and not any(k == j and t < u <= t + LIMIT for j, u in counted))


@pytest.fixture(scope="module")
def files():
    """Files some hours apart; times at the very edge of being late, repeated, out of order, and on the limits."""
    rng, out, now = random.Random(6), [], 1_777_900_000_000
    for n in range(36):
        now += rng.choice([1, 2, 5, 9]) * HOUR
        rows = [(rng.choice("aaabcdefgh"), now - rng.choice([0, 1, 7, HOUR, HOUR + 1, -5, rng.randint(0, HOUR)])) for _ in range(6)]
        out.append((now, rows + [("once", now)] * (n == 3)))
    last = out[3][0]
    return [*out, (now + HOUR, [("a", None), ("exact", last)])]


def land(spark, folder, files, first=0):
    import datetime as dt

    for i, (arrived, rows) in enumerate(files, first):
        at = dt.datetime.fromtimestamp(arrived / 1000, dt.timezone.utc)
        lines = [(i * 100 + j, f"f{i}", j, at, json.dumps({"id": k, "ts": t})) for j, (k, t) in enumerate(rows)]
        # The last line is broken on purpose, made up for the test.
        spark.createDataFrame([*lines, (i * 100 + 99, f"f{i}", 99, at, "{")], LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:03}")
        for name in os.listdir(f"{folder}/{i:03}"):
            os.utime(f"{folder}/{i:03}/{name}", (1_000_000 + 10 * i,) * 2)


@pytest.mark.parametrize("per_batch, stop", [(9, None), (5, 20)])
def test_alarms_match_brute_force(spark, files, tmp_path, per_batch, stop):
    landing, alarms, checkpoint = (str(tmp_path / x) for x in ("landing", "alarms", "checkpoint"))
    land(spark, landing, files[:stop])
    write_alarms(read_line_files(spark, landing, per_batch), alarms, checkpoint)
    assert sorted(map(tuple, spark.read.schema(ALARM).parquet(alarms).collect())) == expected(files[:stop])
    if stop:  # more files come in, and the stream goes on from its checkpoint
        land(spark, landing, files[stop:], stop)
        write_alarms(read_line_files(spark, landing, per_batch), alarms, checkpoint)
        assert sorted(map(tuple, spark.read.schema(ALARM).parquet(alarms).collect())) == expected(files)


def test_a_reported_plane_leaves_no_state():
    assert settle([0, 5], 5 + LIMIT - 1, LIMIT) == ([], [5])
    assert settle([5], 5 + LIMIT, LIMIT) == ([5], [])
    assert settle([5, 9 + LIMIT], 5 + LIMIT, LIMIT) == ([5], [9 + LIMIT])
    assert settle([5, 6, 7], 5, LIMIT) == ([], [6, 7])
