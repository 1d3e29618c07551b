"""Distances, tracks and meetings at the places where they are easy to get wrong."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from docket.operators import movements
from docket.operators.collection import append, create_collection
from docket.operators.retention import archive_documents
from docket.plans import keyed_loads, positions, raw_lines
from pyspark.sql import functions as F

from conftest import data_dir, large_plan

SCHEMA = "id string, at long, lat double, lon double"


def test_planes_meet_across_date_line_and_pole(spark):
    rows = [
        ("a", 0, 10.0, 179.9), ("b", 300_000, 10.0, -179.9),  # 22 km over the date line
        ("c", -1, 89.9, 0.0), ("d", -300_001, 89.9, 180.0),  # 22 km over the pole
        ("e", 300_001, 10.0, 179.9),  # too late for a, but near b
        ("f", 0, -89.9, 0.0), ("f", 0, -89.9, 1.0),  # one plane doesn't meet itself
    ]
    found = {(r["id_a"], r["id_b"]): r for r in movements.close_pairs(spark.createDataFrame(rows * 2, SCHEMA)).collect()}
    assert set(found) == {("a", "b"), ("b", "e"), ("c", "d")}
    assert found["a", "b"]["first_ts"] == 0 and found["c", "d"]["first_ts"] == -300_001
    assert found["c", "d"]["min_km"] == pytest.approx(22.239, abs=0.001)


def test_all_meetings_are_found_at_cell_borders_and_poles(spark):
    draw = random.Random(5)
    places = [(0.0, 0.0), (89.8, 10.0), (-89.8, -60.0), (35.2, 179.9), (-35.2, 45.0)]
    # Each place has its own planes, so no meeting hides one missed elsewhere.
    rows = [(f"{lat} {draw.randrange(40)}", draw.choice([draw.randrange(-10**6, 10**6), 300_000 * draw.randrange(-4, 5)]),
             max(-90.0, min(90.0, lat + draw.uniform(-0.9, 0.9))), (lon + draw.uniform(-0.9, 0.9) + 180) % 360 - 180)
            for lat, lon in places for _ in range(90)]

    def km(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[2:], *b[2:]))
        part = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(part)))

    want = {}
    for a, b in itertools.product(rows, rows):
        if a[0] < b[0] and abs(a[1] - b[1]) <= 300_000 and km(a, b) <= 50:
            near, first = want.get((a[0], b[0]), (math.inf, math.inf))
            want[a[0], b[0]] = min(near, km(a, b)), min(first, a[1], b[1])
    found = movements.close_pairs(spark.createDataFrame(rows + rows[:40], SCHEMA)).collect()
    assert {(r.id_a, r.id_b): r.first_ts for r in found} == {k: first for k, (_, first) in want.items()}
    assert {(r.id_a, r.id_b): r.min_km for r in found} == {k: pytest.approx(near, abs=1e-6) for k, (near, _) in want.items()}


def test_reports_are_shuffled_once_to_find_meetings(spark, sf0001):
    """Both sides of the join read the same shuffled cells."""
    plan = large_plan(spark, positions.close_plane_pairs, sf0001)
    # One by report, one by cell, one by pair.
    assert plan.count("- Exchange hashpartitioning") == 3 and "ReusedExchange" in plan


def test_track_is_the_same_however_time_is_cut(spark):
    draw = random.Random(3)
    rows = [("hot", draw.randrange(-10**6, 10**6), draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(300)]
    reports = spark.createDataFrame(rows + rows[:50] + [("one", 5, 1.0, 1.0)], SCHEMA)
    whole = {r["id"]: r for r in movements.tracks(reports, 10**9).collect()}
    cut = {r["id"]: r for r in movements.tracks(reports, 20_000).collect()}
    for a, b in [(whole[k], cut[k]) for k in ("hot", "one")]:
        assert a["track_km"] == pytest.approx(b["track_km"])
        assert [a[c] for c in ("n_points", "start_ts", "end_ts", "max_gap_ms")] == [b[c] for c in ("n_points", "start_ts", "end_ts", "max_gap_ms")]
    assert whole["one"]["track_km"] == 0 and whole["one"]["max_gap_ms"] is None


def test_archive_run_stopped_before_removal_is_finished(spark):
    coll, work = keyed_loads.stored_planes(spark, str(data_dir() / "odd"), "retention_test")
    before = sorted(coll.read().collect(), key=repr)
    archive = create_collection(spark, f"{coll.table}_archive", f"{work}/archive", coll.schema(), None, coll.buckets)
    old = F.col("ts") < 1_778_112_000_000
    append(archive, coll.read().where(old).limit(5))  # what a stopped run left
    moved = archive_documents(coll, archive, old)
    assert moved > 5 and archive_documents(coll, archive, old) == 0
    assert sorted(coll.read().collect() + archive.read().collect(), key=repr) == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_sample_reads_like_full_inference(spark, folder):
    path = str(data_dir() / folder)
    full = sorted(raw_lines.raw_collection_typed_read(spark, path).collect(), key=repr)
    assert sorted(raw_lines.sampled_collection_read(spark, path, ratio=1.0).collect(), key=repr) == full
    part = raw_lines.sampled_collection_read(spark, path)
    declared = [c for c in part.columns if c != "meta"]
    assert sorted(part.select(declared).collect(), key=repr) == sorted(
        raw_lines.raw_collection_typed_read(spark, path).select(declared).collect(), key=repr)
