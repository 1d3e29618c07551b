"""Boxes of place and time equal a plain filter and read few row groups."""

from __future__ import annotations

import glob
import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docket.operators.position_store import CURVE, Box, PositionStore, store_positions


def test_boxes_equal_a_plain_filter_and_read_few_row_groups(spark, tmp_path):
    rng = random.Random(7)
    rows = [(str(i), rng.uniform(-90, 90), rng.uniform(-180, 180), rng.randint(0, 1_000_000)) for i in range(20_000)]
    rows += [("hot", 47.0, -122.0, 500_000)] * 5000  # many reports of one cell
    rows += [("odd", None, 1.0, 1), ("odd", 1.0, None, 1), ("odd", 1.0, 1.0, None), ("far", 95.0, 200.0, 5), ("edge", 90.0, 180.0, 999_999),
             ("late", 10.0, 10.0, 10**13), ("early", 10.0, 10.0, -(10**13)), ("nan", float("nan"), 1.0, 1)]
    reports = spark.createDataFrame(rows, "id string, lat double, lon double, ts long")
    store = store_positions(reports, str(tmp_path / "store"), 100, F.col("ts"))
    assert spark.read.parquet(store.path).count() == len(rows)

    boxes = [Box(40, 50, -130, -110, 450_000, 550_000), Box(-10, 10, 170, -170, 0, 200_000), Box(-90, 90, -180, 180, -(10**14), 10**14),
             Box(10, 10, 10, 10, 10**13, 10**13 + 1), Box(90, 90, 180, 180, 999_999, 10**6), Box(20, 10, 0, 5, 0, 9), Box(80, 100, 150, 210, 0, 9)]
    for box in boxes:
        plain = reports.where(box.holds(F.col("lat"), F.col("lon"), F.col("ts")))
        assert Counter(map(tuple, store.find(spark, box).collect())) == Counter(map(tuple, plain.collect())), box

    ranges, read, total = store.curve_ranges(Box(-50, -30, 20, 50, 100_000, 200_000)), 0, 0
    for path in glob.glob(f"{store.path}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        column = meta.schema.names.index(CURVE)
        for group in range(meta.num_row_groups):
            stats, total = meta.row_group(group).column(column).statistics, total + 1
            read += stats.has_min_max and any(stats.min <= end and begin <= stats.max for begin, end in ranges)
    assert total >= 100 and 0 < read <= total / 10


def test_ranges_are_few_and_cover_every_cell_of_the_box():
    store, box = PositionStore("", 0, 1 << 20), Box(-5.0, 13.0, -20.0, 3.0, 100, 90_000)
    ranges = store.curve_ranges(box)
    assert len(ranges) <= 64
    rng = random.Random(1)
    for _ in range(300):
        cells = store.cell_numbers(rng.uniform(-5, 13), rng.uniform(-20, 3), rng.randint(100, 89_999))
        number = sum((c >> bit & 1) << (3 * bit + 2 - axis) for axis, c in enumerate(cells) for bit in range(20))
        assert any(begin <= number <= end for begin, end in ranges)
