"""Journeys in date order and keys shared by files, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from docket.plans import flights, raw_lines


def day(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_earliest_arrivals_match_brute_force(spark, name):
    folder = str(data_dir() / name)
    flown = set()
    for r in pq.read_table(f"{folder}/flight_delays.parquet").to_pylist():
        a, b = ((r[c] or "").strip().upper() for c in ("origin", "destination"))
        if a and b and day(r["date"]) and r["delay"] is not None:
            flown.add((day(r["date"]), a, b))
    # The fewest flights with which an airport was reached before the current date.
    fewest, found = {"SEA": 0}, {}
    for date, group in itertools.groupby(sorted(flown), key=lambda f: f[0]):
        today = defaultdict(lambda: 10**9)
        for _, a, b in group:
            if a in fewest:
                today[b] = min(today[b], fewest[a] + 1)
        for code, n in today.items():
            found.setdefault(code, (date, n))
            fewest[code] = min(fewest.get(code, n), n)
    found.pop("SEA", None)
    rows = flights.earliest_arrivals_from_sea(spark, folder).collect()
    assert len(rows) == len(found) > 0 and {r.code: (r.arrival_date, r.n_flights) for r in rows} == found


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_keys_shared_by_files_are_within_the_stated_error(spark, name):
    folder = str(data_dir() / name)
    keys = defaultdict(set)
    for line in brute.lines(folder):
        doc = brute.as_object(line["value"])
        if doc is not None and brute.key(doc) is not None:
            keys[line["file_name"]].add(brute.key(doc))
    found = {(r.file_a, r.file_b): r.approx_shared for r in raw_lines.files_sharing_keys(spark, folder).collect()}
    for a, b in itertools.combinations(sorted(keys, key=str.encode), 2):
        assert abs(found.pop((a, b), 0) - len(keys[a] & keys[b])) <= 0.03 * len(keys[a] | keys[b])
    assert not found
