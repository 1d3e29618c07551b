"""Copies are compared by reading only what differs, and repaired."""

from __future__ import annotations

import random

import pytest

from docket.operators import replica
from docket.session import new_database

FIELDS = "id string, lat double, lon double, n long, tags array<string>"


def stored(spark, docs, bounds, name="docs"):
    db, folder = new_database(spark, "replica")
    rows = spark.createDataFrame([(k, *v) for k, v in docs.items()], FIELDS)
    return replica.store_by_range(spark, rows, f"{db}.{name}", f"{folder}/{name}", bounds or replica.key_bounds(rows, 40))


def expected(one, other):
    names = ["lat", "lon", "n", "tags"]
    found = {(k, "missing", None) for k in one.keys() - other.keys()} | {(k, "extra", None) for k in other.keys() - one.keys()}
    changed = {k: tuple(f for f, a, b in zip(names, one[k], other[k]) if a != b) for k in one.keys() & other.keys()}
    return found | {(k, "changed", f) for k, f in changed.items() if f}


def rows(df):
    return sorted((r.id, r.difference, r.fields and tuple(r.fields)) for r in df.collect())


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    return {f"{rng.randint(0, 10**6)}{x}": (rng.choice([None, 1.5]), 2.5, i, ["a"] if i % 3 else None) for i, x in enumerate(["", "é", "Z"] * 300)}


def test_differences_are_found_in_the_ranges_that_hold_them_and_repaired(spark, docs):
    keys, copy = sorted(docs, key=str.encode), dict(docs)
    for k in keys[100:140]:
        del copy[k]
    for k in keys[500:520]:  # a value and a null change places
        lat, lon, *rest = copy[k]
        copy[k] = (lon, lat, *rest)
    copy |= {"": (1.0, 1.0, 1, None), "~~": (None, None, None, None)}
    a = stored(spark, docs, None)
    b = stored(spark, copy, a.bounds)
    found, ranges = replica.compare(a, b)
    want = sorted(expected(docs, copy))
    assert rows(found) == want
    assert len(a.bounds) > 20 and len(ranges) <= 7
    before = {r.file for r in spark.table(b.table).selectExpr("_metadata.file_path AS file", replica.RANGE).where(~replica.F.col(replica.RANGE).isin(ranges)).distinct().collect()}
    assert rows(replica.repair(a, b)) == want
    after = {r.file for r in spark.table(b.table).selectExpr("_metadata.file_path AS file").distinct().collect()}
    assert before <= after
    assert sorted(map(str, b.read().collect())) == sorted(map(str, a.read().collect()))
    again, ranges = replica.compare(a, b)
    assert ranges == [] and again.isEmpty()


def test_odd_collections(spark, docs):
    """Empty ones, and a range that has only documents too many."""
    few = dict(list(docs.items())[:50])
    bounds = tuple(sorted(few, key=str.encode)[::5])
    gone = {k: v for k, v in few.items() if not bounds[3] <= k < bounds[4]}
    for one, other in ((gone, few), ({}, few), (few, {}), ({}, {})):
        a, b = stored(spark, one, bounds), stored(spark, other, bounds)
        assert rows(replica.repair(a, b)) == sorted(expected(one, other))
        assert sorted(r.id for r in b.read().collect()) == sorted(one)
