"""Histories don't depend on the order of loads, and give back any past state."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.operators.history import DAY_MS, add_reports, as_of, as_of_join, create_history
from docket.session import new_database

FIELDS = T.StructType([T.StructField("id", T.StringType()), T.StructField("x", T.LongType())])


@pytest.fixture(scope="module")
def reports():
    """One id with most reports, equal times, times before 1970, and rows without id or time."""
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", "c"]), rng.randint(0, 9), rng.randint(-2, 9) * DAY_MS // 2 + rng.randint(0, 3)) for _ in range(150)]
    return [*rows, (None, 1, 5), ("a", 1, None), ("once", None, 7)]


def expected(reports):
    best = {}
    for key, x, at in reports:
        if key is not None and at is not None:
            best[key, at] = max(best.get((key, at), (False, 0)), (x is not None, x or 0))
    times = {k: sorted(t for i, t in best if i == k) for k, _ in best}
    return {(k, x if has else None, t, next((u for u in times[k] if u > t), None)) for (k, t), (has, x) in best.items()}


@pytest.mark.parametrize("loads", [1, 3])
def test_any_order_of_loads_gives_the_same_history(spark, reports, loads):
    rows = random.Random(loads).sample(reports, len(reports))
    db, folder = new_database(spark, "history")
    history = create_history(spark, f"{db}.versions", folder, FIELDS, 3)
    for i in range(loads):
        part = spark.createDataFrame(rows[i::loads], "id string, x long, at long")
        add_reports(history, part, F.col("at"), 0, ["x"])
    add_reports(history, part, F.col("at"), 0, ["x"])  # a load run again
    found = history.read().select("id", "x", "valid_from", "valid_to").collect()
    want = expected(reports)
    assert len(found) == len(want) and {tuple(r) for r in found} == want

    for at in (-DAY_MS, 0, 3, 2 * DAY_MS, 99 * DAY_MS):
        state = {(r.id, r.x) for r in as_of(history.read(), at).collect()}
        assert state == {(k, x) for k, x, low, high in want if low <= at and (high is None or at < high)}

    asked = [("hot", t) for t in range(-2 * DAY_MS, 6 * DAY_MS, DAY_MS // 3)] + [("a", 1), ("a", 1), ("none", 5), (None, 5), ("b", None)]
    joined = as_of_join(spark.createDataFrame(asked, "id string, t long"), history.read(), "t").collect()
    assert len(joined) == len(asked)
    for r in joined:
        valid = [x for k, x, low, high in want if r.t is not None and k == r.id and low <= r.t and (high is None or r.t < high)]
        assert ([r.version.x] if r.version else []) == valid, r
