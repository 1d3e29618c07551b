"""Importance of places against the solved equations."""

from __future__ import annotations

import numpy as np
import pytest

from docket.operators.importance import place_importance
from docket.plans import flights

from conftest import data_dir


def solved(trips):
    """Scores from the linear equations that define them."""
    codes = sorted({c for trip in trips for c in trip})
    at, n = {c: i for i, c in enumerate(codes)}, len(codes)
    step = np.zeros((n, n))
    for a, b in trips:
        step[at[b], at[a]] += 1
    leaving = step.sum(0)
    step = np.where(leaving > 0, step / np.maximum(leaving, 1), 1 / n)
    return dict(zip(codes, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("trips", [
    [("A", "B"), ("A", "B"), ("A", "C"), ("C", "A"), ("C", "C"), ("D", "A"), ("B", "E")],  # nothing leaves E
    [("A", "B"), ("B", "A"), ("A", "C"), ("C", "A"), ("C", "A")],  # back and forth: the factors never settle
    [("A", "A")],
    [("A", "B"), ("B", "C")],
])
def test_scores_solve_the_equations(spark, trips):
    found = {r.code: r.score for r in place_importance(spark.createDataFrame(trips, "origin string, destination string")).collect()}
    assert found == pytest.approx(solved(trips), rel=1e-6)


def test_no_trips_no_places(spark):
    assert place_importance(spark.createDataFrame([], "origin string, destination string")).count() == 0


def test_airports_of_the_flight_records(spark):
    folder = str(data_dir() / "sf0.001")
    records = flights.cleaned_records(flights.flight_delays(spark, folder)).select("origin", "destination").dropna()
    found = {r.code: r.score for r in flights.airport_importance(spark, folder).collect()}
    assert found == pytest.approx(solved([tuple(r) for r in records.collect()]), rel=1e-6)
