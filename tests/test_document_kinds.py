"""Frequent field sets equal those found by trying all intersections."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

import brute
from conftest import data_dir
from docket.operators.document_kinds import frequent_closed_sets
from docket.plans.raw_lines import document_kinds


def expected(sets: Counter, share: str) -> dict[tuple[str, ...], int]:
    """A set is closed if it is what some documents have in common."""
    least = Fraction(share) * sum(sets.values())
    closed: set[frozenset] = set()
    for fields in sets:
        closed |= {fields & other for other in closed} | {fields}
    held = {c: sum(n for s, n in sets.items() if c <= s) for c in closed if c}
    return {tuple(sorted(c, key=str.encode)): n for c, n in held.items() if n >= least}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_kinds_of_documents_match_brute_force(spark, name):
    folder = str(data_dir() / name)
    docs = [brute.as_object(line["value"]) for line in brute.lines(folder)]
    sets = Counter(frozenset(k for k, v in d.items() if v is not None) for d in docs if d is not None)
    rows = document_kinds(spark, folder).collect()
    want = expected(sets, "0.01")
    assert len(rows) == len(want) > 1 and {tuple(r.fields): r.n_docs for r in rows} == want


@pytest.mark.parametrize("share", ["0.03", "0.2", "1"])
def test_sets_without_a_common_field(spark, share):
    rng = random.Random(9)
    sets = Counter(frozenset(x for x in ["a", "ab", "b", "é", "c d", "e"] if rng.random() < 0.6) for _ in range(100))
    df = spark.createDataFrame([(sorted(s), n) for s, n in sets.items()], "fields array<string>, n long")
    rows = frequent_closed_sets(df, float(share)).collect()
    assert {tuple(sorted(r.fields, key=str.encode)): r.n_docs for r in rows} == expected(sets, share) and len(rows) == len(expected(sets, share))
    assert frequent_closed_sets(df.limit(0), 0.1).count() == 0
