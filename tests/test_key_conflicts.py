"""Incoming reports of stored planes are compared with the stored documents."""

from __future__ import annotations

from conftest import large_plan
from docket.plans.plane_reports import stored_key_conflicts
from docket.schema import declared_schema, widened


def test_each_table_is_shuffled_once(spark, sf0001):
    plan = large_plan(spark, stored_key_conflicts, sf0001)
    assert plan.count("- Exchange hashpartitioning") == 2


def test_repeats_and_nulls_are_counted(spark, scratch):
    def report(key, ts, **fields):
        return tuple({"id": key, "ts": ts, **fields}.get(name) for name in declared_schema().names)

    stored = [report("a", 5, rtid=1, dest="X"), report("b", None), report("c", 1)]
    incoming = [
        report("a", 5, rtid=1, dest="X"), report("a", 5, rtid=1, dest="X"),  # like the stored one, twice
        report("a", 9, rtid=1, dest="X"), report("a", 9, rtid=1, dest="X"), report("a", None, rtid=1, dest="X"), report("a", 5, rtid=1),
        report("b", None), report("b", None, speed=0.0),
        report(None, 1), report("new", 1),
    ]
    spark.createDataFrame(stored, declared_schema()).write.parquet(f"{scratch}/plane_docs.parquet")
    spark.createDataFrame(incoming, widened(declared_schema())).write.parquet(f"{scratch}/plane_updates.parquet")
    found = sorted(tuple(r) for r in stored_key_conflicts(spark, scratch).collect())
    assert found == [("a", 6, 4, 9, 5), ("b", 2, 1, None, None)]
