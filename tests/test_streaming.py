"""Continuous jobs over small landing folders built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from docket.operators.collection import create_collection
from docket.session import new_database
from docket.streaming import line_stream as LS

LINE_DDL = "line_id bigint, file_name string, line_no int, arrived_at timestamp, value string"


def _lines(spark, rows):
    df = spark.createDataFrame(rows, LINE_DDL.replace("arrived_at timestamp", "arrived_at string"))
    return df.withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_micro_batch_is_decided_once(spark, scratch):
    """The audit takes over the decision that the insert uses, and a replay gives the same counts."""
    decided = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        decided.add(1)
        return key

    class Load(LS.FirstArrivalLoad):
        def decide(self, typed):
            return super().decide(typed).withColumn("id", counted("id"))

    db, work = new_database(spark, "decided_once")
    coll = create_collection(spark, f"`{db}`.planes", f"{work}/planes", LS.first_arrival_schema(), None, 16)
    load = Load(coll, f"{scratch}/quarantine", f"{scratch}/audit")
    lines = _lines(spark, [(i, "a.json", i, "2026-05-05 00:00:00", f'{{"id": "p{i % 7}"}}') for i in range(10)])
    load.process_batch(lines, 0)
    assert decided.value == 7
    load.process_batch(lines, 0)
    assert _sorted(load.audit()) == [("a.json", 10, 7, 3, 0)] and load.documents().count() == 7
