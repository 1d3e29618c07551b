"""A delivery arrives once and whole, or not at all."""

from __future__ import annotations

import os
import sys
from collections import Counter

import pytest
from pyspark import TaskContext, cloudpickle

from docket.operators.delivery import PublishedFolder, deliver_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks don't find the test's modules


class Breaks(PublishedFolder):
    """Breaks off in task 2 after its first batch, ``times`` times."""

    def __init__(self, folder, times):
        super().__init__(folder)
        self.times = times

    def stage(self, attempt, batches):
        files, base = self._open()

        def broken():
            for number, batch in batches:
                yield number, batch
                failed = [x for x in os.listdir(base) if x.startswith("failed")]
                if TaskContext.get().partitionId() == 2 and len(failed) < self.times:
                    files.open_output_stream(f"{base}/failed{len(failed)}").close()
                    raise OSError("connection lost")

        return super().stage(attempt, broken())


@pytest.fixture
def planes(spark):
    # More tasks than rows in some, and a value in every tenth row only.
    rows = spark.range(0, 1030, 1, 7).selectExpr("CAST(id AS STRING) AS id", "IF(id % 10 = 0, id / 7, NULL) AS lat", "CAST(id AS INT) AS rtid")
    return rows.union(rows.limit(0))


def test_a_task_that_fails_midway_leaves_no_document_missing_or_doubled(spark, planes, tmp_path):
    sink = Breaks(str(tmp_path / "sink"), 1)
    assert deliver_once(planes, sink, "first", batch_size=100, attempts=2)
    found = sink.read(spark)
    assert found.dtypes == [*planes.dtypes, ("batch", "bigint")]
    assert Counter(map(tuple, found.drop("batch").collect())) == Counter(map(tuple, planes.collect()))
    assert max(r["count"] for r in found.groupBy("batch").count().collect()) <= 100


def test_nothing_is_seen_of_a_delivery_that_is_given_up(spark, planes, tmp_path):
    sink = Breaks(str(tmp_path / "sink"), 5)
    assert deliver_once(planes.limit(3), sink, "small")
    before = sorted(os.listdir(tmp_path / "sink/parts"))
    with pytest.raises(Exception, match="connection lost"):
        deliver_once(planes, sink, "first", attempts=2)
    assert not sink.has("first")
    assert sink.read(spark).count() == 3
    assert sorted(os.listdir(tmp_path / "sink/parts")) == before


def test_a_published_delivery_is_not_sent_again(spark, planes, tmp_path):
    sink = PublishedFolder(str(tmp_path / "sink"))
    assert sink.read(spark) is None
    assert deliver_once(planes, sink, "first", batch_size=7)
    assert not deliver_once(planes, sink, "first")
    assert deliver_once(planes.limit(0), sink, "empty")
    assert sink.read(spark).count() == planes.count()
