"""All-or-nothing delivery of documents to an outside system.

A delivery is one Spark write.  Each task stages its documents with the sink
and reports what it staged; when all tasks are done, the sink publishes the
staged parts in one step.  Parts of tasks that failed or ran twice are never
named in that step, so each document arrives once.  A failed delivery is
discarded and may be repeated; one that was published before isn't sent again.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Tasks get this module's code by value, so executors need only PyArrow, not
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Batch numbers that each task may give out.
BATCHES_PER_TASK = 1 << 32


class StagedSink(Protocol):
    """An outside system that can take documents without showing them yet."""

    def prepare(self, attempt: str) -> None:
        """Make room for the parts of an attempt."""

    def stage(self, attempt: str, batches: Iterator[tuple[int, pa.Table]]) -> str | None:
        """Take one task's numbered batches; returns the name of what was staged, None if
        there was nothing.  Called again, with another result, for a task that is repeated."""

    def publish(self, delivery: str, parts: list[str]) -> None:
        """Show all ``parts`` to readers in one step."""

    def discard(self, attempt: str) -> None:
        """Forget all that was staged for an attempt, finished parts or not."""

    def has(self, delivery: str) -> bool:
        """Whether ``delivery`` was published."""


@dataclass
class StagedPart(WriterCommitMessage):
    """What a finished task staged."""

    name: str | None


def numbered_batches(incoming: Iterator[pa.RecordBatch], size: int, first: int) -> Iterator[tuple[int, pa.Table]]:
    """Cut the rows into batches of ``size``, the last one smaller, and number them."""
    held: list[pa.RecordBatch] = []
    n = 0
    for rows in incoming:
        while rows.num_rows:
            taken = rows.slice(0, size - n)
            rows = rows.slice(taken.num_rows)
            held.append(taken)
            n += taken.num_rows
            if n == size:
                yield first, pa.Table.from_batches(held)
                held, n, first = [], 0, first + 1
    if held:
        yield first, pa.Table.from_batches(held)


def _source(attempt: str, sink: StagedSink, delivery: str, batch_size: int) -> type[DataSource]:
    class Writer(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
            first = TaskContext.get().partitionId() * BATCHES_PER_TASK
            return StagedPart(sink.stage(attempt, numbered_batches(iterator, batch_size, first)))

        def commit(self, messages: list[WriterCommitMessage | None]) -> None:
            sink.publish(delivery, [m.name for m in messages if m is not None and m.name])

        def abort(self, messages: list[WriterCommitMessage | None]) -> None:
            sink.discard(attempt)

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return attempt

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            return Writer()

    return Delivery


def deliver_once(df: DataFrame, sink: StagedSink, delivery: str, batch_size: int = 100, attempts: int = 1) -> bool:
    """Send all rows of ``df`` in batches of at most ``batch_size``; readers see all or nothing.

    ``delivery`` names this delivery.  If it was published before, nothing is sent
    and the result is False; so a run that stopped without knowing whether it was done
    is simply started again.  Spark repeats a failed task by itself; where it gives
    up, the whole delivery is tried up to ``attempts`` times, then the error is raised
    and the sink is as it was.  Every attempt computes ``df`` again."""
    if batch_size < 1 or attempts < 1:
        raise ValueError("batch_size and attempts must be at least 1")
    for left in reversed(range(attempts)):
        if sink.has(delivery):
            return False
        attempt = f"delivery_{uuid.uuid4().hex}"
        df.sparkSession.dataSource.register(_source(attempt, sink, delivery, batch_size))
        sink.prepare(attempt)
        try:
            df.write.format(attempt).mode("append").save()
            return True
        except PySparkException:
            if not left:
                raise
    return False


class PublishedFolder:
    """A sink that keeps documents as Parquet files in a shared folder.

    Tasks write files of their own names.  Publishing writes one small list of the
    delivery's files and moves it into place; readers open only files that such
    a list names.  ``folder`` is an address that every executor can reach, on any file
    system that Arrow supports."""

    def __init__(self, folder: str, batch_field: str = "batch"):
        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = "file://" + folder.removeprefix("file:")
        self.folder = folder if "://" in folder else "file://" + os.path.abspath(folder)
        self.batch_field = batch_field

    def _open(self):
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(self.folder)
        return files, base

    def prepare(self, attempt: str) -> None:
        files, base = self._open()
        files.create_dir(f"{base}/published", recursive=True)
        files.create_dir(f"{base}/parts/{attempt}", recursive=True)

    def stage(self, attempt: str, batches: Iterator[tuple[int, pa.Table]]) -> str | None:
        from pyarrow import parquet

        files, base = self._open()
        name, writer = f"parts/{attempt}/{uuid.uuid4().hex}.parquet", None
        try:
            for number, batch in batches:
                table = batch.append_column(self.batch_field, pa.array([number] * len(batch), pa.int64()))
                writer = writer or parquet.ParquetWriter(f"{base}/{name}", table.schema, filesystem=files)
                writer.write_table(table)
        finally:
            if writer:
                writer.close()
        return name if writer else None

    def publish(self, delivery: str, parts: list[str]) -> None:
        files, base = self._open()
        waiting = f"{base}/{uuid.uuid4().hex}.tmp"
        with files.open_output_stream(waiting) as out:
            for name in parts:
                out.write(json.dumps({"part": name}).encode() + b"\n")
        files.move(waiting, f"{base}/published/{delivery}.jsonl")

    def discard(self, attempt: str) -> None:
        # Tasks that are still running find their folder gone.
        files, base = self._open()
        files.delete_dir(f"{base}/parts/{attempt}")

    def has(self, delivery: str) -> bool:
        from pyarrow import fs

        files, base = self._open()
        return files.get_file_info(f"{base}/published/{delivery}.jsonl").type == fs.FileType.File

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All published documents with their batch numbers; None if there are none."""
        from pyarrow import fs

        files, base = self._open()
        if files.get_file_info(f"{base}/published").type == fs.FileType.NotFound:
            return None
        listed = spark.read.schema("part string").json(f"{self.folder}/published")
        parts = [f"{self.folder}/{row.part}" for row in listed.collect()]
        return spark.read.parquet(*parts) if parts else None
