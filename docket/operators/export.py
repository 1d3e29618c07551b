"""Handing documents to outside systems: batched delivery and JSON Lines files.

Batched delivery hands each partition's documents to a caller-supplied sink
in batches of at most ``batch_size`` documents, as Arrow tables inside the
tasks, so every value arrives as it is stored.  A sink is called once per task
and iterates over the task's batches, so it can keep one connection or file
open for all of them.  Delivery is at least once: a retried task hands its
batches again, so a sink must be idempotent by key.  No empty batch is ever
sent.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Tasks get this module's code by value, so executors need only PyArrow, not
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BatchSink = Callable[[Iterator[pa.Table]], None]


def deliver_batches(df: DataFrame, sink: BatchSink, batch_size: int = 100) -> int:
    """Hand every row of ``df`` to ``sink`` in batches of at most
    ``batch_size`` rows, all from one partition; returns the rows that sinks
    took (counted from committed tasks)."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def run(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delivered = 0

        def batches() -> Iterator[pa.Table]:
            nonlocal delivered
            pending: list[pa.RecordBatch] = []
            held = 0
            for rows in incoming:
                while rows.num_rows:
                    taken = rows.slice(0, batch_size - held)
                    rows = rows.slice(taken.num_rows)
                    pending.append(taken)
                    held += taken.num_rows
                    if held == batch_size:
                        yield pa.Table.from_batches(pending)
                        delivered += held
                        pending, held = [], 0
            if held:
                yield pa.Table.from_batches(pending)
                delivered += held

        sink(batches())
        yield pa.RecordBatch.from_pydict({"delivered": pa.array([delivered], pa.int64())})

    counts = df.mapInArrow(run, schema="delivered long")
    total = counts.groupBy().sum("delivered").first()[0]
    return int(total or 0)


class FolderSink:
    """A sink that writes each task's documents as one JSON Lines file, with the
    number of its batch in each line's ``batch_field``.

    ``folder`` is the URI of a folder that every executor can reach, on any
    file system that Arrow supports; a plain path is a local one.  Files are
    named by task, so a retried task replaces its own file."""

    def __init__(self, folder: str, batch_field: str = "_batch"):
        if folder.startswith("file:") and not folder.startswith("file://"):
            folder = "file://" + folder.removeprefix("file:")
        elif "://" not in folder:
            folder = "file://" + os.path.abspath(folder)
        self.folder = folder
        self.batch_field = batch_field

    def __call__(self, batches: Iterator[pa.Table]) -> None:
        from pyarrow import fs

        first = next(batches, None)
        if first is None:
            return
        filesystem, base = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/part-{TaskContext.get().partitionId():06d}.jsonl") as out:
            for number, batch in enumerate(chain([first], batches)):
                for row in batch.to_pylist():
                    line = json.dumps({**row, self.batch_field: number}, ensure_ascii=False, default=str)
                    out.write(line.encode("utf-8") + b"\n")


def export_json_lines(df: DataFrame, folder: str, replace: bool = False) -> None:
    """Write documents as JSON Lines files (one object per document, NULL
    fields left out, UTF-8).  With ``replace`` the folder's previous files
    are replaced; otherwise the folder must not exist yet."""
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("ignoreNullFields", "true").json(folder)
