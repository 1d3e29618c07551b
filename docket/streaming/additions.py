"""Rows that a stream adds to a Parquet folder, each of them once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class Additions:
    """The output folder of a stream whose micro-batches are applied one by one.

    A micro-batch that was stopped before its commit is run again after a restart.  It
    is the first one of the new run, so only there rows are compared, by ``key``, with
    those the folder holds, and added where they are missing."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str]):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.may_repeat = True
        # Makes the folder, so that it can be read before the first row comes.
        spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, rows: DataFrame) -> None:
        if self.may_repeat:
            rows = rows.join(self.read().select(*self.key), self.key, "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(self.path)

    def run(self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
        """Apply ``process_batch`` to every micro-batch available now, then stop."""

        def process(batch: DataFrame, batch_id: int) -> None:
            process_batch(batch, batch_id)
            self.may_repeat = False

        query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        return query
