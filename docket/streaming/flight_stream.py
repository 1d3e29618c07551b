"""Continuous count of distinct SEA-to-SFO flights per day.

Flight records stream in as Parquet files; records delivered again (same
``id``) are dropped across micro-batches by streaming deduplication on ``id``
(state keeps only the ids of SEA-to-SFO records), then counted per date in
update mode.  Each micro-batch writes the new counts of the dates it touched,
tagged with its batch id; the result holds each date's latest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("delay", T.LongType()),
        T.StructField("distance", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
    ]
)


def read_flight_files(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream flight record files, a few files per micro-batch."""
    return spark.readStream.schema(FLIGHT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


class RouteDailyCount:
    """Distinct flights per date on one route, counted continuously."""

    def __init__(self, spark: SparkSession, output_path: str, origin: str = "SEA", destination: str = "SFO"):
        self.spark = spark
        self.output_path = output_path
        self.origin = origin
        self.destination = destination

    def counts(self, stream: DataFrame) -> DataFrame:
        route = stream.where((F.col("origin") == self.origin) & (F.col("destination") == self.destination))
        return route.dropDuplicates(["id"]).groupBy("date").agg(F.count(F.lit(1)).alias("n_flights"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(self.output_path)

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        query = (
            self.counts(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        out = self.spark.read.parquet(self.output_path)
        return out.groupBy("date").agg(F.max_by("n_flights", "batch_id").alias("n_flights"))
