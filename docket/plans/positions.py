"""Jobs over all position reports, stored and incoming: tracks and close planes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators import movements
from docket.operators.collection import suggested_buckets
from docket.operators.position_store import Box, store_positions
from docket.plans.plane_reports import epoch_millis
from docket.schema import COLLECTION_ORDER, declared_schema, widened
from docket.session import new_workspace
from docket.sources.tables import plane_docs, plane_updates


def position_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored and incoming report that says which plane was where and when.
    Reports without a key, time or place, or with a place off the Earth, are left out."""
    fields = ["id", epoch_millis(F.col("ts")).alias("at"), "lat", "lon"]
    both = plane_docs(spark, folder).select(*fields).unionAll(plane_updates(spark, folder).select(*fields))
    return both.dropna().where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def plane_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """One track per plane: its time span, distance flown and longest silence."""
    return movements.tracks(position_reports(spark, folder))


def close_plane_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Planes that came within 50 km and five minutes of each other."""
    return movements.close_pairs(position_reports(spark, folder))


#: The north Pacific, across the date line, on 6 and 7 May 2026.
PACIFIC = Box(south=35, north=60, west=170, east=-150, since=1_778_025_600_000, before=1_778_198_400_000)


def position_box_lookup(spark: SparkSession, folder: str, box: Box = PACIFIC) -> DataFrame:
    """Store all position reports clustered by place and time, then fetch those inside ``box``."""
    kinds = [F.col(f.name).cast(f.dataType).alias(f.name) for f in widened(declared_schema()).fields]
    reports = plane_docs(spark, folder).select(*kinds).unionAll(plane_updates(spark, folder).select(*kinds))
    at = epoch_millis(F.col("ts"))
    store = store_positions(reports, f"{new_workspace(spark, 'positions')}/reports", suggested_buckets(reports), at)
    return store.find(spark, box, at=at).select(*COLLECTION_ORDER)
