"""Jobs over all versions of plane documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.operators.collection import suggested_buckets
from docket.operators.history import add_reports, create_history
from docket.plans.plane_reports import epoch_millis
from docket.schema import TIE_FIELDS, declared_schema
from docket.session import new_database
from docket.sources.tables import plane_docs, plane_updates


def document_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every plane document with the time it was valid: the stored
    documents, then the incoming reports, each of which splits the interval it falls into."""
    db, work = new_database(spark, "history")
    updates = plane_updates(spark, folder)
    history = create_history(spark, f"`{db}`.versions", f"{work}/versions", declared_schema(), suggested_buckets(updates))
    at = epoch_millis(F.col("ts"))
    add_reports(history, plane_docs(spark, folder), at, 0, TIE_FIELDS)
    add_reports(history, updates, at, 1, TIE_FIELDS)
    return history.read().select(
        "id", "valid_from", "valid_to", "bearing", "dist", "dest", "lon", "rtid", "secsToDep", "lat", "speed", "orig")
