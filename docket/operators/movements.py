"""Where planes went and whom they met, from position reports.

Reports have the columns ``id``, ``at`` (epoch milliseconds), ``lat`` and
``lon``, none of them null.  Repeated reports change nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docket.functions.sphere import EARTH_RADIUS_KM, great_circle_km, space_coordinates

HOUR_MS = 3_600_000

#: How many times as wide as the reach the cells are in which planes meet.  In wider
#: cells fewer reports reach the next one, but more come together that don't meet.
CELL_WIDTH = 3


def floor_div(value: Column, size: int) -> Column:
    """``floor(value / size)`` in whole numbers, for any BIGINT."""
    return F.call_function("div", value, F.lit(size)) - F.when(value % size < 0, 1).otherwise(0)


def _km_between(a: Column, b: Column) -> Column:
    return great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"])


def tracks(reports: DataFrame, part_ms: int = HOUR_MS) -> DataFrame:
    """One row per plane: its points, first and last time, km flown and longest silence.

    Reports of one plane at one time are one point, the smallest by ``lat``, then
    ``lon``.  Each plane's time is cut into parts of ``part_ms``.  Steps are
    measured within a part first, then from part to part, so a plane with very
    many reports is spread over many tasks.
    """
    points = reports.groupBy("id", "at").agg(F.min(F.struct("lat", "lon")).alias("place"))
    points = points.withColumn("part", floor_div(F.col("at"), part_ms))
    earlier = Window.partitionBy("id", "part").orderBy("at")
    steps = points.select(
        "id", "part", "at", "place",
        _km_between(F.lag("place").over(earlier), F.col("place")).alias("km"),
        (F.col("at") - F.lag("at").over(earlier)).alias("gap"),
    )
    parts = steps.groupBy("id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("start"), F.max("at").alias("end"),
        F.min_by("place", "at").alias("first"), F.max_by("place", "at").alias("last"),
        F.sum("km").alias("km"), F.max("gap").alias("gap"),
    )
    before = Window.partitionBy("id").orderBy("part")
    joined = parts.select(
        "id", "n", "start", "end", "km", "gap",
        _km_between(F.lag("last").over(before), F.col("first")).alias("km_to"),
        (F.col("start") - F.lag("end").over(before)).alias("gap_to"),
    )
    km = F.coalesce("km", F.lit(0.0)) + F.coalesce("km_to", F.lit(0.0))
    return joined.groupBy("id").agg(
        F.sum("n").alias("n_points"), F.min("start").alias("start_ts"), F.max("end").alias("end_ts"),
        F.sum(km).alias("track_km"), F.max(F.greatest("gap", "gap_to")).alias("max_gap_ms"),
    )


def close_pairs(reports: DataFrame, km: float = 50.0, ms: int = 300_000) -> DataFrame:
    """Pairs of planes with reports at most ``km`` and ``ms`` apart: the smallest
    distance of any such meeting and the earliest report time in one.

    Space and time are cut into cells.  A report goes into its own cell and, on each
    axis, into the next one too if it reaches that.  Of two reports that meet, the
    lower one on an axis reaches the cell of the upper one, so they share a cell.
    The cells are shuffled once and joined with themselves, and Spark can split hot ones.
    """
    distinct = reports.select("id", "at", "lat", "lon").distinct()
    # A straight line is never longer than the arc; the margin covers rounding.
    reach = km + 0.01
    width, slot_ms = CELL_WIDTH * reach, CELL_WIDTH * ms
    slot, late = floor_div(F.col("at"), slot_ms), F.pmod(F.col("at"), F.lit(slot_ms))
    spans = {name: F.sequence(F.floor(axis / width), F.floor((axis + reach) / width))
             for name, axis in zip("xyz", space_coordinates(F.col("lat"), F.col("lon")), strict=True)}
    spans["slot"] = F.sequence(slot, slot + F.when(late >= slot_ms - ms, 1).otherwise(0))

    # ``moved`` has one bit for each axis on which a report stands in the next cell, not its own.
    cells = distinct.withColumn("moved", F.lit(0))
    for axis, (name, span) in enumerate(spans.items()):
        cells = cells.select("*", F.posexplode(span).alias("step", name)).withColumn(
            "moved", F.col("moved") + F.col("step") * 2**axis).drop("step")
    a, b = (cells.select(*spans, *[F.col(c).alias(f"{c}_{side}") for c in (*distinct.columns, "moved")]) for side in "ab")
    # Reports may share several cells.  They meet only in the one where no axis has
    # moved both.  The distance comes last, as it costs most.
    met = a.join(b, [*spans]).where(
        (F.col("moved_a").bitwiseAND(F.col("moved_b")) == 0)
        & (F.col("at_a") - F.col("at_b")).between(-ms, ms)
        & (F.abs(F.col("lat_a") - F.col("lat_b")) <= math.degrees(reach / EARTH_RADIUS_KM))
        & (F.col("id_a") < F.col("id_b"))
    ).withColumn("km", great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))
    return met.where(F.col("km") <= km).groupBy("id_a", "id_b").agg(
        F.min("km").alias("min_km"), F.min(F.least("at_a", "at_b")).alias("first_ts"))
