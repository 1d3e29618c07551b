"""Position reports stored by place and time together, so that a small box is found quickly.

Latitude, longitude and time are cut into cells.  The bits of the three cell
numbers, taken in turn, give a report's number on a curve that fills all of
space and time and seldom leaves a neighbourhood.  Files hold ranges of that
curve, in order.  A box covers a few ranges of it, and the Parquet scan
skips all row groups outside them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.functions.json_values import add_once

#: Bits of each cell number; three of them make a BIGINT.
BITS = 20
#: Most curve ranges that a box is cut into.
MOST_RANGES = 64
CURVE = "curve"


@dataclass(frozen=True)
class Box:
    """Latitudes and times from low to high, longitudes from west to east, in epoch
    milliseconds and degrees.  All bounds belong to the box but ``before``.  A box whose
    ``west`` is greater than its ``east`` crosses the date line."""

    south: float
    north: float
    west: float
    east: float
    since: int
    before: int

    def split(self) -> list[Box]:
        """The box as one or two boxes that don't cross the date line."""
        if self.west <= self.east:
            return [self]
        rest = (self.since, self.before)
        return [Box(self.south, self.north, self.west, 180.0, *rest), Box(self.south, self.north, -180.0, self.east, *rest)]

    def holds(self, lat: Column, lon: Column, at: Column) -> Column:
        around = lon.between(self.west, self.east) if self.west <= self.east else lon.between(self.west, 180) | lon.between(-180, self.east)
        return lat.between(self.south, self.north) & around & (at >= self.since) & (at < self.before)


@dataclass(frozen=True)
class PositionStore:
    """Reports in the folder ``path``; ``since`` and ``until`` bound the usual times.
    Reports beyond them are kept and found too, in the outermost cells."""

    path: str
    since: int
    until: int

    def _bounds(self) -> list[tuple[float, float]]:
        return [(-90.0, 90.0), (-180.0, 180.0), (float(self.since), float(max(self.until, self.since + 1)))]

    def cells(self, *values: Column) -> list[Column]:
        last = (1 << BITS) - 1
        return [F.greatest(F.lit(0), F.least(F.lit(last), F.floor((v - low) / (high - low) * (last + 1)))).cast("long")
                for v, (low, high) in zip(values, self._bounds(), strict=True)]

    def cell_numbers(self, *values: float) -> list[int]:
        last = (1 << BITS) - 1
        return [int(max(0, min(last, (v - low) / (high - low) * (last + 1) // 1))) for v, (low, high) in zip(values, self._bounds(), strict=True)]

    def curve_ranges(self, box: Box, most: int = MOST_RANGES) -> list[tuple[int, int]]:
        """Ranges of the curve that cover the box, both ends included, ``most`` at most."""
        found: list[tuple[int, int]] = []
        sides = [(self.cell_numbers(b.south, b.west, b.since), self.cell_numbers(b.north, b.east, b.before)) for b in box.split()]
        # A cube of side 2**level holds one range.  The largest one that the box only cuts is split first.
        open_ = [(-BITS, 0, (0, 0, 0))]
        while open_ and len(open_) + len(found) <= most - 7:
            level, start, corner = heapq.heappop(open_)
            side = 1 << (-level - 1)
            for part in range(8):
                # The first axis has the highest of each three bits.
                low = [c + side * (part >> (2 - axis) & 1) for axis, c in enumerate(corner)]
                overlap = [all(lo[i] < low[i] + side and low[i] <= hi[i] for i in range(3)) for lo, hi in sides]
                inside = [all(lo[i] <= low[i] and low[i] + side - 1 <= hi[i] for i in range(3)) for lo, hi in sides]
                begin = start + part * side**3
                if any(inside) or side == 1 and any(overlap):
                    found.append((begin, begin + side**3 - 1))
                elif any(overlap):
                    heapq.heappush(open_, (level + 1, begin, tuple(low)))
        found += [(begin, begin + (1 << (-level * 3)) - 1) for level, begin, _ in open_]
        merged: list[tuple[int, int]] = []
        for begin, end in sorted(found):
            if merged and begin == merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], end)
            else:
                merged.append((begin, end))
        return merged

    def find(self, spark: SparkSession, box: Box, lat: str = "lat", lon: str = "lon", at: Column | None = None) -> DataFrame:
        """The stored reports inside ``box``, as they were given."""
        near = reduce(Column.__or__, [F.col(CURVE).between(begin, end) for begin, end in self.curve_ranges(box)], F.lit(False))
        rows = spark.read.parquet(self.path).where(near)
        return rows.where(box.holds(F.col(lat), F.col(lon), F.col("ts") if at is None else at)).drop(CURVE)


def store_positions(reports: DataFrame, path: str, files: int, at: Column, lat: str = "lat", lon: str = "lon") -> PositionStore:
    """Store ``reports`` clustered by place and time; ``at`` is a report's time in epoch milliseconds.

    Reports without a place or a time are kept in files of their own.  Many reports of one
    cell are spread over several files."""
    usual = reports.agg(F.percentile_approx(at, [0.001, 0.999], 1000).alias("t")).first()["t"] or [0, 1]
    store = PositionStore(path, int(usual[0]), int(usual[1]))
    cells = add_once(reports, dict(zip(("_lat", "_lon", "_at"), store.cells(F.col(lat), F.col(lon), at), strict=True)))
    bits = [
        F.shiftleft(F.shiftright(F.col(c), bit).bitwiseAND(F.lit(1)), 3 * bit + 2 - axis)
        for bit in range(BITS) for axis, c in enumerate(("_lat", "_lon", "_at"))]
    has_place = F.col(lat).isNotNull() & F.col(lon).isNotNull() & at.isNotNull()
    placed = cells.withColumn(CURVE, F.when(has_place, reduce(Column.bitwiseOR, bits))).drop("_lat", "_lon", "_at")
    apart = placed.withColumn("_apart", F.monotonically_increasing_id())
    apart.repartitionByRange(files, CURVE, "_apart").drop("_apart").sortWithinPartitions(CURVE).write.parquet(path)
    return store
