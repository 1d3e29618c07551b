"""Schemas and field lists of plane position documents and flight records.

A plane position document is one JSON object per line. Its declared record
type has eleven fields; documents loaded from raw JSON may also carry a sparse
nested ``meta`` object.  Flight records are flat rows keyed by ``id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared plane document fields, in declared order, with their Spark types.
DECLARED_FIELDS: list[tuple[str, T.DataType]] = [
    ("bearing", T.DoubleType()),
    ("dist", T.DoubleType()),
    ("dest", T.StringType()),
    ("lon", T.DoubleType()),
    ("rtid", T.IntegerType()),
    ("ts", T.LongType()),
    ("secsToDep", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("speed", T.DoubleType()),
    ("id", T.StringType()),
    ("orig", T.StringType()),
]

DECLARED_ORDER = [name for name, _ in DECLARED_FIELDS]

# Column order of a stored plane collection: key first, then the other
# declared fields in declared order.
COLLECTION_ORDER = ["id"] + [n for n in DECLARED_ORDER if n != "id"]

# The ten non-key fields of a document.
VALUE_FIELDS = [n for n in COLLECTION_ORDER if n != "id"]

# Fields that break ties between two reports of one plane with the same ts,
# compared left to right.
TIE_FIELDS = ["bearing", "dest", "dist", "lat", "lon", "orig", "rtid", "secsToDep", "speed"]

META_TYPE = T.StructType(
    [
        T.StructField("src", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("q", T.DoubleType()),
    ]
)


def declared_schema() -> T.StructType:
    """The declared plane record schema in collection column order."""
    types = dict(DECLARED_FIELDS)
    return T.StructType([T.StructField(n, types[n]) for n in COLLECTION_ORDER])


def document_schema() -> T.StructType:
    """Schema of documents loaded from JSON text.

    JSON integers are 64-bit, so the integer fields are BIGINT, and the
    sparse nested ``meta`` object is kept as a struct.
    """
    fields = []
    for f in declared_schema().fields:
        dtype = T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    fields.append(T.StructField("meta", META_TYPE))
    return T.StructType(fields)


def widened(schema: T.StructType) -> T.StructType:
    """The schema with every INT column widened to BIGINT."""
    return T.StructType(
        [
            T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.IntegerType) else f.dataType, f.nullable)
            for f in schema.fields
        ]
    )


LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FLIGHT_FIELDS = ["date", "delay", "distance", "origin", "destination"]
