"""JSON Lines as documents.

A raw line becomes a keyed document when its text is one JSON object whose
``id`` is a JSON string (taken as is) or a JSON integer (taken as its digits).
Every other line is set aside with the first reason that applies:

* ``blank``      the line is empty or white space only,
* ``malformed``  the text is not one JSON object,
* ``missing_id`` the object has no usable ``id``.

Lines are parsed once, on the JVM, into a VARIANT column; typed fields are
taken out of it with exact conversions (see :mod:`docket.functions.json_values`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docket.functions import json_values as J
from docket.schema import document_schema

# Lines are ordered by arrival, then file, then position in the file.
ORDER_COLUMNS = ["arrived_at", "file_name", "line_no"]


def line_order() -> Column:
    """Sort key of a line in arrival order."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def parse_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Add ``json`` (the parsed object, NULL unless the text is one JSON object),
    ``id`` (the document key or NULL) and ``status`` to each line."""
    parsed = J.parse_one_value(lines, text, "json")
    parsed = parsed.withColumn(
        "json", F.when(J.is_object_text(F.col(text), F.col("json")), F.col("json"))
    )
    key = J.as_key(J.field(F.col("json"), "id"))
    parsed = J.add_once(parsed, {"id": key}) if "id" not in parsed.columns else J.add_once(parsed.drop("id"), {"id": key})
    status = (
        F.when(J.is_blank(F.col(text)), "blank")
        .when(F.col("json").isNull(), "malformed")
        .when(F.col("id").isNull(), "missing_id")
        .otherwise("document")
    )
    return parsed.withColumn("status", status)


def with_typed_fields(parsed: DataFrame, schema: T.StructType, key: str = "id", json: str = "json") -> DataFrame:
    """Add the fields of ``schema``, taken from the parsed object column
    ``json`` with exact conversions, as columns of those names; the key takes
    a JSON string or the digits of a JSON integer.

    Each field's value and its type are computed once in their own
    projection, which keeps the generated code of every stage small."""
    names = [f.name for f in schema.fields]
    values = J.add_once(parsed, {f"_v_{n}": J.field(F.col(json), n) for n in names})
    types = J.add_once(values, {f"_t_{n}": J.type_of(F.col(f"_v_{n}")) for n in names})
    typed = []
    for f in schema.fields:
        v, t = F.col(f"_v_{f.name}"), F.col(f"_t_{f.name}")
        col = J.as_key(v, t) if f.name == key else J.convert(v, f.dataType, t)
        typed.append(col.alias(f.name))
    kept = [c for c in parsed.columns if c not in names]
    return types.select(*kept, *typed)


def documents(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed document lines with their typed fields (document schema: JSON
    integers as BIGINT, nested ``meta`` as a struct).

    ``keep`` names line columns to carry along (default: the line order
    columns and ``line_id``)."""
    keep = ["line_id"] + ORDER_COLUMNS if keep is None else keep
    parsed = parse_lines(lines).where(F.col("status") == "document").select(*keep, "json")
    return with_typed_fields(parsed, document_schema()).drop("json")


def first_per_key(df: DataFrame, key: str, order: Column, payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    Uses ``min_by`` in a hash aggregate, so rows are combined on the map side
    before the shuffle and a hot key never gathers all its rows in one task.
    """
    picked = df.groupBy(key).agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return picked.select(key, *[F.col("_first")[c].alias(c) for c in payload if c != key])



def loadable_documents(lines: DataFrame) -> DataFrame:
    """The documents a full load keeps: the first line per key in line order."""
    docs = documents(lines)
    cols = [f.name for f in document_schema().fields]
    return first_per_key(docs, "id", line_order(), cols)
