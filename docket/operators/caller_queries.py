"""Running a caller's own SQL against a stored collection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docket.operators.collection import Collection

#: What a text that can't run raises; a lost executor or a full disk is not among them.
TEXT_ERRORS = (
    AnalysisException, ArithmeticException, ArrayIndexOutOfBoundsException, DateTimeException,
    IllegalArgumentException, NumberFormatException, SparkRuntimeException,
)


@dataclass(frozen=True)
class QueryCount:
    """The rows a query returned, or why it could not run."""

    name: str
    n_rows: int | None
    error: str | None = None


def read_with_query(coll: Collection, source_query: str, query: str) -> DataFrame:
    """The result of ``query``, where ``c`` is the result of ``source_query``, where
    ``c`` is the collection.

    Both are one statement to Spark, so only the columns and rows they need are
    read.  Only queries are accepted, no commands."""
    source_query, query = (text.strip().removesuffix(";") for text in (source_query, query))
    return coll.spark.sql(
        f"WITH c AS (\nWITH c AS (SELECT * FROM {coll.table})\nSELECT * FROM (\n{source_query}\n)\n)\nSELECT * FROM (\n{query}\n)")


def count_rows(df: DataFrame) -> int:
    """Compute all of ``df`` and count its rows.  Spark's own ``count`` leaves out
    columns, and with them the values that can't be computed."""
    seen = Observation()
    named = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    named.observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    return seen.get["n"]


def count_queries(coll: Collection, queries: list[tuple[str, str, str]]) -> list[QueryCount]:
    """Run each ``(name, source query, query)`` and count its rows.  One that can't
    run is reported with the reason and doesn't stop the others."""
    found = []
    for name, source_query, query in queries:
        try:
            found.append(QueryCount(name, count_rows(read_with_query(coll, source_query, query))))
        except TEXT_ERRORS as error:
            found.append(QueryCount(name, None, str(error).splitlines()[0]))
    return found
