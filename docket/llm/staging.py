"""Small samples that a rerun takes again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def few_rows(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes of ``keys``.

    A rerun takes the same rows if ``keys`` tell them apart.  Tasks first drop
    what is surely too much, so that little is left to sort in one place.
    """
    n, order = df.count(), F.xxhash64(*keys)
    if n > most:
        df = df.filter(F.pmod(order, F.lit(1 << 40)) < int((1 << 40) * min(1.0, 1.3 * most / n)))
    return df.orderBy(F.pmod(order, F.lit(1 << 40)), *keys).limit(most)
