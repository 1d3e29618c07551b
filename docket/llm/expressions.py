"""Column expressions shared by the jobs that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII blanks that separate words.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used.

    An expression used inside a function over array elements would otherwise
    be computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of anything but ASCII blanks; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]"), lambda w: w != "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("bigint")
