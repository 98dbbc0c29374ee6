"""Column helpers for operators that stay inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def none_of(characters: str) -> str:
    """A pattern for one character that is not among ``characters``.

    Each is named on its own: the regex engine looks single characters up in a
    table, while it tests ranges one after the other, ten times as slowly.
    """
    return "[^" + "".join(f"\\x{ord(c):02X}" for c in characters) + "]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it.

    A plain column expression named inside a lambda is computed again for every
    element that the lambda sees.
    """
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """The array 0 .. count - 1; empty for a count of 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def total(numbers: Column) -> Column:
    """The sum of an array as a bigint."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)
