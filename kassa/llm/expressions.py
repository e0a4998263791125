"""Column expressions for work inside arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
