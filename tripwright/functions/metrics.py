"""Aggregate expressions with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer floor division of non-negative longs, without a float detour."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_of(total: Column, count: Column) -> Column:
    """Unrounded mean from an integer sum and a count; NULL when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of integers rounded half away from zero, computed exactly.

    Rounding the floating mean can land on the wrong side of a tie (23/40 is
    0.575); integer arithmetic on the sum and count cannot.
    """
    scale = 10**places
    total = total.cast("long")
    count = count.cast("long")
    magnitude = floor_div(F.abs(total) * (2 * scale) + count, count * 2)
    return F.when(count > 0, (F.signum(total) * magnitude).cast("double") / scale)
