"""Rounding and ratio helpers.

``round_half_away`` scales, rounds to an integer and scales back.  Spark's
``round(x, d)`` rounds the exact binary value of ``x``, which disagrees with
the usual ``round(x * 10^d) / 10^d`` on ties such as 23 of 4,000 = 0.575;
scaling first gives 0.57 there, the value the marts publish.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties away from zero."""
    scale = float(10**digits)
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false), as bigint."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def mean_of(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a non-null count; null when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
