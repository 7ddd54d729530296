"""Joins of flight-sized data to lookup tables.

A lookup side is broadcast only after its row count has been checked
against a bound; beyond the bound the join is left to the planner, which
then shuffles both sides (sort-merge, with AQE skew splitting for hot keys
such as a hub airport).  The decision is remembered per lookup DataFrame,
so a lookup reused by every micro-batch of a stream is counted once.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000

_checked: "weakref.WeakKeyDictionary[DataFrame, bool]" = weakref.WeakKeyDictionary()


def is_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counted once per DataFrame).

    Counting a lookup table is one cheap job; Parquet answers most of it
    from footers.
    """
    known = _checked.get(dim)
    if known is None:
        known = dim.limit(max_rows + 1).count() <= max_rows
        _checked[dim] = known
    return known


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, checked: DataFrame | None = None) -> DataFrame:
    """``broadcast(dim)`` when the lookup is small enough, else ``dim``.

    ``checked`` is the DataFrame whose size decides (by default ``dim``
    itself); pass the original lookup when ``dim`` is a projection of it.
    """
    return F.broadcast(dim) if is_small(checked if checked is not None else dim, max_rows) else dim
