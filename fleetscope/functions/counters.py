"""Deltas of cumulative counters.

A decrease means either a wraparound or a reset after a restart, and the samples cannot
distinguish the two. Per-object reports assume a wraparound. Reports that sum deltas assume a
reset, because a single false wraparound would dominate the total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from fleetscope.functions.columns import ColumnOrName, as_column, or_zero

COUNTER_MAX = 2**63 - 1


def wrapped_delta(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the counter delta, treating a decrease as wraparound and a null ``previous`` as 0."""
    delta = as_column(current) - or_zero(previous)
    return when(delta < 0, delta + COUNTER_MAX).otherwise(delta)


def increase(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the counter delta, treating a decrease as a reset; null if either value is null."""
    current = as_column(current)
    delta = current - as_column(previous)
    return when(delta < 0, current).otherwise(delta)
