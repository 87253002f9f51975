"""Broadcast a join side only after its size has been measured."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling for a broadcast side, in rows. Sides used with this helper
# are narrow (a key and one or two small columns), so this stays well below
# a few hundred megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Persist ``df``, count it, and mark it for broadcast when it has at most ``max_rows``.

    Above the limit the frame is returned unmarked, so the planner falls back
    to a shuffle join (with adaptive skew handling). The count is an action,
    so use this only on small derived tables such as one row per landed file.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.count()
    return F.broadcast(kept) if n <= max_rows else kept
