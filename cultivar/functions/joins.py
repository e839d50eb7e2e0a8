"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be broadcast by hint.
BROADCAST_ROW_LIMIT = 200_000


def lookup(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for a lookup table proven small; otherwise leave the
    choice to the planner (a shuffled join, or AQE's own broadcast at run time)."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
