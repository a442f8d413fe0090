"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the side (a bounded
    scan of a dimension-sized input).  A larger side is returned unmarked,
    so the join falls back to a shuffle join planned by Spark.
    """
    seen = side.limit(max_rows + 1).count()
    return F.broadcast(side) if seen <= max_rows else side
