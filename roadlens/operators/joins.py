"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table that may be shipped to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, *, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check counts the rows, so use it for dimension tables only. A larger
    side is returned unmarked and Spark plans a shuffle join instead.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
