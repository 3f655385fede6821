"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.operators.sizing import estimated_bytes

# Rows a dimension may have and still be shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000
# A side whose plan estimate is below this is broadcast without counting it.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it is known to be small.

    A side whose Catalyst size estimate is under 8 MB is broadcast directly; otherwise
    at most ``max_rows + 1`` rows are counted.  A larger side is returned unmarked, so
    the planner falls back to a shuffled join (and adaptive execution may still
    broadcast it if its real size turns out small).
    """
    if estimated_bytes(df) <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
