"""Size estimates that cost no job.

Catalyst keeps a size estimate (in bytes) for every optimised plan: file sizes for
scans, scaled through projections, filters and joins.  It is the statistic the planner
itself uses to choose broadcast joins.  Operators use it to pick a strategy before
running anything: a plain window for small inputs, chunked windows for large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

UNKNOWN = 1 << 62

# Inputs estimated below this many bytes are treated as small: no key in them can
# overload a task, so ordered operators skip chunking.
CHUNK_MIN_BYTES = 256 * 1024 * 1024
CHUNK_MIN_BYTES_CONF = "shopkeep.chunk.minBytes"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes; a huge number when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return UNKNOWN
    return size if isinstance(size, int) else int(str(size))


def share_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder when it is large, for jobs that read it
    in several branches.

    Spark re-runs a DataFrame's scan and shuffles in every branch that reads it.  Above
    the size threshold one write is cheaper than repeating those shuffles; below it the
    inline plan is cheaper.
    """
    if estimated_bytes(df) < chunk_threshold(df):
        return df
    from shopkeep.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chunk_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(CHUNK_MIN_BYTES_CONF, None)
    return int(value) if value else CHUNK_MIN_BYTES
