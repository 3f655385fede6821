"""Order-dependent operators that stay parallel when one key holds much of the data.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task, so
a product holding a third of a ledger would be sorted and scanned by a single core.
These operators cut each key's ordered rows into *chunks* by global ranges of the order
key (boundaries from an approximate quantile pass), compute the window inside every
(key, chunk), and then carry a small per-chunk summary from chunk to chunk:

* :func:`running_total`  prefix sums (balances, cumulative revenue, dense ids, ranks)
* :func:`previous_value` the value of the previous row (lag)
* :func:`dense_ids`      1..n in a global order without a single-partition window
* :func:`rank_desc`      SQL ``RANK()`` by one value, largest first

The per-chunk summaries have one row per (key, chunk); they are broadcast back only
after a size check, otherwise joined with a shuffle.

The chunk boundaries only balance the work; results never depend on them.  Rows tied
on the order key fall into the same chunk, so the order inside chunks is the full order.
Inputs that Catalyst estimates as small skip the chunking and run a plain window.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.operators.joins import broadcast_if_small
from shopkeep.operators.sizing import chunk_threshold, estimated_bytes
from shopkeep.session import checkpoint_root, default_parallelism

_KEY = "__order_key"
_CHUNK = "__chunk"
MAX_CHUNKS = 1024


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_order_key(df: DataFrame, col: str, descending: bool = False) -> Column:
    """A double that sorts like ``col`` (timestamps as epoch micros); NULL sorts first."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        key = F.unix_micros(c.cast("timestamp")).cast("double")
    elif isinstance(dtype, T.DateType):
        key = F.unix_date(c).cast("double")
    else:
        key = c.cast("double")
    if descending:
        key = -key
    return F.coalesce(key, F.lit(float("-inf")))


def chunk_count(df: DataFrame, chunks: int | None) -> int:
    """Chunks to cut each key into: as asked, else one per shuffle partition for inputs
    estimated above ``shopkeep.chunk.minBytes`` and a single chunk (a plain window) below."""
    if chunks is None:
        if estimated_bytes(df) < chunk_threshold(df):
            return 1
        chunks = default_parallelism(df.sparkSession)
    return max(1, min(int(chunks), MAX_CHUNKS))


def with_chunks(df: DataFrame, key: Column, chunks: int,
                sample: DataFrame | None = None) -> DataFrame:
    """Add a chunk number that grows with ``key``, from approximate global quantiles.

    One pass computes the quantiles (a few numbers reach the driver); a binary search
    per row assigns the chunk.  The quantiles only balance the chunks, so they may come
    from ``sample``: any DataFrame on which ``key`` can be evaluated, typically the
    plain table scan under a de-duplicated input, which avoids re-running the input's
    shuffles.  With one chunk nothing is scanned.
    """
    keyed = df.withColumn(_KEY, key)
    if chunks <= 1:
        return keyed.withColumn(_CHUNK, F.lit(0))
    probs = [i / chunks for i in range(1, chunks)]
    source = keyed if sample is None else sample.select(key.alias(_KEY))
    cuts = source.approxQuantile(_KEY, probs, 0.5 / chunks)
    inner = sorted({c for c in cuts if c not in (float("inf"), float("-inf"))})
    if not inner:
        return keyed.withColumn(_CHUNK, F.lit(0))
    splits = [float("-inf")] + inner + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_CHUNK,
                            handleInvalid="keep")
    return bucketizer.transform(keyed).withColumn(_CHUNK, F.col(_CHUNK).cast("int"))


def _materialise(local: DataFrame) -> DataFrame:
    """Checkpoint the windowed rows to the shared folder.

    They are read twice (per-chunk summaries, then the final join).  Spark does not
    reuse the input's shuffles across the two reads, so without this the input would be
    scanned and shuffled twice.
    """
    checkpoint_root(local.sparkSession)
    return local.checkpoint(eager=True)


def running_total(df: DataFrame, value, partition_by: list[str], order_by: list,
                  out: str = "running", chunk_key: Column | None = None,
                  chunks: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same partition up to this one.

    ``order_by`` must order the rows of a partition uniquely (ROWS frame).  The chunk
    key defaults to the first order column; it must not decrease along ``order_by``.
    """
    order_cols = [_col(c) for c in order_by]
    n_chunks = chunk_count(df, chunks)
    if n_chunks == 1:
        frame = (Window.partitionBy(*partition_by).orderBy(*order_cols)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.sum(_col(value)).over(frame))
    if chunk_key is None:
        chunk_key = numeric_order_key(df, order_by[0])
    val = _col(value)
    base = with_chunks(df.withColumn("__value", val), chunk_key, n_chunks, sample)
    inner = (Window.partitionBy(*partition_by, _CHUNK).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = _materialise(base.withColumn("__local", F.sum("__value").over(inner))
                         .withColumn("__pos", F.row_number().over(
                             Window.partitionBy(*partition_by, _CHUNK).orderBy(*order_cols))))
    # A chunk's total is the running value of its last row.
    sums = local.groupBy(*partition_by, _CHUNK).agg(
        F.max_by("__local", "__pos").alias("__chunk_sum"))
    before = (Window.partitionBy(*partition_by).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.withColumn("__offset", F.sum("__chunk_sum").over(before)).drop("__chunk_sum")
    offsets = broadcast_if_small(
        offsets.select([F.col(c).alias(f"__o_{c}") for c in offsets.columns]))
    cond = local[_CHUNK] == offsets[f"__o_{_CHUNK}"]
    for k in partition_by:
        cond = cond & local[k].eqNullSafe(offsets[f"__o_{k}"])
    joined = local.join(offsets, cond, "left")
    zero = F.lit(0).cast(local.schema["__local"].dataType)
    result = joined.withColumn(
        out, F.when(F.col("__local").isNull() & F.col("__o___offset").isNull(), None)
        .otherwise(F.coalesce("__local", zero) + F.coalesce("__o___offset", zero)))
    return result.drop(*[c for c in joined.columns if c not in df.columns and c != out])


def previous_value(df: DataFrame, value: str, partition_by: list[str], order_by: list,
                   out: str = "previous", chunk_key: Column | None = None,
                   chunks: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same partition (NULL for the first)."""
    order_cols = [_col(c) for c in order_by]
    n_chunks = chunk_count(df, chunks)
    if n_chunks == 1:
        return df.withColumn(out, F.lag(value).over(
            Window.partitionBy(*partition_by).orderBy(*order_cols)))
    if chunk_key is None:
        chunk_key = numeric_order_key(df, order_by[0])
    base = with_chunks(df, chunk_key, n_chunks, sample)
    inner = Window.partitionBy(*partition_by, _CHUNK).orderBy(*order_cols)
    local = _materialise(base.withColumn("__lag", F.lag(value).over(inner))
                         .withColumn("__pos", F.row_number().over(inner)))
    lasts = local.groupBy(*partition_by, _CHUNK).agg(
        F.max_by(F.col(value), F.col("__pos")).alias("__last"))
    prev = lasts.withColumn("__prev_chunk_last",
                            F.lag("__last").over(Window.partitionBy(*partition_by).orderBy(_CHUNK)))
    prev = prev.drop("__last")
    prev = broadcast_if_small(prev.select([F.col(c).alias(f"__o_{c}") for c in prev.columns]))
    cond = local[_CHUNK] == prev[f"__o_{_CHUNK}"]
    for k in partition_by:
        cond = cond & local[k].eqNullSafe(prev[f"__o_{k}"])
    joined = local.join(prev, cond, "left")
    result = joined.withColumn(out, F.when(F.col("__pos") == 1, F.col("__o___prev_chunk_last"))
                               .otherwise(F.col("__lag")))
    return result.drop(*[c for c in joined.columns if c not in df.columns and c != out])


def dense_ids(df: DataFrame, order_by: list, out: str = "new_id", start: int = 1,
              chunks: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Number rows start, start+1, ... in ``order_by`` order, with no gaps or repeats.

    ``order_by`` must be a unique ordering.  Each chunk numbers its rows locally and the
    per-chunk counts (one number per chunk) shift them, so no single task sees all rows
    and the numbers do not depend on partitioning.
    """
    numbered = running_total(df, F.lit(1).cast("bigint"), [], order_by, out=out, chunks=chunks,
                             sample=sample)
    if start != 1:
        numbered = numbered.withColumn(out, F.col(out) + F.lit(start - 1))
    return numbered


def rank_desc(df: DataFrame, partition_by: list[str], value: str, out: str = "rank",
              chunks: int | None = None) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY … ORDER BY value DESC NULLS FIRST)``.

    The rank is 1 + the number of rows ordered strictly before the row's value, so it is
    computed from counts per distinct value and a running total over those counts; a
    partition holding most rows never meets a single task.  Inputs estimated small use
    the plain window.
    """
    if chunk_count(df, chunks) == 1:
        return df.withColumn(out, F.rank().over(
            Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_first())))
    counts = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("__n"))
    # The value counts are read twice (chunk boundaries, then ranks): keep them in the
    # checkpoint folder instead of recomputing their upstream.
    checkpoint_root(df.sparkSession)
    counts = counts.checkpoint(eager=True)
    key = numeric_order_key(counts, value, descending=True)
    ordered = running_total(counts, "__n", partition_by,
                            [F.col(value).desc_nulls_first()], out="__upto",
                            chunk_key=key, chunks=max(2, chunk_count(df, chunks)))
    ranks = ordered.select(*[F.col(c).alias(f"__r_{c}") for c in partition_by + [value]],
                           (F.col("__upto") - F.col("__n") + F.lit(1)).cast("int").alias(out))
    cond = None
    for k in partition_by + [value]:
        c = df[k].eqNullSafe(ranks[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[c for c in joined.columns if c.startswith("__r_")])
