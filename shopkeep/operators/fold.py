"""Guarded balance fold: apply signed movements in order, rejecting overdraws.

Whether a movement is accepted depends on the balance left by every earlier movement of
its key, including earlier rejections, so no window expresses it.  Rows are hash
partitioned by key and sorted by (key, order) inside each partition; a vectorised
iterator then walks the Arrow batches of a partition in order, carrying the running
balance from batch to batch.  Memory stays at one batch however many rows a key has,
and different keys run in parallel.

A key with much of a large input is not walked row by row.  Its rows are cut into
stretches, and a lower bound of the balance at the start of each tells which of them cannot go below
zero.  Nothing is rejected in these, so plain running totals, computed by many tasks, give their
balances; the walk sees such a stretch as one movement.  Only the rows of doubtful stretches are walked.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.operators.joins import broadcast_if_small
from shopkeep.operators.ordered import chunk_count, numeric_order_key, with_chunks
from shopkeep.session import checkpoint_root

FOLD_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("key", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("balance", T.LongType()),
])


def fold_run(balance: int, deltas: np.ndarray, valid: np.ndarray):
    """Fold one key's consecutive rows from ``balance``; returns (accepted, balances, end).

    A block's cumulative sum is exact up to the first exit that would take the balance
    below zero: that exit is rejected and the walk resumes after it.  Blocks grow while
    nothing is rejected; where rejections are dense a short scalar stretch is cheaper.
    """
    n = len(deltas)
    eff = np.where(valid, deltas, 0).astype("int64")
    accepted = np.zeros(n, dtype=bool)
    balances = np.empty(n, dtype="int64")
    i, block, scalar = 0, 64, 0
    eff_list = valid_list = None
    while i < n:
        if scalar:
            if eff_list is None:
                eff_list, valid_list = eff.tolist(), valid.tolist()
            stop = min(n, i + scalar)
            for k in range(i, stop):
                d = eff_list[k]
                if valid_list[k] and (d >= 0 or balance + d >= 0):
                    balance += d
                    accepted[k] = True
                balances[k] = balance
            i, scalar, block = stop, 0, 64
            continue
        end = min(n, i + block)
        seg = eff[i:end]
        sums = balance + np.cumsum(seg)
        bad = (seg < 0) & (sums < 0)
        if not bad.any():
            accepted[i:end] = valid[i:end]
            balances[i:end] = sums
            balance = int(sums[-1])
            i, block = end, min(block * 2, 8192)
            continue
        j = int(bad.argmax())
        accepted[i:i + j] = valid[i:i + j]
        balances[i:i + j] = sums[:j]
        if j:
            balance = int(sums[j - 1])
        balances[i + j] = balance
        i += j + 1
        if j < 8:
            scalar = 256
        else:
            block = max(64, block // 2)
    return accepted, balances, balance


def _fold_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current_key = None
    balance = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        keys = pdf["key"].to_numpy()
        deltas = pdf["delta"].to_numpy(dtype="int64")
        openings = pdf["opening"].to_numpy(dtype="float64", na_value=np.nan)
        valid = pdf["valid"].to_numpy(dtype=bool)
        known = pdf["known"].to_numpy(dtype=bool)
        accepted = np.zeros(n, dtype=bool)
        balances = np.zeros(n, dtype="int64")
        has_balance = np.ones(n, dtype=bool)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [n]])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            k = keys[a]
            if k != current_key:
                current_key = k
                balance = int(openings[a]) if known[a] else None
            if balance is None:
                has_balance[a:b] = False
                continue
            acc, bal, balance = fold_run(balance, deltas[a:b], valid[a:b])
            accepted[a:b] = acc
            balances[a:b] = bal
        out = pd.DataFrame({
            "row_id": pdf["row_id"].to_numpy(),
            "key": keys,
            "accepted": accepted,
            "balance": pd.array(balances, dtype="Int64"),
        })
        out.loc[~has_balance, "balance"] = pd.NA
        yield out


def _walk(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Fold the rows of each key one after the other."""
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = df.repartition(parts, "key").sortWithinPartitions("key", "row_id")
    return arranged.mapInPandas(_fold_batches, FOLD_SCHEMA)


def stretches(rows: DataFrame) -> DataFrame:
    """One row for each ``key`` and ``chunk``: what it adds, the balance before it if nothing was ever rejected, and
    whether it may go below zero (``doubtful``).

    ``rows`` has ``local``, the running total of counted deltas inside the chunk.  A rejection only ever keeps the balance higher,
    and no accepted exit leaves it below zero.  So it is never below the running total, nor below what came in since that
    was at its lowest.
    """
    per = rows.groupBy("key", "chunk").agg(
        F.max_by("local", "row_id").alias("adds"), F.min("local").alias("lowest"), F.min("row_id").alias("first_id"),
        F.first("opening").alias("opening"))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    per = per.withColumn("moved", F.coalesce(F.sum("adds").over(before), zero))
    low = F.least(zero, F.min(F.col("moved") + F.col("lowest")).over(before))
    bound = F.greatest(F.col("opening") + F.col("moved"), F.least("opening", zero) + F.col("moved") - low)
    return per.select("key", "chunk", "adds", "first_id", "opening", (F.col("opening") + F.col("moved")).alias("start"),
                      (bound + F.col("lowest") < 0).alias("doubtful"))


def guarded_fold(df: DataFrame, num_partitions: int | None = None, chunks: int | None = None,
                 sample: DataFrame | None = None) -> DataFrame:
    """Fold signed deltas per key in order, rejecting any that would go below zero.

    Input columns: ``row_id`` (unique, the order inside a key), ``key``, ``delta``,
    ``opening`` (the key's opening balance), ``known`` (false when the key has no
    opening row: every movement is rejected and has no balance) and ``valid`` (false
    rejects the row up front).  Output: ``row_id, key, accepted, balance`` where balance
    is the key's balance after the row.

    Large inputs are cut into ``chunks`` stretches by ``row_id``; ``sample`` may give
    ids to find even cuts from.  The result doesn't depend on either.
    """
    cols = df.select("row_id", "key", "delta", "opening", "known", "valid")
    n_chunks = chunk_count(df, chunks)
    if n_chunks == 1:
        return _walk(cols, num_partitions)
    inside = Window.partitionBy("key", "chunk").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = with_chunks(cols, numeric_order_key(cols, "row_id"), n_chunks, sample).select(*cols.columns, F.col("__chunk").alias("chunk"))
    counted = F.when(F.col("valid"), F.col("delta")).otherwise(F.lit(0).cast("bigint"))
    checkpoint_root(df.sparkSession)  # the rows are read three times
    rows = cut.withColumn("local", F.sum(counted).over(inside)).checkpoint(eager=True)
    held = rows.where("known and opening is not null")
    found = stretches(held).withColumn("walked", F.max("doubtful").over(Window.partitionBy("key"))).checkpoint(eager=True)

    # Stretches without a rejection take part in the walk of their key as one movement each.
    whole = found.where("walked and not doubtful").select(
        F.col("first_id").alias("row_id"), "key", F.col("adds").alias("delta"), "opening", F.lit(True).alias("known"), F.lit(True).alias("valid"))
    doubtful = broadcast_if_small(found.where("doubtful").select("key", "chunk"))
    walked = _walk(whole.unionByName(held.join(doubtful, ["key", "chunk"], "left_semi").select(*cols.columns)), num_partitions)
    walked = walked.checkpoint(eager=True)

    sure = found.where("not doubtful").select("key", "chunk", "first_id", "adds", "start", "walked")
    after = walked.select(F.col("row_id").alias("first_id"), F.col("balance").alias("after"))
    begins = sure.join(after, "first_id", "left").select(
        "key", "chunk", F.when(F.col("walked"), F.col("after") - F.col("adds")).otherwise(F.col("start")).alias("begin"))
    summed = held.join(broadcast_if_small(begins), ["key", "chunk"]).select(
        "row_id", "key", F.col("valid").alias("accepted"), (F.col("begin") + F.col("local")).alias("balance"))
    unknown = rows.where("not known or opening is null").select(
        "row_id", "key", F.lit(False).alias("accepted"), F.lit(None).cast("bigint").alias("balance"))
    one_by_one = walked.join(whole.select("row_id"), "row_id", "left_anti")
    return summed.unionByName(one_by_one).unionByName(unknown)
