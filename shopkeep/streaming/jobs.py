"""Structured Streaming twins of the ledger, stock and audit upkeep jobs.

Each job reads a table's files as a stream with the declared schema, keeps its state in
the checkpoint folder or among its results, and writes every micro-batch through ``foreachBatch`` into a
folder named after the batch id, overwriting it.  A batch replayed after a failure
therefore rewrites the same folder instead of adding rows twice, and a restart from the
checkpoint resumes after the last committed batch.

Copies of a row are dropped with streaming de-duplication on the row id.  By default
its state keeps every id seen; at scale run these jobs with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on disk.  Jobs
over tables with a landing time accept ``dedup_within`` (for example ``"7 days"``):
copies are then recognised only while they land within that time of each other, and
the state of older ids is dropped.
"""

from __future__ import annotations

import os
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shopkeep.functions.money import line_amount
from shopkeep.operators.fold import fold_run
from shopkeep.operators.ordered import previous_value
from shopkeep.schema import ORDER_STATUS, TABLES, not_null_columns

def read_stream(spark: SparkSession, path: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` with its declared schema.

    ``path`` is a folder of files, or one file; a single file is streamed by watching
    its folder for that file name only.
    """
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def drop_copies(source: DataFrame, key: str, dedup_within: str | None = None) -> DataFrame:
    """Keep the first arrival of every ``key``.

    Without ``dedup_within`` every key is remembered for ever.  With it, a watermark on
    the landing time ``recorded_at`` bounds the state: copies landing within that time
    of the first one are dropped, and older keys are forgotten.
    """
    if dedup_within is None:
        return source.dropDuplicates([key])
    return source.withWatermark("recorded_at", dedup_within).dropDuplicatesWithinWatermark([key])


def _batch_writer(root: str, split=None):
    """foreachBatch sink writing each batch to ``root/batch_id=N`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if split is None:
            batch.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))
            return
        batch.persist()  # each output would run the batch and its state again
        try:
            for name, part in split(batch).items():
                part.write.mode("overwrite").parquet(
                    os.path.join(root, name, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _snapshots(spark: SparkSession, root: str):
    """The newest compacted snapshot of a change log and the last batch it covers."""
    try:
        snaps = spark.read.parquet(root + "_snapshot")
    except AnalysisException:
        return None, None
    last = snaps.agg(F.max("covers")).first()[0]
    return snaps.where(F.col("covers") == last).drop("covers"), last


def _latest(spark: SparkSession, root: str, key: str, cols: list[str],
            before: int | None = None) -> DataFrame:
    """The newest emitted row per key: the last snapshot plus the batches after it (and before ``before``)."""
    changes = spark.read.parquet(root).select(key, *cols, "batch_id")
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    snapshot, covers = _snapshots(spark, root)
    if snapshot is not None:
        changes = snapshot.unionByName(changes.where(F.col("batch_id") > covers))
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*cols, "batch_id"), F.col("batch_id")).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in cols + ["batch_id"]])


def compact_changes(spark: SparkSession, root: str, key: str, cols: list[str]) -> DataFrame:
    """Write the latest row per key as a new snapshot; return the current result.

    The snapshot folder is named after the last batch it covers, so later reads only
    scan batches written after it.  Nothing is deleted; older snapshots and batches stay
    for audit.
    """
    latest = _latest(spark, root, key, cols)
    covers = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
    _, done = _snapshots(spark, root)
    if covers is not None and covers != done:
        path = os.path.join(root + "_snapshot", f"covers={covers}")
        latest.write.mode("errorifexists").parquet(path)
    snapshot, _ = _snapshots(spark, root)
    return (snapshot if snapshot is not None else latest).select(key, *cols)


# ------------------------------------------------------------ stock levels

def stock_levels_stream(source: DataFrame, dedup_within: str | None = None) -> DataFrame:
    """Net stock per product from counted movements ('in' adds, 'out' subtracts)."""
    counted = drop_copies(source.where(F.col("kind").isin("in", "out")), "movement_id",
                          dedup_within)
    delta = F.when(F.col("kind") == "in", F.col("quantity")).otherwise(-F.col("quantity"))
    return counted.groupBy("product_id").agg(F.sum(delta.cast("bigint")).alias("net"))


def stream_stock_levels(spark: SparkSession, source_path: str, out_dir: str,
                        files_per_batch: int | None = None,
                        dedup_within: str | None = None) -> DataFrame:
    """Run (or resume) the stock-level stream; returns the latest net per product."""
    src = read_stream(spark, source_path, "stock_movements", files_per_batch)
    changes = os.path.join(out_dir, "changes")
    _run(stock_levels_stream(src, dedup_within), "update", _batch_writer(changes),
         os.path.join(out_dir, "checkpoint"))
    return compact_changes(spark, changes, "product_id", ["net"]).select(
        "product_id", F.col("net").cast("bigint"))


# ------------------------------------------------------------ guarded stock

GUARDED_OUT = T.StructType([
    T.StructField("movement_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("balance", T.LongType())])
GUARDED_STATE = T.StructType([
    T.StructField("balance", T.LongType()), T.StructField("last_id", T.LongType())])


def _guard(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply a product's movements of one micro-batch, all at once where none is rejected."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("movement_id")
    balance, last_id = state.get if state.exists else (int(pdf["opening"].iloc[0]), None)
    ids = pdf["movement_id"].to_numpy(dtype="int64")
    quantity = pdf["quantity"].fillna(0).to_numpy(dtype="int64")
    valid = pdf["kind"].isin(["in", "out"]).to_numpy() & (quantity > 0)
    if last_id is not None:
        valid &= ids > last_id  # the others are late
    accepted, balances, balance = fold_run(balance, np.where(pdf["kind"] == "in", quantity, -quantity), valid)
    state.update((balance, int(ids[-1]) if last_id is None else max(last_id, int(ids[-1]))))
    yield pd.DataFrame({"movement_id": ids, "product_id": pdf["product_id"].to_numpy(dtype="int64"),
                        "accepted": accepted, "balance": pd.array(balances, dtype="Int64")})


def guarded_stock_stream(source: DataFrame, products: DataFrame,
                         dedup_within: str | None = None) -> DataFrame:
    """Accepted and rejected movements with the balance after each, per product.

    Opening stock comes from a stream-static join; the balance and the last applied
    movement id are keyed state, so later batches continue where earlier ones stopped.
    Movements of missing products are rejected without state.
    """
    moves = drop_copies(source, "movement_id", dedup_within).select(
        "movement_id", "product_id", "kind", "quantity")
    opening = products.select("product_id", F.col("stock").cast("bigint").alias("opening"))
    joined = moves.join(opening, "product_id", "left")
    known = joined.where(F.col("opening").isNotNull())
    folded = known.groupBy("product_id").applyInPandasWithState(
        _guard, GUARDED_OUT, GUARDED_STATE, "append", GroupStateTimeout.NoTimeout)
    missing = joined.where(F.col("opening").isNull()).select(
        "movement_id", "product_id", F.lit(False).alias("accepted"),
        F.lit(None).cast("bigint").alias("balance"))
    return folded.unionByName(missing)


def stream_guarded_stock(spark: SparkSession, source_path: str, products: DataFrame,
                         out_dir: str, files_per_batch: int | None = None,
                         dedup_within: str | None = None) -> DataFrame:
    """Run (or resume) the guarded stock stream; returns every decided movement."""
    src = read_stream(spark, source_path, "stock_movements", files_per_batch)
    root = os.path.join(out_dir, "movements")
    split = (lambda b: {"accepted": b.where("accepted"), "rejected": b.where("NOT accepted")})
    _run(guarded_stock_stream(src, products, dedup_within), "append", _batch_writer(root, split),
         os.path.join(out_dir, "checkpoint"))
    found = spark.read.parquet(os.path.join(root, "accepted")).unionByName(
        spark.read.parquet(os.path.join(root, "rejected")))
    return found.select(*GUARDED_OUT.fieldNames())


# ------------------------------------------------------------ status audit

AUDIT_COLUMNS = ["update_id", "order_id", "old_status", "new_status", "changed_at"]


def status_writes_stream(source: DataFrame, orders: DataFrame,
                         dedup_within: str | None = None) -> DataFrame:
    """Distinct status writes with an exact label, for orders that exist."""
    return (drop_copies(source, "update_id", dedup_within)
            .where(F.col("status").isin(*ORDER_STATUS))
            .join(orders.select("order_id").distinct(), "order_id")
            .select("update_id", "order_id", "status", "recorded_at"))


def _status_audit_writer(root: str):
    """foreachBatch sink that appends the status changes among a batch's writes.

    Each batch leaves the last write of its orders, with which later batches compare.  It reads
    batches before its own only, so a replayed batch gives the same rows.  Late writes change nothing.
    """
    writes, last, audit = (os.path.join(root, name) for name in ("writes", "last_writes", "order_audit"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = os.path.join(writes, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(own)
        new = spark.read.parquet(own)
        found = previous_value(new.withColumn("write", F.struct("status", "update_id")), "write",
                               ["order_id"], ["update_id"], out="previous")
        old_status = F.col("previous.status")
        if batch_id > 0:
            before = _latest(spark, last, "order_id", ["status", "update_id"], before=batch_id).select(
                "order_id", F.col("status").alias("last_status"), F.col("update_id").alias("last_id"))
            in_time = F.col("last_id").isNull() | (F.col("update_id") > F.col("last_id"))
            new = new.join(before, "order_id", "left").where(in_time)
            found = found.join(before, "order_id", "left").where(in_time)
            old_status = F.when(F.col("last_id").isNull() | (F.col("previous.update_id") > F.col("last_id")),
                                old_status).otherwise(F.col("last_status"))
        found.withColumn("old_status", old_status).where("old_status <> status").select(
            "update_id", "order_id", "old_status", F.col("status").alias("new_status"),
            F.col("recorded_at").alias("changed_at")).write.mode("overwrite").parquet(
            os.path.join(audit, f"batch_id={batch_id}"))
        new.groupBy("order_id").agg(F.max_by("status", "update_id").alias("status"), F.max("update_id").alias("update_id")).write.mode(
            "overwrite").parquet(os.path.join(last, f"batch_id={batch_id}"))
    return write


def stream_status_audit(spark: SparkSession, source_path: str, orders: DataFrame,
                        out_dir: str, files_per_batch: int | None = None,
                        dedup_within: str | None = None) -> DataFrame:
    """Run (or resume) the status-audit stream; returns the appended audit table."""
    src = read_stream(spark, source_path, "status_updates", files_per_batch)
    _run(status_writes_stream(src, orders, dedup_within), "append", _status_audit_writer(out_dir),
         os.path.join(out_dir, "checkpoint"))
    compact_changes(spark, os.path.join(out_dir, "last_writes"), "order_id", ["status", "update_id"])
    return spark.read.parquet(os.path.join(out_dir, "order_audit")).select(*AUDIT_COLUMNS)


# ------------------------------------------------------------ order totals

def order_totals_stream(source: DataFrame, orders: DataFrame) -> DataFrame:
    """Running order totals from the line stream (NULL prices add nothing)."""
    lines = (source.dropDuplicates(["line_id"])
             .join(orders.select("order_id").distinct(), "order_id"))
    return lines.groupBy("order_id").agg(F.sum(line_amount()).alias("total"))


def stream_order_totals(spark: SparkSession, source_path: str, orders: DataFrame,
                        out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the order-total stream; returns the latest total per order."""
    src = read_stream(spark, source_path, "order_lines", files_per_batch)
    changes = os.path.join(out_dir, "changes")
    _run(order_totals_stream(src, orders), "update", _batch_writer(changes),
         os.path.join(out_dir, "checkpoint"))
    latest = compact_changes(spark, changes, "order_id", ["total"])
    return latest.select("order_id", F.coalesce(F.col("total"), F.lit(0))
                         .cast("decimal(18,2)").alias("total"))


# ------------------------------------------------------------ landed movements

def movement_problems() -> F.Column:
    """Array of the reasons a landed movement is quarantined (empty when clean)."""
    tests = [("kind", ~F.coalesce(F.col("kind").isin("in", "out"), F.lit(False))),
             ("quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
             ("reason_length", F.coalesce(F.char_length("reason") > 200, F.lit(False)))]
    tests += [(f"not_null:{c}", F.col(c).isNull()) for c in not_null_columns("stock_movements")]
    return F.filter(F.array(*[F.when(t, F.lit(n)) for n, t in tests]), lambda x: x.isNotNull())


def landed_movements_stream(source: DataFrame, dedup_within: str | None = None) -> DataFrame:
    """Distinct landed movements with the reasons each one would be quarantined."""
    return drop_copies(source, "movement_id", dedup_within).withColumn(
        "problems", movement_problems())


def stream_landed_movements(spark: SparkSession, source_path: str, out_dir: str,
                            files_per_batch: int | None = None,
                            dedup_within: str | None = None) -> DataFrame:
    """Run (or resume) landed-movement ingestion; returns the clean ledger."""
    src = read_stream(spark, source_path, "stock_movements", files_per_batch)
    root = os.path.join(out_dir, "tables")
    split = (lambda b: {"ledger": b.where(F.size("problems") == 0).drop("problems"),
                        "quarantine": b.where(F.size("problems") > 0)})
    _run(landed_movements_stream(src, dedup_within), "append", _batch_writer(root, split),
         os.path.join(out_dir, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "ledger")).select(
        *TABLES["stock_movements"].fieldNames())


# ------------------------------------------------------------ daily sales

def order_sales_stream(orders: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """What each order adds to its day at present: order_id, day, orders (0 or 1) and revenue.

    The three streams become one stream of facts about orders, so one aggregate keeps all that is known of
    an order, in whatever order it arrives.  An order is emitted again whenever it changes.
    """
    def facts(source: DataFrame, kind: str, **columns) -> DataFrame:
        empty = {"ordered_at": "timestamp", "stored": "string", "amount": "decimal(20,2)",
                 "write": "struct<updated_at: timestamp, update_id: bigint, status: string>"}
        return source.select(F.lit(kind).alias("kind"), F.col(source.columns[0]).alias("row_id"), "order_id",
                             *(columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in empty.items()))

    valid = updates.where(F.col("status").isin(*ORDER_STATUS))
    known = (facts(orders, "order", ordered_at=F.col("ordered_at"), stored=F.col("status"))
             .unionByName(facts(lines, "line", amount=line_amount()))
             .unionByName(facts(valid, "write", write=F.struct("updated_at", "update_id", "status")))
             .dropDuplicates(["kind", "row_id"]))
    per_order = known.groupBy("order_id").agg(
        F.max("ordered_at").alias("ordered_at"), F.max("stored").alias("stored"),
        F.sum("amount").alias("amount"), F.max("write").alias("write"))
    counts = F.coalesce(F.col("write.status"), F.col("stored")) != "cancelled"
    return per_order.where(F.col("ordered_at").isNotNull()).select(
        "order_id", F.to_date("ordered_at").alias("day"), counts.cast("bigint").alias("orders"),
        F.when(counts, F.coalesce("amount", F.lit(0))).otherwise(F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def _daily_sales_writer(root: str):
    """foreachBatch sink that takes back what changed orders added before, and emits the new totals of their days.

    It reads batches before its own only, so a replayed batch gives the same totals.
    """
    changed, totals = os.path.join(root, "orders"), os.path.join(root, "days")
    sums = ["orders", "revenue"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = os.path.join(changed, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(own)
        new = spark.read.parquet(own)
        old = _latest(spark, changed, "order_id", ["day", *sums], before=batch_id).join(
            new.select("order_id"), "order_id", "left_semi")
        parts = new.select("day", *sums).unionByName(old.select("day", *((-F.col(c)).alias(c) for c in sums)))
        try:
            before = _latest(spark, totals, "day", sums, before=batch_id)
            parts = parts.unionByName(before.join(new.select("day").distinct(), "day", "left_semi").select("day", *sums))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # no day has been written yet
                raise
        parts.groupBy("day").agg(*(F.sum(c).cast(new.schema[c].dataType).alias(c) for c in sums)).write.mode(
            "overwrite").parquet(os.path.join(totals, f"batch_id={batch_id}"))
    return write


def stream_daily_sales(spark: SparkSession, paths: dict[str, str], out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the daily sales stream; returns orders and revenue of each day.

    ``paths`` has the files of ``shop_orders``, ``order_lines`` and ``status_updates``.
    """
    sources = [read_stream(spark, paths[t], t, files_per_batch) for t in ("shop_orders", "order_lines", "status_updates")]
    _run(order_sales_stream(*sources), "update", _daily_sales_writer(out_dir), os.path.join(out_dir, "checkpoint"))
    compact_changes(spark, os.path.join(out_dir, "orders"), "order_id", ["day", "orders", "revenue"])
    return compact_changes(spark, os.path.join(out_dir, "days"), "day", ["orders", "revenue"])
