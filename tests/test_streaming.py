"""Streams equal their batch twins however the input is split, across a restart."""

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import GroupedData

from shopkeep.plans import maintenance
from shopkeep.plans.sql import reference_sql
from shopkeep.schema import TABLES
from shopkeep.sources import load_distinct, load_table
from shopkeep.streaming import jobs as streams
from tests.sqlcompare import duck_connection, rows_of


def split_files(spark, data_dir, table, key, parts, root):
    """Write ``table`` as ``parts`` files ordered by ``key`` (each file one micro-batch)."""
    src = os.path.join(root, "all", table)
    load_table(spark, data_dir, table).repartitionByRange(parts, key).sortWithinPartitions(key) \
        .write.mode("overwrite").parquet(src)
    return sorted(os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet"))


def stage(files, upto, folder):
    """Copy the first ``upto`` files into the watched folder (new files landing).

    The file source reads files in modification-time order, so each copy gets a later
    time than the one before it.
    """
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (base + 10 * i, base + 10 * i))


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def run_in_two_parts(spark, data_dir, table, key, scratch, start):
    files = split_files(spark, data_dir, table, key, 6, scratch)
    watched = os.path.join(scratch, "watched")
    stage(files, 2, watched)
    start(watched, 1)
    stage(files, len(files), watched)
    return start(watched, 2)


def test_stock_levels_stream_equals_ledger_net(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    got = run_in_two_parts(spark, data_dir, "stock_movements", "movement_id", scratch,
                           lambda src, n: streams.stream_stock_levels(spark, src, out, n))
    products = load_distinct(spark, data_dir, "products")
    net = maintenance.ledger_net(products, load_distinct(spark, data_dir, "stock_movements"))
    known = got.join(products.select("product_id"), "product_id", "left_semi")
    assert as_set(known) == as_set(net)


def test_guarded_stream_equals_apply_each(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    products = load_distinct(spark, data_dir, "products")
    got = run_in_two_parts(spark, data_dir, "stock_movements", "movement_id", scratch,
                           lambda src, n: streams.stream_guarded_stock(spark, src, products, out, n))
    batch = maintenance.apply_movements_each(products, load_distinct(spark, data_dir, "stock_movements"))
    assert as_set(got) == as_set(batch)


def test_status_audit_stream_equals_batch(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    orders = load_distinct(spark, data_dir, "shop_orders")
    got = run_in_two_parts(spark, data_dir, "status_updates", "update_id", scratch,
                           lambda src, n: streams.stream_status_audit(spark, src, orders, out, n))
    batch = maintenance.audit_from_updates(load_distinct(spark, data_dir, "status_updates"), orders)
    assert got.count() == batch.count()
    assert as_set(got) == as_set(batch)


def test_status_audit_calls_no_function_for_each_order(spark, scratch, monkeypatch):
    """Spark's own operators find the changes, over batches with copies, late writes and orders unseen before."""
    def refuse(*args, **kwargs):
        raise AssertionError("a Python function would run once for each order")
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", refuse)
    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    batches = [
        [(1, 10, "pending"), (4, 10, "paid"), (4, 10, "paid"), (5, 20, "pending"), (6, 20, "pending")],
        [(4, 10, "paid"), (3, 10, "cancelled"), (7, 10, "paid"), (8, 10, "shipped"), (9, 30, "paid")],
        [(2, 20, "cancelled"), (10, 30, "shipped"), (11, 10, "shipped"), (12, 99, "paid"), (13, 99, "shipped")],
        [(14, 20, "paid"), (15, 10, "delivered"), (16, 10, "lost")]]
    watched = os.path.join(scratch, "watched")
    orders = spark.createDataFrame([(10,), (20,), (30,)], "order_id bigint")
    spark.conf.set("shopkeep.chunk.minBytes", "0")  # as for large batches
    try:
        for n, rows in enumerate(batches):
            spark.createDataFrame([(*row, at, at) for row in rows], TABLES["status_updates"]).coalesce(1).write.mode("append").parquet(watched)
            if n != 1:  # the second and third land together
                got = streams.stream_status_audit(spark, watched, orders, os.path.join(scratch, "out"), 1)
    finally:
        spark.conf.unset("shopkeep.chunk.minBytes")
    assert sorted(tuple(r)[:4] for r in got.collect()) == [
        (4, 10, "pending", "paid"), (8, 10, "paid", "shipped"), (10, 30, "paid", "shipped"),
        (14, 20, "pending", "paid"), (15, 10, "shipped", "delivered")]


def test_order_totals_stream_equals_recompute(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    orders = load_distinct(spark, data_dir, "shop_orders")
    lines = load_distinct(spark, data_dir, "order_lines")
    got = run_in_two_parts(spark, data_dir, "order_lines", "line_id", scratch,
                           lambda src, n: streams.stream_order_totals(spark, src, orders, out, n))
    batch = maintenance.recompute_order_totals(orders, lines).join(
        lines.select("order_id").distinct(), "order_id", "left_semi").select("order_id", "total")
    assert as_set(got) == as_set(batch)


def test_landed_stream_keeps_each_valid_movement_once(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    got = run_in_two_parts(spark, data_dir, "stock_movements", "movement_id", scratch,
                           lambda src, n: streams.stream_landed_movements(spark, src, out, n))
    ids = [r["movement_id"] for r in got.select("movement_id").collect()]
    assert len(ids) == len(set(ids))
    moves = load_distinct(spark, data_dir, "stock_movements")
    bad = moves.where("kind NOT IN ('in', 'out') OR quantity <= 0 OR char_length(reason) > 200")
    assert got.join(bad, "movement_id", "left_semi").count() == 0


def test_bounded_dedup_state_gives_the_same_ledger(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    got = run_in_two_parts(
        spark, data_dir, "stock_movements", "movement_id", scratch,
        lambda src, n: streams.stream_landed_movements(spark, src, out, n, dedup_within="3650 days"))
    exact_out = os.path.join(scratch, "exact")
    exact = streams.stream_landed_movements(spark, os.path.join(scratch, "watched"), exact_out)
    assert as_set(got) == as_set(exact)


def test_daily_sales_take_back_what_is_cancelled(spark, data_dir, scratch):
    """Lines land before their orders, and status writes in reverse; a restart lies in between."""
    files, paths = {}, {}
    for table, key in (("order_lines", "line_id"), ("shop_orders", "order_id"), ("status_updates", "update_id")):
        files[table] = split_files(spark, data_dir, table, key, 3, scratch)
        paths[table] = os.path.join(scratch, "watched", table)
    files["status_updates"].reverse()
    out = os.path.join(scratch, "out")
    for landed in ({"order_lines": 3, "shop_orders": 1, "status_updates": 1}, {"order_lines": 3, "shop_orders": 3, "status_updates": 3}):
        for table, upto in landed.items():
            stage(files[table], upto, paths[table])
        got = streams.stream_daily_sales(spark, paths, out, 1)
    expected = duck_connection(data_dir).sql(reference_sql("stream_daily_sales")).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
