"""Published tables replace each other as a whole, and the nightly refresh agrees with the reference SQL."""

import os

import duckdb
import pytest

from shopkeep.plans.refresh import AMOUNTS, refresh
from shopkeep.plans.sql import reference_sql
from shopkeep.schema import LOAD_ORDER
from shopkeep.sources.published import new_load, publish, published_paths, read_published
from tests.sqlcompare import rows_of


def test_readers_see_one_whole_load(spark, scratch):
    assert published_paths(spark, scratch) == {}
    for value in (1, 2):
        load = new_load(scratch)
        for name in ("a", "b"):
            spark.range(value, value + 1).write.parquet(f"{load}/{name}")
            before = {n: df.first()[0] for n, df in read_published(spark, scratch).items()}
            assert before == ({} if value == 1 else {"a": 1, "b": 1})
        old = read_published(spark, scratch)
        publish(spark, scratch, load, {n: f"{load}/{n}" for n in ("a", "b")})
        assert {n: df.first()[0] for n, df in read_published(spark, scratch).items()} == {"a": value, "b": value}
        assert all(df.first()[0] == value - 1 for df in old.values())  # an earlier reader keeps its load


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refresh_agrees_with_reference_sql(spark, data_root, scratch, folder):
    summary = rows_of(refresh(spark, os.path.join(data_root, folder), scratch).collect())
    paths = published_paths(spark, scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    clean = os.path.dirname(paths["customers"])
    for name in LOAD_ORDER:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{clean}/{name}/*.parquet')")
    for name, key in (("current_order_status", "order_id"), ("recompute_order_totals", "order_id"), ("reconcile_stock", "product_id")):
        table, column = {"current_order_status": ("shop_orders", "status"), "recompute_order_totals": ("shop_orders", "total"),
                         "reconcile_stock": ("products", "stock")}[name]
        con.execute(f"CREATE TABLE new_{name} AS {reference_sql(name)}")
        con.execute(f"CREATE OR REPLACE TABLE {table} AS SELECT t.* REPLACE (n.{column} AS {column}) FROM {table} t JOIN new_{name} n USING ({key})")
    expected = []
    for name, column in AMOUNTS.items():
        made = name if name in LOAD_ORDER else f"({reference_sql(name)})"
        amount = f"coalesce(sum({column}), 0)" if column else "NULL"
        expected += con.sql(f"SELECT '{name}', count(*), CAST({amount} AS DECIMAL(20,2)) FROM {made}").fetchall()
    assert summary == rows_of(expected)
    first = {name: rows_of(df.collect()) for name, df in read_published(spark, scratch).items()}
    refresh(spark, os.path.join(data_root, folder), scratch)
    assert published_paths(spark, scratch) != paths
    for name, df in read_published(spark, scratch).items():
        if not name.startswith("quarantine"):
            assert rows_of(df.collect()) == first[name], name
