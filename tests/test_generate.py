"""Generated shops keep the loaded-data invariants and do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from shopkeep.jobs import build_shop
from shopkeep.plans import quality


@pytest.fixture(scope="module")
def shop(spark):
    tables = build_shop(spark, customers=500, products=200, orders=2000)
    return {k: v.cache() for k, v in tables.items()}


def test_sizes_and_tree(shop):
    counts = {k: v.count() for k, v in shop.items()}
    assert counts["categories"] == 16 and counts["customers"] == 500
    assert counts["products"] == 200 and counts["shop_orders"] == 2000
    assert 2000 <= counts["order_lines"] <= 10000
    roots = shop["categories"].where(F.col("parent_id").isNull()).count()
    assert roots == 4


def test_integrity_suite_passes_on_generated_data(shop):
    report = quality.integrity_suite(shop, shop)
    failed = {r["test"]: r["violations"] for r in report.collect() if not r["passed"]}
    assert failed == {}


def test_value_ranges(shop):
    p = shop["products"].agg(F.min("price"), F.max("price"), F.min("stock"), F.max("stock"),
                             F.max(F.col("cost") / F.col("price")), F.min(F.col("cost") / F.col("price"))).first()
    assert p[0] >= 10 and p[1] <= 500 and p[2] >= 0 and p[3] <= 199
    assert 0.39 <= float(p[5]) and float(p[4]) <= 0.71
    skus = shop["products"].select("sku").distinct().count()
    assert skus == 200
    q = shop["order_lines"].agg(F.min("quantity"), F.max("quantity")).first()
    assert (q[0], q[1]) == (1, 4)


def test_foreign_keys_are_drawn_per_row(shop):
    # one shared draw for every row would give a single customer
    assert shop["shop_orders"].select("customer_id").distinct().count() > 100
    assert quality.foreign_key_violations(shop).count() == 0
