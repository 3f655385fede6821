"""Recommendations: a product bought with everything else doesn't bring its whole list to each of its buyers."""

import re

from shopkeep.plans import decisions


def test_long_lists_meet_customers_block_by_block(spark):
    others = range(1, 61)
    customers = spark.createDataFrame([(i,) for i in others], "customer_id bigint")
    products = spark.createDataFrame([(i, None) for i in (0, *others)], "product_id bigint, active boolean")
    orders = spark.createDataFrame([(i, i) for i in others] + [(100 + i, 60) for i in range(1, 31)], "order_id bigint, customer_id bigint")
    # Customer 60 also buys the products 1 to 30, each in an order of its own.
    lines = spark.createDataFrame([(i, p) for i in others for p in (0, i)] + [(100 + i, i) for i in range(1, 31)],
                                  "order_id bigint, product_id bigint")
    out = decisions.recommend_products(customers, products, orders, lines, k=2)
    got = {}
    for r in out.orderBy("customer_id", "rank").collect():
        got.setdefault(r["customer_id"], []).append((r["product_id"], r["score"], r["because_id"]))
    assert got == {i: [(p, 1 / 60, 0) for p in (31, 32, 33) if p != i][:2] for i in others}
    assert re.search(r"Join \[because_id#\d+L, block#\d+\]", out._jdf.queryExecution().executedPlan().toString())
