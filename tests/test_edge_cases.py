"""Hand-worked results on the tiny shop of tests.fixtures."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopkeep.plans import maintenance, quality, reports
from shopkeep.schema import TABLES
from shopkeep.sources import load_distinct
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_recomputed_totals(t):
    out = maintenance.recompute_order_totals(t["shop_orders"], t["order_lines"])
    assert as_dict(out, "order_id", "total") == {
        1: Decimal("100.00"), 2: Decimal("50.00"), 3: Decimal("50.00"), 4: Decimal("30.00"),
        5: Decimal("0.00")}


def test_category_tree_levels_and_path_order(t):
    rows = reports.category_tree(t["categories"]).collect()
    assert [(r["path"], r["level"]) for r in rows] == [
        ("Home", 1), ("Tech", 1), ("Tech > Phones", 2), ("Tech > Phones > Cases", 3)]


def test_product_ranking_ties_skip_and_cancelled_sales_count(t):
    out = reports.product_ranking(t["products"], t["categories"], t["order_lines"])
    got = {r["product"]: (r["units"], r["revenue"], r["rank"]) for r in out.collect()}
    assert got == {"A": (1, Decimal("100.00"), 1), "B": (2, Decimal("100.00"), 1),
                   "C": (3, Decimal("30.00"), 3)}


def test_monthly_revenue_skips_cancelled_and_empty_months(t):
    rows = reports.monthly_revenue(t["shop_orders"], t["order_lines"]).collect()
    assert [tuple(r) for r in rows] == [
        (date(2024, 1, 1), Decimal("150.00"), Decimal("150.00"), None),
        (date(2024, 3, 1), Decimal("30.00"), Decimal("180.00"), Decimal("-80.00"))]


def test_customers_above_country_average(t):
    out = reports.customers_above_country_avg(t["customers"], t["shop_orders"])
    got = {r["customer_id"]: (r["spend"], r["country_avg"]) for r in out.collect()}
    assert got == {1: (Decimal("100.00"), Decimal("75.00")), 4: (Decimal("50.00"), Decimal("40.00"))}


def test_reconcile_ignores_opening_stock_and_flags_negative(t):
    out = maintenance.reconcile_stock(t["products"], t["stock_movements"])
    got = {r["product_id"]: (r["stock"], r["negative"]) for r in out.collect()}
    assert got == {1: (-3, True), 2: (7, False), 3: (0, False), 4: (9, False)}


def test_batch_with_negative_prefix_is_rejected(t):
    out = maintenance.apply_movement_batch(t["products"], t["stock_movements"]).collect()
    assert [(r["product_id"], r["opening"], r["closing"], r["lowest"], r["first_overdraw_id"],
             r["accepted"]) for r in out] == [(1, 5, 2, -2, 12, False)]


def test_each_movement_sees_earlier_rejections(t):
    out = maintenance.apply_movements_each(t["products"], t["stock_movements"])
    got = [(r["movement_id"], r["accepted"], r["balance"]) for r in out.orderBy("movement_id").collect()]
    assert got == [(11, True, 2), (12, False, 2), (13, True, 12), (14, True, 6)]


def test_audit_drops_no_op_writes(t):
    out = maintenance.audit_from_updates(t["status_updates"], t["shop_orders"])
    got = [(r["old_status"], r["new_status"]) for r in out.orderBy("update_id").collect()]
    assert got == [("pending", "paid"), ("paid", "shipped")]


def test_snapshot_diff_sees_only_the_ends(t):
    valid = maintenance.valid_status_updates(t["status_updates"], t["shop_orders"])
    old = maintenance.status_snapshot(valid, "2024-04-02 12:00:00")
    new = maintenance.status_snapshot(valid, "2024-05-01 00:00:00")
    out = maintenance.audit_status_changes(old, new, "2024-05-01 00:00:00").collect()
    assert [(r["order_id"], r["old_status"], r["new_status"]) for r in out] == [(5, "pending", "shipped")]


def test_delete_order_cascades_to_lines(t):
    keys = t["shop_orders"].where("order_id = 4").select("order_id")
    new, affected = maintenance.delete_orders_cascade(t, keys)
    gone = {(r["table"], r["row_id"]) for r in affected.collect()}
    assert gone == {("shop_orders", 4), ("order_lines", 4), ("order_lines", 5)}
    assert sorted(r["line_id"] for r in new["order_lines"].collect()) == [1, 2, 3]


def test_restrict_refuses_customer_1_and_category_3_but_allows_customer_3(spark, t):
    orders = {"shop_orders": (t["shop_orders"], "customer_id")}
    c1 = spark.createDataFrame([(1,)], "customer_id bigint")
    c3 = spark.createDataFrame([(3,)], "customer_id bigint")
    assert maintenance.delete_restrict_blockers(c1, orders).count() == 1
    assert maintenance.delete_restrict_blockers(c3, orders).count() == 0
    k3 = spark.createDataFrame([(3,)], "category_id bigint")
    products = {"products": (t["products"], "category_id")}
    assert maintenance.delete_restrict_blockers(k3, products).count() == 1


def test_set_null_turns_children_into_roots(t):
    out = maintenance.delete_category_set_null(t["categories"], 1)
    got = as_dict(out, "name", "parent_id")
    assert got == {"Phones": None, "Cases": 2, "Home": None}


def test_hierarchy_finds_cycles_and_orphans(spark, t):
    extra = spark.createDataFrame(
        [(5, "X", 6, datetime(2024, 1, 1)), (6, "Y", 5, datetime(2024, 1, 1)),
         (7, "Z", 99, datetime(2024, 1, 1))], TABLES["categories"])
    cats = t["categories"].unionByName(extra)
    issues = as_dict(quality.hierarchy_violations(cats), "category_id", "issue")
    assert issues == {7: "dangling", 5: "unreachable", 6: "unreachable"}
    paths = [r["path"] for r in reports.category_tree(cats).collect()]
    assert paths == ["Home", "Tech", "Tech > Phones", "Tech > Phones > Cases"]


def test_review_summary_rounds_half_away(spark):
    reviews = spark.createDataFrame(
        [(1, 1, 1, 1, None, datetime(2024, 1, 1)), (2, 1, 2, 2, None, datetime(2024, 1, 1)),
         (3, 1, 3, 2, None, datetime(2024, 1, 1)), (4, 1, 4, 2, None, datetime(2024, 1, 1)),
         (5, 1, 5, 2, None, datetime(2024, 1, 1)), (6, 1, 6, 2, None, datetime(2024, 1, 1)),
         (7, 1, 7, 2, None, datetime(2024, 1, 1)), (8, 1, 8, 2, None, datetime(2024, 1, 1))],
        TABLES["reviews"])
    row = reports.review_summary(reviews).first()
    # 15 / 8 = 1.875 rounds half away from zero to 1.88
    assert (row["reviews"], row["avg_rating"]) == (8, Decimal("1.88"))


def test_apply_defaults_fills_only_omitted_columns(spark, t):
    batch = t["products"].drop("stock", "created_at").withColumn("active", F.lit(None).cast("boolean"))
    out = maintenance.apply_defaults(batch, "products", "2025-01-01 00:00:00").collect()
    assert {r["stock"] for r in out} == {0}
    assert {r["active"] for r in out} == {None}
    assert {r["created_at"] for r in out} == {datetime(2025, 1, 1)}


def test_update_where_keeps_unmatched_rows(t):
    out = maintenance.update_where(t["products"], {"stock": 1, "active": False},
                                   F.col("category_id") == 3)
    got = {r["product_id"]: (r["stock"], r["active"]) for r in out.collect()}
    assert got == {1: (5, True), 2: (7, True), 3: (0, True), 4: (1, False)}


def test_strict_enum_cast_fails_on_bad_label(spark):
    from shopkeep.functions.enums import as_enum
    from shopkeep.schema import ORDER_STATUS
    ok = spark.createDataFrame([("paid",), (None,)], "s string")
    assert [r[0] for r in ok.select(as_enum(F.col("s"), ORDER_STATUS)).collect()] == ["paid", None]
    bad = spark.createDataFrame([("Paid",)], "s string")
    with pytest.raises(Exception):
        bad.select(as_enum(F.col("s"), ORDER_STATUS)).collect()


def test_deleting_an_order_detaches_its_stock_exits(spark, t):
    exit_row = spark.createDataFrame(
        [(31, 3, "out", 1, None, 4, datetime(2024, 3, 1), datetime(2024, 3, 1))], TABLES["stock_movements"])
    tables = dict(t, stock_movements=t["stock_movements"].unionByName(exit_row))
    keys = t["shop_orders"].where("order_id = 4").select("order_id")
    new, affected = maintenance.delete_orders_cascade(tables, keys)
    assert ("stock_movements", 31, "detached") in {tuple(r) for r in affected.collect()}
    moved = {r["movement_id"]: r["order_id"] for r in new["stock_movements"].collect()}
    assert moved[31] is None and len(moved) == 5


def test_purge_takes_rows_with_copies_and_sorts_no_table_to_match_them(t):
    """Copies count once; movements without an order stay, and whole tables are not sorted to find a few keys."""
    twice = {name: df.unionByName(df) for name, df in t.items()}
    new, affected = maintenance.delete_orders_cascade(twice, twice["shop_orders"].where("order_id = 4").select("order_id"))
    assert sorted(tuple(r)[:2] for r in affected.collect()) == [("order_lines", 4), ("order_lines", 5), ("shop_orders", 4)]
    assert sorted(r["line_id"] for r in new["order_lines"].collect()) == [1, 2, 3]
    assert sorted(r["movement_id"] for r in new["stock_movements"].collect()) == [11, 12, 13, 14]
    for df in (affected, *new.values()):
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_status_merge_is_idempotent(t):
    once = maintenance.current_order_status(t["shop_orders"], t["status_updates"])
    assert {r["order_id"]: r["status"] for r in once.collect()}[5] == "shipped"
    again = maintenance.current_order_status(once.drop("status_at"), t["status_updates"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_expiry_cancels_stale_pending_orders_and_audits_them(t):
    orders, audit = maintenance.expire_pending_orders(t["shop_orders"], "2024-05-01 00:00:00",
                                                      "2025-01-01 00:00:00")
    changed = {r["order_id"]: r["status"] for r in orders.where("changed").collect()}
    assert changed == {5: "cancelled"}
    assert [(r["order_id"], r["old_status"], r["new_status"]) for r in audit.collect()] == [
        (5, "pending", "cancelled")]


def test_deep_chain_is_walked_whole(spark):
    # a made-up chain of 150 categories, deeper than Spark's default recursion limit
    rows = [(1, "c1", None, datetime(2024, 1, 1))] + [
        (i, f"c{i}", i - 1, datetime(2024, 1, 1)) for i in range(2, 151)]
    cats = spark.createDataFrame(rows, TABLES["categories"])
    levels = {r["category_id"]: r["level"] for r in reports.category_tree(cats).collect()}
    assert len(levels) == 150 and levels[150] == 150


def test_merging_customers_again_changes_nothing(spark, data_root):
    names = ["customers", "shop_orders", "reviews"]
    tables = [load_distinct(spark, os.path.join(data_root, "sf0.001"), name) for name in names]
    once, _ = maintenance.merge_duplicate_customers(*tables)
    twice, summary = maintenance.merge_duplicate_customers(*(once[name] for name in names))
    assert once["customers"].count() < tables[0].count()
    assert summary.where("customer_id <> kept_id").isEmpty()
    for name in names:
        assert sorted(once[name].collect(), key=str) == sorted(twice[name].collect(), key=str)
