"""Runnable jobs: each reads the shop tables under a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  ``data_dir`` holds
one ``<table>.parquet`` per table.  Jobs that maintain tables write them to a fresh
folder under the session's checkpoint folder (``spark.checkpoint.dir``) and return the
rows read back from what they wrote, so the result never depends on a long lineage.
Parameters that a job fixes (a lookup key, a cut-off) are module constants below.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans import decisions, generate, ingest, layout, maintenance, quality, refresh, reports
from shopkeep.operators.sizing import share_if_large
from shopkeep.schema import LOAD_ORDER, TABLES
from shopkeep.session import apply_job_conf, new_work_dir
from shopkeep.sources import load_distinct, load_table
from shopkeep.sources.published import new_load, publish, published_root
from shopkeep.streaming import jobs as streams

LOOKUP_CUSTOMER_ID = 5
LOOKUP_PRODUCT_ID = 3
LOOKUP_CATEGORY_ID = 4
HISTORY_ORDER_ID = 1
# Tables looked up by two keys: the id of a row, the key that they are sorted by, and the other one.
TWO_KEYS = [("order_lines", "line_id", "product_id", "order_id"), ("shop_orders", "order_id", "status", "customer_id")]
TWO_KEY_LOOKUPS = {("order_lines", "order_id"): 2, ("order_lines", "product_id"): 55,
                   ("shop_orders", "customer_id"): 123, ("shop_orders", "status"): "cancelled"}
DELETE_CATEGORY_ID = 1
TOP_K = 10
PREVIEW_K = 20
SEED = 42
AS_OF = "2025-01-01 00:00:00"
SNAPSHOT_T1 = "2024-07-01 00:00:00"
SNAPSHOT_T2 = "2025-01-01 00:00:00"
EXPIRE_CUTOFF = "2024-07-01 00:00:00"
PURGE_BEFORE = "2023-07-01 00:00:00"
LEDGER_BEFORE = "2024-07-01 00:00:00"
BATCH_FROM = "2024-06-30 00:00:00"


def _t(spark, data_dir, *names):
    apply_job_conf(spark)
    return [load_distinct(spark, data_dir, n) for n in names]


def _all(spark, data_dir, distinct=True):
    apply_job_conf(spark)
    loader = load_distinct if distinct else load_table
    return {n: loader(spark, data_dir, n) for n in LOAD_ORDER}


def _all_shared(spark, data_dir):
    """Distinct tables for jobs that read each of them in several branches."""
    return {n: share_if_large(df) for n, df in _all(spark, data_dir).items()}


def _write_read(spark: SparkSession, df: DataFrame, label: str, name: str) -> DataFrame:
    path = os.path.join(new_work_dir(spark, label), name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reports

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of orders not cancelled, with running total and month-on-month change."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    return reports.monthly_revenue(orders, lines)


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of orders not cancelled with its running total."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    return reports.cumulative_revenue(orders, lines)


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products ranked by revenue inside their direct category (ties share a rank)."""
    lines, products, categories = _t(spark, data_dir, "order_lines", "products", "categories")
    return reports.product_ranking(products, categories, lines)


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and breadcrumb path of every category reachable from a root, ordered by path."""
    (categories,) = _t(spark, data_dir, "categories")
    return reports.category_tree(categories)


def customers_above_country_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total spend is strictly above their country's mean spend."""
    customers, orders = _t(spark, data_dir, "customers", "shop_orders")
    return reports.customers_above_country_avg(customers, orders)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units of each reachable category including all its descendants."""
    lines, products, categories = _t(spark, data_dir, "order_lines", "products", "categories")
    return reports.category_revenue_rollup(products, categories, lines)


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key for four measures (products, orders, lines, movements), largest first."""
    p, o, l, m = _t(spark, data_dir, "products", "shop_orders", "order_lines", "stock_movements")
    return reports.key_frequency(p, o, l, m)


def payment_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments counted by their order's status and their own status, in enum order."""
    orders, payments = _t(spark, data_dir, "shop_orders", "payments")
    return reports.payment_status_matrix(orders, payments)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct reviews and their mean rating to two places."""
    (reviews,) = _t(spark, data_dir, "reviews")
    return reports.review_summary(reviews)


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers with the most orders (ties to the smaller id)."""
    (orders,) = _t(spark, data_dir, "shop_orders")
    return reports.top_customers_by_orders(orders, TOP_K)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order owes against the money kept for it."""
    orders, payments = _t(spark, data_dir, "shop_orders", "payments")
    return reports.payment_reconciliation(orders, payments)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buying customers who ordered again, by country and registration month."""
    customers, orders = _t(spark, data_dir, "customers", "shop_orders")
    return reports.repeat_purchase_rate(customers, orders)


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, cost and margin of each product by month."""
    products, orders, lines = _t(spark, data_dir, "products", "shop_orders", "order_lines")
    return reports.gross_margin(products, orders, lines)


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per product and month over the month's mean stock, to spot slow movers."""
    tables = _t(spark, data_dir, "products", "shop_orders", "order_lines", "stock_movements")
    return reports.stock_turnover(*tables)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products ordered together, with how much more often than chance."""
    return reports.products_bought_together(*_t(spark, data_dir, "order_lines"))


def status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status, by month."""
    orders, updates = _t(spark, data_dir, "shop_orders", "status_updates")
    return reports.status_durations(orders, updates)


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores buying customers by how recently, how often and for how much they bought."""
    return decisions.score_customers(*_t(spark, data_dir, "customers", "shop_orders", "order_lines"))


def match_exits_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where stock left without a sale, or a sale without stock leaving, and what that cost."""
    return decisions.match_exits_to_sales(*_t(spark, data_dir, "order_lines", "shop_orders", "stock_movements", "products"))


def restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of each product over the next four weeks, and the units to reorder."""
    return decisions.restock_plan(*_t(spark, data_dir, "products", "order_lines", "shop_orders", "stock_movements"), as_of=AS_OF)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products closest to what each customer has bought."""
    customers, products = _t(spark, data_dir, "customers", "products")
    # Copies of orders and lines make no difference: only the distinct products of each order and customer count.
    orders, lines = (load_table(spark, data_dir, name) for name in ("shop_orders", "order_lines"))
    return decisions.recommend_products(customers, products, orders, lines, k=TOP_K)


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the line-level fact table (order, customer, product, category) and returns it."""
    l, o, c, p, k = _t(spark, data_dir, "order_lines", "shop_orders", "customers", "products",
                       "categories")
    facts = reports.order_line_facts(l, o, c, p, k)
    return _write_read(spark, facts, "order-line-facts", "order_line_facts")


def stock_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running stock balance of each product after every ledger movement."""
    (movements,) = _t(spark, data_dir, "stock_movements")
    return reports.stock_balance_history(movements, load_table(spark, data_dir, "stock_movements"))


# ---------------------------------------------------------------- lookups

def orders_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter first so the predicate reaches the scan, then drop copies."""
    apply_job_conf(spark)
    raw = load_table(spark, data_dir, "shop_orders")
    return reports.orders_of_customer(raw, LOOKUP_CUSTOMER_ID).dropDuplicates(["order_id"])


def lines_of_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct order lines of one product."""
    apply_job_conf(spark)
    raw = load_table(spark, data_dir, "order_lines")
    return reports.lines_of_product(raw, LOOKUP_PRODUCT_ID).dropDuplicates(["line_id"])


def products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products filed directly under one category."""
    apply_job_conf(spark)
    raw = load_table(spark, data_dir, "products")
    return reports.products_in_category(raw, LOOKUP_CATEGORY_ID)


# ---------------------------------------------------------------- checks

def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    return quality.order_total_mismatches(orders, lines)


def check_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsuccessful payments of paid, shipped or delivered orders."""
    orders, payments = _t(spark, data_dir, "shop_orders", "payments")
    return quality.payment_status_violations(orders, payments)


def check_reviews_have_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose author never ordered the reviewed product."""
    reviews, orders, lines = _t(spark, data_dir, "reviews", "shop_orders", "order_lines")
    return quality.reviews_without_purchase(reviews, orders, lines)


def check_exits_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stock exits against number of order lines."""
    movements, lines = _t(spark, data_dir, "stock_movements", "order_lines")
    return quality.exits_match_lines(movements, lines)


def check_negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose reconciled stock is below zero."""
    products, movements = _t(spark, data_dir, "products", "stock_movements")
    return quality.negative_stock(maintenance.reconcile_stock(products, movements))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in columns declared NOT NULL, one row per row and column."""
    return quality.not_null_violations(_all(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of declared unique keys held by more than one stored row."""
    return quality.unique_violations(_all(spark, data_dir, distinct=False))


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared CHECK rules on money, quantities, stock and ratings."""
    return quality.predicate_violations(_all(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, method and kind values outside their enums."""
    return quality.enum_violations(_all(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings longer than their declared length."""
    return quality.type_bound_violations(_all(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent, over the eleven declared edges."""
    return quality.foreign_key_violations(_all(spark, data_dir, distinct=False))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as stored and distinct rows of every table."""
    return quality.row_counts(_all(spark, data_dir, distinct=False))


def check_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with a missing parent or unreachable from a root (cycles included)."""
    (categories,) = _t(spark, data_dir, "categories")
    return quality.hierarchy_violations(categories)


def check_cost_below_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose cost is not below their price."""
    (products,) = _t(spark, data_dir, "products")
    return quality.cost_not_below_price(products)


def check_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How products spread over categories and orders over customers."""
    products, orders = _t(spark, data_dir, "products", "shop_orders")
    return quality.key_spread(products, orders)


def integrity_suite(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The ten integrity tests; with ``strict`` the run fails when any test fails."""
    report = quality.integrity_suite(_all_shared(spark, data_dir), _all(spark, data_dir, False))
    if strict:
        quality.assert_integrity(report)
    return report


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and commonest-value share of every column."""
    return quality.profile_columns(_all(spark, data_dir, distinct=False))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile with sketch-estimated distinct counts."""
    return quality.approx_profile_columns(_all(spark, data_dir, distinct=False))


# ---------------------------------------------------------------- upkeep

def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the orders table with totals recomputed from lines and returns it."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    fixed = maintenance.recompute_order_totals(orders, lines)
    return _write_read(spark, fixed, "recompute-order-totals", "shop_orders")


def reconcile_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products with reconciled stock and the negative ones as violations."""
    products, movements = _t(spark, data_dir, "products", "stock_movements")
    work = new_work_dir(spark, "reconcile-stock")
    result = maintenance.reconcile_stock(products, movements)
    result.write.mode("errorifexists").parquet(os.path.join(work, "reconciled"))
    result = spark.read.parquet(os.path.join(work, "reconciled"))
    maintenance.reconciled_products(products, result).write.mode("errorifexists").parquet(
        os.path.join(work, "products"))
    quality.negative_stock(result).write.mode("errorifexists").parquet(
        os.path.join(work, "violations"))
    return result


def apply_movement_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ledger as one batch; new stock is written only if it is accepted."""
    products, movements = _t(spark, data_dir, "products", "stock_movements")
    raw = load_table(spark, data_dir, "stock_movements")
    result = _write_read(spark, maintenance.apply_movement_batch(products, movements, raw),
                         "movement-batch", "batch")
    accepted = result.agg(F.coalesce(F.min(F.col("accepted").cast("int")), F.lit(1))).first()[0]
    if accepted == 1:
        closing = result.select("product_id", F.col("closing").cast("int").alias("new_stock"))
        updated = (products.join(closing, "product_id", "left")
                   .withColumn("stock", F.coalesce("new_stock", "stock"))
                   .select(*TABLES["products"].fieldNames()))
        updated.write.parquet(os.path.join(new_work_dir(spark, "products-after-batch"), "products"))
    return result


def apply_movements_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply movements one by one; writes final stock and the rejected movements."""
    products, movements = _t(spark, data_dir, "products", "stock_movements")
    work = new_work_dir(spark, "movements-each")
    applied = maintenance.apply_movements_each(products, movements, load_table(spark, data_dir, "stock_movements"))
    applied.write.mode("errorifexists").parquet(os.path.join(work, "applied"))
    applied = spark.read.parquet(os.path.join(work, "applied"))
    maintenance.final_balances(products, applied).write.mode("errorifexists").parquet(
        os.path.join(work, "products"))
    rejected = movements.join(applied.where(~F.col("accepted")).select("movement_id"),
                              "movement_id", "left_semi")
    rejected.write.mode("errorifexists").parquet(os.path.join(work, "rejected"))
    return applied


def audit_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of status changes from the log of status writes (no-op writes dropped)."""
    updates, orders = _t(spark, data_dir, "status_updates", "shop_orders")
    raw = load_table(spark, data_dir, "status_updates")
    return maintenance.audit_from_updates(updates, orders, raw)


def audit_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for orders whose status differs between two snapshots of the status log."""
    updates, orders = _t(spark, data_dir, "status_updates", "shop_orders")
    valid = maintenance.valid_status_updates(updates, orders)
    old = maintenance.status_snapshot(valid, SNAPSHOT_T1)
    new = maintenance.status_snapshot(valid, SNAPSHOT_T2)
    return maintenance.audit_status_changes(old, new, SNAPSHOT_T2)


def current_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes orders carrying their latest valid status by source write time."""
    orders, updates = _t(spark, data_dir, "shop_orders", "status_updates")
    merged = maintenance.current_order_status(orders, updates)
    return _write_read(spark, merged, "current-order-status", "shop_orders")


def expire_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel stale pending orders; writes the orders table and appends audit rows."""
    (orders,) = _t(spark, data_dir, "shop_orders")
    work = new_work_dir(spark, "expire-pending")
    updated, audit = maintenance.expire_pending_orders(orders, EXPIRE_CUTOFF, AS_OF)
    updated.write.mode("errorifexists").parquet(os.path.join(work, "shop_orders"))
    written = spark.read.parquet(os.path.join(work, "shop_orders"))
    audit.write.mode("append").parquet(os.path.join(work, "order_audit"))
    return written.select("order_id", "status", "changed")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status transitions of one order, newest first."""
    updates, orders = _t(spark, data_dir, "status_updates", "shop_orders")
    raw = load_table(spark, data_dir, "status_updates")
    audit = maintenance.audit_from_updates(updates, orders, raw)
    return maintenance.order_history(audit, HISTORY_ORDER_ID)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product batch without stock, active and created_at, filled with the declared defaults."""
    (products,) = _t(spark, data_dir, "products")
    batch = products.drop("stock", "active", "created_at")
    return maintenance.apply_defaults(batch, "products", AS_OF)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..n for distinct reviews by (reviewed_at, review_id)."""
    (reviews,) = _t(spark, data_dir, "reviews")
    ids = maintenance.assign_ids(reviews.select("review_id", "reviewed_at"),
                                 ["reviewed_at", "review_id"],
                                 sample=load_table(spark, data_dir, "reviews"))
    return ids.select("review_id", "new_id")


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge old cancelled orders; writes every affected table."""
    apply_job_conf(spark)
    names = ["shop_orders", "order_lines", "payments", "status_updates", "stock_movements"]
    tables = {name: load_table(spark, data_dir, name) for name in names}
    old = (F.col("status") == "cancelled") & (F.col("ordered_at") < F.to_timestamp(F.lit(PURGE_BEFORE)))
    # Written first: every table is matched with these keys, and their real size decides how.
    keys = _write_read(spark, tables["shop_orders"].where(old).select("order_id").distinct(), "delete-orders-keys", "keys")
    new, affected = maintenance.delete_orders_cascade(tables, keys)
    work = new_work_dir(spark, "delete-orders")
    affected.write.mode("errorifexists").parquet(os.path.join(work, "affected"))
    result = spark.read.parquet(os.path.join(work, "affected"))
    for name in names:
        new[name].write.mode("errorifexists").parquet(os.path.join(work, name))
    return result


def delete_restrict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse to purge inactive products still referenced; otherwise delete them."""
    products, lines, movements, reviews = _t(spark, data_dir, "products", "order_lines",
                                             "stock_movements", "reviews")
    keys = products.where(F.col("active") == F.lit(False)).select("product_id")
    blockers = maintenance.delete_restrict_blockers(
        keys, {"order_lines": (lines, "product_id"), "stock_movements": (movements, "product_id")})
    blockers = _write_read(spark, blockers, "delete-restrict", "blockers")
    if blockers.limit(1).count() == 0:
        work = new_work_dir(spark, "delete-products")
        products.join(keys, "product_id", "left_anti").write.parquet(os.path.join(work, "products"))
        reviews.join(keys, "product_id", "left_anti").write.parquet(os.path.join(work, "reviews"))
    return blockers


def delete_category_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories after deleting one; its children become roots."""
    (categories,) = _t(spark, data_dir, "categories")
    return maintenance.delete_category_set_null(categories, DELETE_CATEGORY_ID)


def soft_delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the never-sold ones marked inactive."""
    products, lines = _t(spark, data_dir, "products", "order_lines")
    return maintenance.soft_delete_products(products, lines)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges customers registered twice under one email; writes customers, orders and reviews."""
    new, summary = maintenance.merge_duplicate_customers(*_t(spark, data_dir, "customers", "shop_orders", "reviews"))
    work = new_work_dir(spark, "merge-customers")
    for name, df in (new | {"summary": summary}).items():
        df.write.mode("errorifexists").parquet(os.path.join(work, name))
    return spark.read.parquet(os.path.join(work, "summary"))


def first_review_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest review of each (product, customer) pair."""
    (reviews,) = _t(spark, data_dir, "reviews")
    return maintenance.first_review_per_pair(reviews)


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 35% sample of order lines, independent of partitioning."""
    (lines,) = _t(spark, data_dir, "order_lines")
    return generate.bernoulli_sample(lines, "line_id", 0.35, SEED)


# ---------------------------------------------------------------- derivation

def assign_random_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """A customer drawn uniformly per order over the existing customer ids."""
    orders, customers = _t(spark, data_dir, "shop_orders", "customers")
    drawn = generate.assign_random_parent(orders.select("order_id"), "order_id",
                                          customers, "customer_id", SEED, "customer")
    return drawn.select("order_id", "customer_id")


def derive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment per order with a positive recomputed total, status following the order."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    fixed = maintenance.recompute_order_totals(orders, lines)
    return generate.derive_payments(fixed, SEED)


def derive_stock_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stock exit per line of an existing order, at the order's time."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    return generate.derive_stock_exits(orders, lines)


def derive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews from a 35% sample of lines, one per (product, customer) pair."""
    orders, lines = _t(spark, data_dir, "shop_orders", "order_lines")
    return generate.derive_reviews(orders, lines, SEED)


def gen_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three generated stock entries per product."""
    (products,) = _t(spark, data_dir, "products")
    return generate.gen_restocks(products, SEED, AS_OF)


def gen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to five generated lines per order at the product's price."""
    orders, products = _t(spark, data_dir, "shop_orders", "products")
    return generate.gen_order_lines(orders, products, SEED)


def gen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many orders as the landed table holds, for its customers."""
    orders, customers = _t(spark, data_dir, "shop_orders", "customers")
    return generate.gen_orders(spark, orders.count(), customers, SEED, AS_OF)


def gen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many products as the landed table holds, over the seed categories."""
    (products,) = _t(spark, data_dir, "products")
    categories = generate.gen_categories(spark, AS_OF)
    return generate.gen_products(spark, products.count(), categories, SEED, AS_OF)


def seed_shop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a shop as large as the landed one and publish all its tables in place of the last ones."""
    apply_job_conf(spark)
    counts = {n: load_distinct(spark, data_dir, n).count()
              for n in ["customers", "products", "shop_orders"]}
    root = published_root(spark, "generated", data_dir)
    load = new_load(root)
    build_shop(spark, counts["customers"], counts["products"], counts["shop_orders"],
               SEED, AS_OF, out_root=load)
    publish(spark, root, load, {n: os.path.join(load, n) for n in LOAD_ORDER})
    parts = [spark.read.parquet(os.path.join(load, n)).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table"), "rows") for n in LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_shop(spark: SparkSession, customers: int, products: int, orders: int,
               seed: int = SEED, as_of: str = AS_OF,
               out_root: str | None = None) -> dict[str, DataFrame]:
    """All generated tables, parents first; totals are recomputed before payments.

    With ``out_root`` every table replaces ``out_root/<table>`` as soon as it is made,
    and children are generated from the written parents, so no step re-runs the plans
    of the steps before it.
    """
    def keep(name, df):
        if out_root is None:
            return df
        path = os.path.join(out_root, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    cats = keep("categories", generate.gen_categories(spark, as_of))
    custs = keep("customers", generate.gen_customers(spark, customers, seed, as_of))
    prods = keep("products", generate.gen_products(spark, products, cats, seed, as_of))
    draft = keep("draft_orders", generate.gen_orders(spark, orders, custs, seed, as_of))
    lines = keep("order_lines", generate.gen_order_lines(draft, prods, seed))
    ords = keep("shop_orders", generate.recompute_totals(draft, lines))
    pays = keep("payments", generate.derive_payments(ords, seed))
    exits = generate.derive_stock_exits(ords, lines)
    restocks = generate.gen_restocks(prods, seed, as_of)
    moves = keep("stock_movements",
                 exits.unionByName(restocks).withColumn("recorded_at", F.col("moved_at")))
    revs = keep("reviews", generate.derive_reviews(ords, lines, seed))
    log = keep("status_updates", generate.gen_status_log(ords))
    return {"categories": cats, "customers": custs, "products": prods, "shop_orders": ords,
            "order_lines": lines, "payments": pays, "stock_movements": moves,
            "reviews": revs, "status_updates": log}


# ---------------------------------------------------------------- layout

def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes order lines clustered by product and returns the rows read back."""
    apply_job_conf(spark)
    lines = load_table(spark, data_dir, "order_lines")
    path = os.path.join(new_work_dir(spark, "cluster-lines"), "order_lines")
    layout.cluster_by_key(lines, "product_id", path, row_id="line_id")
    return spark.read.parquet(path)


def partition_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes orders partitioned by status and returns the rows read back."""
    apply_job_conf(spark)
    orders = load_table(spark, data_dir, "shop_orders")
    path = os.path.join(new_work_dir(spark, "partition-orders"), "shop_orders")
    layout.partition_by_value(orders, "status", path)
    return layout.read_partitioned(spark, path, TABLES["shop_orders"].fieldNames())


def lookup_by_either_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes lines and orders ready for lookups by two keys each, and looks up rows by all four."""
    apply_job_conf(spark)
    work = new_work_dir(spark, "lookups")
    found = []
    for table, row_id, sorted_by, filtered_by in TWO_KEYS:
        path = os.path.join(work, table)
        layout.index_by_two_keys(load_table(spark, data_dir, table), sorted_by, filtered_by, path, row_id)
        for column in (filtered_by, sorted_by):
            rows = spark.read.parquet(path).where(F.col(column) == F.lit(TWO_KEY_LOOKUPS[table, column]))
            rows = rows.dropDuplicates([row_id])
            matches = os.path.join(work, f"{table}_by_{column}")
            rows.write.mode("errorifexists").parquet(matches)
            found.append(spark.read.parquet(matches).select(
                F.lit(table).alias("table"), F.lit(column).alias("column"), F.col(row_id).alias("row_id")))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def append_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger up to a date, then append a later, overlapping batch twice."""
    (moves,) = _t(spark, data_dir, "stock_movements")
    path = os.path.join(new_work_dir(spark, "ledger"), "stock_movements")
    ledger = moves.where(F.col("recorded_at") < F.to_timestamp(F.lit(LEDGER_BEFORE)))
    ledger.write.mode("errorifexists").parquet(path)
    batch = moves.where(F.col("recorded_at") >= F.to_timestamp(F.lit(BATCH_FROM)))
    layout.append_new_rows(spark, batch, path, "movement_id")
    layout.append_new_rows(spark, batch, path, "movement_id")
    return spark.read.parquet(path).select(*TABLES["stock_movements"].fieldNames())


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any k rows of the stock ledger."""
    apply_job_conf(spark)
    return layout.preview_rows(load_table(spark, data_dir, "stock_movements"), PREVIEW_K)


def ingest_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the landed tables and publishes clean and quarantined rows; returns the counts."""
    apply_job_conf(spark)
    return ingest.ingest_and_publish(spark, data_dir, published_root(spark, "ingested", data_dir))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes clean, consistent tables with the reports and verdicts computed from them."""
    apply_job_conf(spark)
    return refresh.refresh(spark, data_dir, published_root(spark, "refreshed", data_dir))


# ---------------------------------------------------------------- streams

def _stream_job(spark, data_dir, label):
    apply_job_conf(spark)
    return new_work_dir(spark, label)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger into live net stock per product."""
    out = _stream_job(spark, data_dir, "stream-stock-levels")
    source = os.path.join(data_dir, "stock_movements.parquet")
    return streams.stream_stock_levels(spark, source, out)


def stream_guarded_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the ledger into balances that reject overdrawing exits."""
    out = _stream_job(spark, data_dir, "stream-guarded-stock")
    (products,) = _t(spark, data_dir, "products")
    return streams.stream_guarded_stock(
        spark, os.path.join(data_dir, "stock_movements.parquet"), products, out)


def stream_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams status writes into appended audit rows."""
    out = _stream_job(spark, data_dir, "stream-status-audit")
    (orders,) = _t(spark, data_dir, "shop_orders")
    return streams.stream_status_audit(
        spark, os.path.join(data_dir, "status_updates.parquet"), orders, out)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams order lines into live order totals."""
    out = _stream_job(spark, data_dir, "stream-order-totals")
    (orders,) = _t(spark, data_dir, "shop_orders")
    return streams.stream_order_totals(
        spark, os.path.join(data_dir, "order_lines.parquet"), orders, out)


def stream_landed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams landed movements into a clean ledger, quarantining invalid rows."""
    out = _stream_job(spark, data_dir, "stream-landed-movements")
    return streams.stream_landed_movements(
        spark, os.path.join(data_dir, "stock_movements.parquet"), out)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams orders, lines and status writes into the sales of each day."""
    out = _stream_job(spark, data_dir, "stream-daily-sales")
    names = ["shop_orders", "order_lines", "status_updates"]
    return streams.stream_daily_sales(spark, {n: os.path.join(data_dir, f"{n}.parquet") for n in names}, out)
