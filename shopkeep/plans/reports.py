"""Shop reports: category tree, product ranking, revenue series, customer spend.

Every report takes DataFrames that already hold one row per row id (see
:func:`shopkeep.sources.load_distinct`) and returns a DataFrame; nothing is collected.
Fact tables are aggregated to the grain of the smaller side *before* they are joined,
because Catalyst does not push an aggregate below a join by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.functions import money
from shopkeep.functions.enums import enum_sort_keys
from shopkeep.operators.joins import broadcast_if_small
from shopkeep.operators.ordered import rank_desc, running_total
from shopkeep.schema import ORDER_STATUS, PAYMENT_STATUS
from shopkeep.session import checkpoint_root

SUM = money.SUM_TYPE

# Recursive walk from the roots.  Each step joins the children of the nodes reached so
# far; a node in a cycle or below a missing parent is never reached, so the walk ends.
_TREE_SQL = """
WITH RECURSIVE tree (category_id, name, parent_id, level, path, ancestors) AS (
  SELECT category_id, name, parent_id, 1, name, array(category_id)
  FROM {categories} WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, c.name, c.parent_id, t.level + 1,
         t.path || ' > ' || c.name, concat(t.ancestors, array(c.category_id))
  FROM {categories} c JOIN tree t ON c.parent_id = t.category_id
)
SELECT category_id, name, parent_id, CAST(level AS INT) AS level, path, ancestors FROM tree
"""


def reachable_categories(categories: DataFrame) -> DataFrame:
    """Every category reachable from a root, with level, breadcrumb path and ancestors.

    ``ancestors`` lists the ids from the root down to the category itself.  The walk
    runs one join per tree level; its result is checkpointed so that callers reading it
    several times do not repeat the walk.
    """
    spark = categories.sparkSession
    cats = categories.select("category_id", "name", "parent_id")
    checkpoint_root(spark)
    return spark.sql(_TREE_SQL, categories=cats).checkpoint(eager=True)


def category_tree(categories: DataFrame) -> DataFrame:
    """Depth and breadcrumb (``Root > Child > …``) of each reachable category, by path."""
    tree = reachable_categories(categories)
    return tree.select("category_id", "name", "parent_id", "level", "path").orderBy("path")


def _product_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue per product, aggregated map-side before any join."""
    return lines.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(money.line_amount()).alias("revenue"))


def product_ranking(products: DataFrame, categories: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank sold products by revenue inside their direct category (1, 1, 3 on ties).

    Every line counts, whatever its order's status; unsold products are absent.
    """
    sales = _product_sales(lines)
    cats = broadcast_if_small(categories.select(
        "category_id", F.col("name").alias("category")))
    joined = (sales.join(products.select("product_id", F.col("name").alias("product"),
                                         "category_id"), "product_id")
              .join(cats, "category_id"))
    ranked = rank_desc(joined, ["category_id"], "revenue", out="rank")
    return ranked.select(
        "category_id", "category", "product_id", "product",
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast(SUM).alias("revenue"), "rank")


def _monthly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per UTC calendar month of orders not exactly 'cancelled'."""
    per_order = lines.groupBy("order_id").agg(
        F.sum(money.line_amount()).alias("amount"))
    kept = orders.where(F.col("status") != F.lit("cancelled")).select(
        "order_id", F.trunc(F.to_date(F.col("ordered_at")), "month").alias("month"))
    return (per_order.join(kept, "order_id")
            .groupBy("month").agg(F.sum("amount").cast(SUM).alias("revenue")))


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly revenue, running total and change against the previous month present.

    The windows run over the monthly aggregate (one row per month), not over orders.
    """
    months = _monthly(orders, lines)
    w = Window.orderBy("month")
    cumulative = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.lag("revenue").over(w)
    return months.select(
        "month", "revenue", cumulative.cast(SUM).alias("cumulative"),
        money.change_pct(F.col("revenue"), previous).alias("change_pct")).orderBy("month")


def cumulative_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly revenue and its running total (monthly revenue without the change)."""
    months = _monthly(orders, lines)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("month", "revenue",
                         F.sum("revenue").over(w).cast(SUM).alias("cumulative")).orderBy("month")


def customers_above_country_avg(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose total spend is strictly above their country's mean spend.

    Spend sums the stored totals of all the customer's orders.  Countries compare
    exactly; NULL is a country of its own.  The strict test uses the exact mean
    (spend × n > country sum); the reported mean is rounded half away from zero.
    Country means come from an aggregate joined back, not a window, so a country
    holding most customers is not gathered into one task.
    """
    spend = orders.groupBy("customer_id").agg(F.sum("total").cast(SUM).alias("spend"))
    people = spend.join(customers.select("customer_id", "name", "country"), "customer_id")
    groups = people.groupBy("country").agg(
        F.sum("spend").alias("group_sum"), F.count(F.lit(1)).alias("group_n"))
    groups = groups.select(F.col("country").alias("g_country"), "group_sum", "group_n")
    joined = people.join(groups, people["country"].eqNullSafe(groups["g_country"]))
    above = joined.where(F.col("spend") * F.col("group_n") > F.col("group_sum"))
    return above.select(
        "customer_id", "name", "country", "spend",
        money.mean_2dp(money.cents(F.col("group_sum")), F.col("group_n")).alias("country_avg"))


def category_revenue_rollup(products: DataFrame, categories: DataFrame,
                            lines: DataFrame) -> DataFrame:
    """Revenue and units of every reachable category including all its descendants.

    Lines are reduced to one row per category first; only then are the sums spread to
    ancestors through the small (category, ancestor) table.
    """
    tree = reachable_categories(categories)
    sales = _product_sales(lines)
    per_cat = (sales.join(products.select("product_id", "category_id"), "product_id")
               .groupBy("category_id").agg(
                   F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    pairs = broadcast_if_small(tree.select(
        F.col("category_id").alias("member"),
        F.explode("ancestors").alias("ancestor")))
    rolled = (per_cat.join(pairs, per_cat["category_id"] == pairs["member"])
              .groupBy("ancestor").agg(F.sum("revenue").alias("total_revenue"),
                                       F.sum("units").alias("units")))
    zero = F.lit(0).cast(SUM)
    out = (tree.select("category_id", "path", "level")
           .join(per_cat.select("category_id", F.col("revenue").alias("own")), "category_id", "left")
           .join(rolled.withColumnRenamed("ancestor", "category_id"), "category_id", "left"))
    return out.select(
        "category_id", "path", "level",
        F.coalesce(F.col("own").cast(SUM), zero).alias("own_revenue"),
        F.coalesce(F.col("total_revenue").cast(SUM), zero).alias("total_revenue"),
        F.coalesce(F.col("units").cast("bigint"), F.lit(0).cast("bigint")).alias("units"))


def key_frequency(products: DataFrame, orders: DataFrame, lines: DataFrame,
                  movements: DataFrame, k: int | None = None) -> DataFrame:
    """Rows per key, largest first: products per category, orders per customer,
    lines per product and movements per kind.  ``k`` keeps the top k of each measure."""
    specs = [("products_per_category", products, "category_id"),
             ("orders_per_customer", orders, "customer_id"),
             ("lines_per_product", lines, "product_id"),
             ("movements_per_kind", movements, "kind")]
    parts = []
    for measure, df, key in specs:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        part = counted.select(F.lit(measure).alias("measure"),
                              F.col(key).cast("string").alias("key"), "rows")
        if k is not None:
            part = part.orderBy(F.desc("rows"), F.asc_nulls_last("key")).limit(k)
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy(F.desc("rows"), "measure", F.asc_nulls_last("key"))


def payment_status_matrix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments counted by their order's status and their own, in enum order."""
    per = (payments.groupBy("order_id", F.col("status").alias("payment_status"))
           .agg(F.count(F.lit(1)).alias("n")))
    joined = per.join(orders.select("order_id", F.col("status").alias("order_status")), "order_id")
    counts = joined.groupBy("order_status", "payment_status").agg(
        F.sum("n").cast("bigint").alias("payments"))
    return counts.orderBy(*enum_sort_keys(F.col("order_status"), ORDER_STATUS),
                          *enum_sort_keys(F.col("payment_status"), PAYMENT_STATUS))


def review_summary(reviews: DataFrame) -> DataFrame:
    """Number of reviews and their mean rating, half away from zero to 2 places."""
    agg = reviews.agg(F.count(F.lit(1)).alias("reviews"),
                      F.sum(F.col("rating").cast("bigint")).alias("rating_sum"))
    return agg.select(
        F.col("reviews").cast("bigint").alias("reviews"),
        money.mean_2dp(F.col("rating_sum") * F.lit(100), F.col("reviews"),
                       "decimal(10,2)").alias("avg_rating"))


def top_customers_by_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customer ids with the most orders; ties go to the smaller id.

    Counting is a partial aggregate and the top k is a bounded take-ordered, so only
    k rows per task reach the final step.
    """
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.desc("orders"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("orders"), F.asc("customer_id"))
    return top.select("customer_id", F.col("orders").cast("bigint").alias("orders"),
                      F.row_number().over(w).cast("int").alias("rank"))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order owes against the money kept for it.

    A payment is one row whose status changes, so only those that stand at 'succeeded' are
    kept: a refunded one was given back, and pending or failed ones moved no money.  An order
    owes its stored total, and nothing once it is cancelled.  outstanding = owed − settled; state is
    'settled' when nothing is outstanding, 'underpaid' when money is missing and 'overpaid' when
    some must be given back.  Payments are reduced to one row per order before the join.
    """
    kept = F.when(F.col("status") == "succeeded", F.col("amount"))
    per_order = payments.groupBy("order_id").agg(
        F.sum(kept).alias("settled"), F.count(F.lit(1)).alias("attempts"))
    zero = F.lit(0).cast(SUM)
    out = orders.select("order_id", "status", "total").join(per_order, "order_id", "left")
    settled = F.coalesce(F.col("settled").cast(SUM), zero)
    owed = F.when(F.col("status") == "cancelled", zero).otherwise(F.col("total").cast(SUM))
    outstanding = (owed - settled).cast(SUM)
    return out.select(
        "order_id", "status", F.col("total").cast(SUM).alias("total"), settled.alias("settled"),
        outstanding.alias("outstanding"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.when(outstanding == 0, "settled").when(outstanding > 0, "underpaid")
        .otherwise("overpaid").alias("state"))


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of buying customers who ordered again, by country and registration month.

    Orders exactly 'cancelled' do not count.  buyers = customers of the group with at
    least one counted order; repeaters = those with two or more; rate = repeaters /
    buyers.  Countries compare exactly and NULL is a group of its own; cohort is the
    first day of the UTC month of registered_at.  Orders are counted per customer before
    the join, so a customer with very many orders is one row.
    """
    per_customer = (orders.where(F.col("status") != F.lit("cancelled"))
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    people = per_customer.join(
        customers.select("customer_id", "country",
                         F.trunc(F.to_date("registered_at"), "month").alias("cohort")),
        "customer_id")
    groups = people.groupBy("country", "cohort").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeaters"))
    return groups.select(
        "country", "cohort", F.col("buyers").cast("bigint"), F.col("repeaters").cast("bigint"),
        (F.col("repeaters") / F.col("buyers")).cast("double").alias("rate"))


def gross_margin(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin of each product by month of order.

    Revenue uses the price at sale, cost the product's stored cost.  Lines of cancelled or
    missing orders, of missing products, or without a price or cost are left out.
    """
    sold = orders.where("status <> 'cancelled'").select("order_id", F.trunc("ordered_at", "month").alias("month"))
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("cost")
    out = (
        lines.where("unit_price is not null").join(sold, "order_id")
        .join(broadcast_if_small(products.where("cost is not null").select("product_id", "cost")), "product_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum(money.line_amount()).cast(SUM).alias("revenue"),
             F.sum(cost).cast(SUM).alias("cost"))
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(SUM)))
    share = money.div_round_half_away(money.cents(F.col("margin")) * F.lit(10000), money.cents(F.col("revenue")))
    return out.withColumn("margin_pct", F.when(F.col("revenue") > 0, money.hundredths_to_decimal(share)))


def stock_turnover(products: DataFrame, orders: DataFrame, lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Units sold of each product and month, over the month's mean stock at the end of a day.

    Covers every product and every month with or between orders.  A movement changes the stock of its
    own and all later days of its month, so monthly sums give the mean without a row for
    each day.  A product that never moved keeps its stored stock.  Where the mean is not
    above 0 there is no turnover.
    """
    month = lambda moment: F.trunc(moment, "month").alias("month")
    days = lambda day: F.dayofmonth(F.last_day(day))
    period = orders.agg(F.trunc(F.min("ordered_at"), "month").alias("first"), F.trunc(F.max("ordered_at"), "month").alias("last"))
    grid = products.select("product_id", F.col("stock").cast("bigint").alias("stored")).crossJoin(F.broadcast(period)).select(
        "product_id", "stored", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"), F.lit(True).alias("wanted"))
    sold = lines.join(orders.where("status <> 'cancelled'").select("order_id", month("ordered_at")), "order_id").groupBy(
        "product_id", "month").agg(F.sum("quantity").alias("units"))
    left = days("moved_at") - F.dayofmonth("moved_at") + 1
    moved = counted_movements(movements).where("moved_at is not null").groupBy("product_id", month("moved_at")).agg(
        F.sum("delta").alias("net"), F.sum(F.col("delta") * left).alias("stock_days"))

    monthly = (
        grid.unionByName(sold, allowMissingColumns=True)
        .unionByName(moved.withColumn("moves", F.lit(True)), allowMissingColumns=True)
        .groupBy("product_id", "month")
        .agg(F.max("wanted").alias("wanted"), F.max("stored").alias("stored"), F.max("moves").alias("moves"),
             *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("units", "net", "stock_days"))))
    product = Window.partitionBy("product_id")
    opening = F.sum("net").over(product.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)) - F.col("net")
    mean = (opening * days("month") + F.col("stock_days")) / days("month")
    mean = F.when(F.max("moves").over(product), mean).otherwise(F.col("stored")).cast("double")
    return monthly.withColumn("avg_stock", mean).where("wanted").select(
        "product_id", "month", "units", "avg_stock", F.when(F.col("avg_stock") > 0, F.col("units") / F.col("avg_stock")).alias("turnover"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products held by the same orders, and how much more often than chance.

    An order counts once for a pair, however many lines it has.  lift = orders with both ×
    all orders / (orders with one × orders with the other).
    """
    held = lines.select("order_id", "product_id").distinct()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = held.agg(F.count_distinct("order_id").alias("all_orders"))
    other = held.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(other, "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    counted = (pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("with_a")), "product_a")
               .join(per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("with_b")), "product_b")
               .crossJoin(F.broadcast(all_orders)))  # one row
    number = lambda column: F.col(column).cast("double")  # products of counts may exceed an integer
    return counted.select(
        "product_a", "product_b", "orders", (F.col("orders") / F.col("with_a")).alias("a_to_b"),
        (F.col("orders") / F.col("with_b")).alias("b_to_a"),
        (number("orders") * number("all_orders") / (number("with_a") * number("with_b"))).alias("lift"))


def status_durations(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """How long orders stay in each status, by month in which the stay begins, in hours.

    Neighbouring writes of one status are one stay, which ends when the next begins.  Writes of
    unknown labels or for missing orders are ignored.  The median and the 90th percentile
    are durations that occurred.
    """
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "update_id")
    valid = updates.where(F.col("status").isin(*ORDER_STATUS)).join(orders.select("order_id"), "order_id", "left_semi")
    stays = (valid.withColumn("before", F.lag("status").over(in_order))
             .where("before is null or before <> status")
             .withColumn("until", F.lead("updated_at").over(in_order))
             .withColumn("micros", F.unix_micros("until") - F.unix_micros("updated_at")))
    hours = lambda micros: micros / F.lit(3.6e9)
    # Equal durations are counted first, and running totals of the counts find the percentiles, so that no task
    # holds all durations of a month.
    group = ["status", "month"]
    counts = stays.groupBy("status", F.trunc("updated_at", "month").alias("month"), "micros").agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy(*group).agg(
        F.sum("n").alias("stays"), F.coalesce(F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))), F.lit(0)).alias("ended"),
        F.sum(F.col("micros").cast("decimal(38,0)") * F.col("n")).alias("total"))
    upto = running_total(counts.where("micros is not null"), "n", group, ["micros"], out="upto")
    reached = lambda share: F.min(F.when(F.col("upto") >= F.ceil(F.col("ended") * F.lit(share).cast("decimal(3,2)")), F.col("micros")))
    middle = upto.join(sums.select(*group, "ended"), group).groupBy(*group).agg(reached("0.5").alias("median"), reached("0.9").alias("p90"))
    return sums.join(middle, group, "left").select(
        *group, "stays", "ended", hours(F.col("total").cast("double") / F.col("ended")).alias("mean_hours"),
        hours(F.col("median")).alias("median_hours"), hours(F.col("p90")).alias("p90_hours"))


def order_line_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame, categories: DataFrame) -> DataFrame:
    """One wide row per line with its order, customer, product and category.

    Lines without an order or product are dropped; a missing customer or category
    leaves NULLs.  Large joins shuffle on their keys; adaptive execution splits a hot
    product or customer partition.  Categories are broadcast after a size check.
    """
    cats = broadcast_if_small(categories.select("category_id", F.col("name").alias("category")))
    prods = products.select("product_id", F.col("name").alias("product"), "category_id")
    ords = orders.select("order_id", "ordered_at", "status", "customer_id")
    custs = customers.select("customer_id", "country")
    facts = (lines.join(ords, "order_id")
             .join(prods, "product_id")
             .join(custs, "customer_id", "left")
             .join(cats, "category_id", "left"))
    return facts.select(
        "line_id", "order_id", "ordered_at", "status", "customer_id", "country",
        "product_id", "product", "category_id", "category", "quantity", "unit_price",
        money.line_amount().cast(SUM).alias("revenue"))


def counted_movements(movements: DataFrame) -> DataFrame:
    """Movements of kind exactly 'in' or 'out', with a signed ``delta``."""
    return (movements.where(F.col("kind").isin("in", "out"))
            .withColumn("delta", F.when(F.col("kind") == "in", F.col("quantity"))
                        .otherwise(-F.col("quantity")).cast("bigint")))


def stock_balance_history(movements: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Running balance of each product after every movement, by (moved_at, movement_id).

    Starts from 0 and never rejects.  The running sum is chunked by time so a product
    holding much of the ledger is still summed in parallel; ``sample`` (for instance the
    raw ledger scan) supplies the chunk boundaries.
    """
    counted = counted_movements(movements).select("movement_id", "product_id", "moved_at", "delta")
    hist = running_total(counted, "delta", ["product_id"], ["moved_at", "movement_id"],
                         out="balance", sample=sample)
    return hist.select("movement_id", "product_id", "moved_at", "delta",
                       F.col("balance").cast("bigint").alias("balance"))


def orders_of_customer(orders: DataFrame, customer_id: int) -> DataFrame:
    """All orders of one customer (the filter reaches the Parquet scan)."""
    return orders.where(F.col("customer_id") == F.lit(customer_id))


def lines_of_product(lines: DataFrame, product_id: int) -> DataFrame:
    """All order lines of one product."""
    return lines.where(F.col("product_id") == F.lit(product_id))


def products_in_category(products: DataFrame, category_id: int) -> DataFrame:
    """Products filed directly under one category (descendants excluded)."""
    return products.where(F.col("category_id") == F.lit(category_id))
