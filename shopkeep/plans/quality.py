"""Constraint and data-quality checks that return the violating rows.

The landed tables enforce none of the declared rules, so each rule becomes a job that
finds its violations.  A check reads each table once: every rule of a table is
evaluated as a column of an array of failed rule names, which is then exploded, so
adding rules does not add scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.functions import money
from shopkeep.operators.joins import broadcast_if_small
from shopkeep.plans.reports import reachable_categories
from shopkeep.schema import (CHECK_RULES, ENUM_COLUMNS, FOREIGN_KEYS, LOAD_ORDER, MAX_LENGTHS,
                             TABLES, UNIQUE_KEYS, Rule, id_column, not_null_columns)
from shopkeep.session import checkpoint_root


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _failed_names(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose test column is true."""
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in pairs]),
                    lambda x: x.isNotNull())


def _explode_failures(df: DataFrame, table: str, pairs, label: str) -> DataFrame:
    rid = id_column(table)
    cols = [F.lit(table).alias("table"), F.explode(_failed_names(pairs)).alias(label),
            F.col(rid).cast("bigint").alias("row_id")]
    return df.select(*cols)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, row_id) for every NULL in a NOT NULL column of a distinct row."""
    parts = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        pairs = [(c, F.col(c).isNull()) for c in not_null_columns(name)]
        parts.append(_explode_failures(tables[name], name, pairs, "column"))
    return _union(parts).select("table", "column", "row_id")


def rule_test(rule: Rule) -> Column:
    """True when the value breaks the rule; a NULL value passes."""
    c = F.col(rule.column)
    if rule.op == ">=":
        ok = c >= F.lit(rule.low)
    elif rule.op == ">":
        ok = c > F.lit(rule.low)
    elif rule.op == "between":
        ok = c.between(F.lit(rule.low), F.lit(rule.high))
    else:
        raise ValueError(rule.op)
    return F.coalesce(~ok, F.lit(False))


def predicate_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, row_id) for every distinct row breaking a declared CHECK rule."""
    parts = []
    for name in LOAD_ORDER:
        rules = [r for r in CHECK_RULES if r.table == name]
        if not rules or name not in tables:
            continue
        pairs = [(r.column, rule_test(r)) for r in rules]
        parts.append(_explode_failures(tables[name], name, pairs, "rule"))
    return _union(parts).select("table", "rule", "row_id")


def enum_test(column: str, labels: list[str]) -> Column:
    """True when a non-null value is not exactly one of the labels."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*labels)


def enum_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, row_id, value) for values outside their enum."""
    parts = []
    for name, column, labels in ENUM_COLUMNS:
        if name not in tables:
            continue
        df = tables[name]
        parts.append(df.where(enum_test(column, labels)).select(
            F.lit(name).alias("table"), F.lit(column).alias("column"),
            F.col(id_column(name)).cast("bigint").alias("row_id"),
            F.col(column).alias("value")))
    return _union(parts)


def length_test(column: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(column)) > F.lit(limit), F.lit(False))


def type_bound_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, row_id, length) for strings longer than their declared length."""
    parts = []
    for name, column, limit in MAX_LENGTHS:
        if name not in tables:
            continue
        parts.append(tables[name].where(length_test(column, limit)).select(
            F.lit(name).alias("table"), F.lit(column).alias("column"),
            F.col(id_column(name)).cast("bigint").alias("row_id"),
            F.char_length(column).cast("int").alias("length")))
    return _union(parts)


def unique_violations(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(table, key, value, rows) for unique-key values held by more than one stored row.

    Counts rows as stored, so exact copies of a row count as separate holders.
    """
    parts = []
    for name, cols in UNIQUE_KEYS:
        if name not in raw_tables:
            continue
        df = raw_tables[name]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts = (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1))
        parts.append(counts.select(
            F.lit(name).alias("table"), F.lit(",".join(cols)).alias("key"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("value"),
            F.col("rows").cast("bigint").alias("rows")))
    return _union(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, row_id, missing_id) over the eleven declared edges.

    One aggregate over the ids of all parents and all references to them finds the ids that are
    missing.  It counts equal references within each task first, and copies of rows do no harm.  The missing ids are few as a rule, so the
    child tables are only filtered by them, and only rows found that way are freed of copies.
    """
    edges = [fk for fk in FOREIGN_KEYS if fk.child in tables and fk.parent in tables]
    named = lambda fk, column, held: (F.lit(fk.parent).alias("parent"), F.col(column).cast("bigint").alias("ref"), F.lit(held).alias("held"))
    ids = _union([tables[fk.child].select(*named(fk, fk.column, False)) for fk in edges]
                 + [tables[fk.parent].select(*named(fk, id_column(fk.parent), True)) for fk in {fk.parent: fk for fk in edges}.values()])
    checkpoint_root(ids.sparkSession)  # every edge reads the missing ids
    missing = (ids.where("ref is not null").groupBy("parent", "ref").agg(F.max("held").alias("held"))
               .where("not held").drop("held").checkpoint(eager=True))
    parts = []
    for fk in edges:
        absent = broadcast_if_small(missing.where(F.col("parent") == fk.parent).select("ref"))
        child = tables[fk.child].select(F.col(id_column(fk.child)).cast("bigint").alias("row_id"), F.col(fk.column).cast("bigint").alias("ref"))
        parts.append(child.join(absent, "ref").dropDuplicates(["row_id"]).select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
            "row_id", F.col("ref").alias("missing_id")))
    return _union(parts)


def row_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows, distinct_rows): rows as stored and distinct row ids."""
    parts = []
    for name in LOAD_ORDER:
        if name not in raw_tables:
            continue
        rid = id_column(name)
        parts.append(raw_tables[name].agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(rid).alias("distinct_rows"))
            .select(F.lit(name).alias("table"), F.col("rows").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))
    return _union(parts)


def dangling_categories(categories: DataFrame) -> DataFrame:
    """Categories whose parent_id names no category."""
    ids = categories.select(F.col("category_id").alias("parent_id"))
    return (categories.where(F.col("parent_id").isNotNull())
            .join(ids, "parent_id", "left_anti")
            .select("category_id", F.lit("dangling").alias("issue")))


def hierarchy_violations(categories: DataFrame) -> DataFrame:
    """Categories with a missing parent ('dangling') or unreachable from any root."""
    dangling = dangling_categories(categories)
    reached = reachable_categories(categories).select("category_id")
    unreachable = (categories.select("category_id")
                   .join(reached, "category_id", "left_anti")
                   .join(dangling.select("category_id"), "category_id", "left_anti")
                   .select("category_id", F.lit("unreachable").alias("issue")))
    return dangling.unionByName(unreachable)


def cost_not_below_price(products: DataFrame) -> DataFrame:
    """Products whose cost is greater than or equal to their price (NULL passes)."""
    return products.where(F.col("cost") >= F.col("price")).select("product_id", "price", "cost")


def key_spread(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows, keys in use and largest group for products over categories and orders
    over customers."""
    parts = []
    for label, df, key in [("products_over_categories", products, "category_id"),
                           ("orders_over_customers", orders, "customer_id")]:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.sum("n").alias("rows"),
            F.count(F.col(key)).alias("keys_used"),
            F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias("largest_group"))
            .select(F.lit(label).alias("spread"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("keys_used").cast("bigint"),
                    F.col("largest_group").cast("bigint")))
    return _union(parts)


def order_line_sums(lines: DataFrame) -> DataFrame:
    """Sum of quantity × unit_price per order; NULL prices add nothing (0 if none priced)."""
    return lines.groupBy("order_id").agg(
        F.coalesce(F.sum(money.line_amount()), F.lit(0)).cast("decimal(18,2)").alias("line_sum"))


def order_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines whose stored total differs from the sum of their lines."""
    sums = order_line_sums(lines)
    return (orders.select("order_id", "total").join(sums, "order_id")
            .where(F.col("total") != F.col("line_sum"))
            .select("order_id", "total", "line_sum"))


def payment_status_violations(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Unsuccessful payments of orders that are paid, shipped or delivered."""
    settled = orders.where(F.col("status").isin("paid", "shipped", "delivered")).select(
        "order_id", F.col("status").alias("order_status"))
    bad = payments.where(F.coalesce(F.col("status") != F.lit("succeeded"), F.lit(True)))
    return bad.join(settled, "order_id").select(
        "payment_id", "order_id", "order_status", F.col("status").alias("payment_status"))


def purchase_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) pairs over orders of every status."""
    per_order = lines.select("order_id", "product_id").distinct()
    return (per_order.join(orders.select("order_id", "customer_id"), "order_id")
            .select("customer_id", "product_id").distinct())


def reviews_without_purchase(reviews: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reviews whose author never ordered the reviewed product."""
    pairs = purchase_pairs(orders, lines)
    return reviews.join(pairs, ["customer_id", "product_id"], "left_anti").select(
        "review_id", "customer_id", "product_id")


def exits_match_lines(movements: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: stock exits, order lines, and whether the two counts are equal.

    Both counts come from one union scanned once, each side tagged by its origin.
    """
    exits = movements.where(F.col("kind") == "out").select(F.lit(1).alias("is_exit"))
    tagged = exits.unionByName(lines.select(F.lit(0).alias("is_exit")))
    counts = tagged.agg(F.sum("is_exit").alias("exits"), F.count_if(F.col("is_exit") == 0).alias("lines"))
    return counts.select(
        F.coalesce(F.col("exits"), F.lit(0)).cast("bigint").alias("exits"),
        F.col("lines").cast("bigint").alias("lines"),
        (F.coalesce(F.col("exits"), F.lit(0)) == F.col("lines")).alias("matches"))


def negative_stock(reconciled: DataFrame) -> DataFrame:
    """Products whose reconciled stock is below zero."""
    return reconciled.where(F.col("stock") < 0).select("product_id", "stock")


def review_pair_repeats(reviews: DataFrame) -> DataFrame:
    """(product_id, customer_id) pairs held by more than one distinct review."""
    return (reviews.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


class IntegrityFailure(AssertionError):
    """Raised by :func:`assert_integrity` when any integrity test fails."""


def integrity_suite(tables: dict[str, DataFrame], raw_tables: dict[str, DataFrame]) -> DataFrame:
    """The ten loaded-data integrity tests: (test, violations, passed).

    Every test is reported, whatever the others find.
    """
    t = tables
    empty_tables = row_counts(raw_tables).where(F.col("rows") == 0).agg(
        F.count(F.lit(1)).alias("v"))
    hierarchy = dangling_categories(t["categories"]).agg(F.count(F.lit(1)).alias("v"))
    margin = cost_not_below_price(t["products"]).agg(F.count(F.lit(1)).alias("v"))
    spread = key_spread(t["products"], t["shop_orders"])
    prod = spread.where(F.col("spread") == "products_over_categories").agg(
        F.max(F.when((F.col("keys_used") > 5) & (F.col("largest_group") < F.col("rows")), 0)
              .otherwise(1)).alias("v"))
    orders_spread = spread.where(F.col("spread") == "orders_over_customers").agg(
        F.max(F.when(F.col("keys_used") > 100, 0).otherwise(1)).alias("v"))
    totals = order_total_mismatches(t["shop_orders"], t["order_lines"]).agg(
        F.count(F.lit(1)).alias("v"))
    payments = payment_status_violations(t["shop_orders"], t["payments"]).agg(
        F.count(F.lit(1)).alias("v"))
    review_unique = review_pair_repeats(t["reviews"]).agg(F.count(F.lit(1)).alias("v"))
    review_purchase = reviews_without_purchase(
        t["reviews"], t["shop_orders"], t["order_lines"]).agg(F.count(F.lit(1)).alias("v"))
    ledger = exits_match_lines(t["stock_movements"], t["order_lines"]).select(
        F.when(F.col("matches"), 0).otherwise(1).alias("v"))
    tests = [("row_counts", empty_tables), ("hierarchy", hierarchy), ("margin", margin),
             ("product_spread", prod), ("order_spread", orders_spread), ("totals", totals),
             ("payments", payments), ("review_unique", review_unique),
             ("review_purchase", review_purchase), ("ledger", ledger)]
    parts = [df.select(F.lit(name).alias("test"),
                       F.coalesce(F.col("v"), F.lit(1)).cast("bigint").alias("violations"))
             for name, df in tests]
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def assert_integrity(report: DataFrame) -> None:
    """Fail the run when any test of an integrity report failed."""
    failed = [r["test"] for r in report.where(~F.col("passed")).select("test").collect()]
    if failed:
        raise IntegrityFailure("integrity tests failed: " + ", ".join(sorted(failed)))


def _as_text(df: DataFrame, column: str) -> Column:
    return F.col(column).cast("string")


def _cells(df: DataFrame, table: str) -> DataFrame:
    """(table, column, value as text) for every cell, via one unpivot of the table."""
    cols = df.columns
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value")) for c in cols
    ])).alias("cell"))
    return stacked.select(F.lit(table).alias("table"), "cell.column", "cell.value")


def _column_list(raw_tables) -> DataFrame:
    spark = next(iter(raw_tables.values())).sparkSession
    rows = [(t, c, i, j) for i, t in enumerate(LOAD_ORDER) if t in raw_tables
            for j, c in enumerate(TABLES[t].fieldNames())]
    return spark.createDataFrame(rows, "table string, column string, t_pos int, c_pos int")


def profile_columns(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct non-null values and commonest-value share of every column.

    Over all rows as stored.  Cells are unpivoted once and counted per (column, value)
    with a partial aggregate, so a value held by most rows is pre-counted map-side.
    """
    cells = _union([_cells(df, t) for t, df in raw_tables.items()])
    per_value = cells.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("table", "column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top"))
    out = _column_list(raw_tables).join(stats, ["table", "column"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(
        "table", "column", rows.cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        (F.col("top") / rows).cast("double").alias("top_share"),
    ).orderBy("table", "column")


def approx_profile_columns(raw_tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Column profile with estimated distinct counts, as planner statistics give them.

    Rows and NULLs are exact.  Distinct counts come from mergeable HyperLogLog sketches
    (2^lg_k buckets, about 0.8% relative error at the default) built per column over
    the unpivoted cells; sketches merge map-side, so no value is shuffled for them.  The
    commonest-value share comes from per-value counts, combined map-side.
    """
    cells = _union([_cells(df, t) for t, df in raw_tables.items()])
    sketches = cells.groupBy("table", "column").agg(
        F.count("value").alias("nonnull"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)).alias("approx_distinct"))
    top = (cells.where(F.col("value").isNotNull())
           .groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("table", "column").agg(F.max("n").alias("top")))
    sizes = _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
                    for t, df in raw_tables.items()])
    out = (_column_list(raw_tables).join(sizes, "table", "left")
           .join(sketches, ["table", "column"], "left")
           .join(top, ["table", "column"], "left"))
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select(
        "table", "column", rows.cast("bigint").alias("rows"),
        (rows - F.coalesce(F.col("nonnull"), F.lit(0))).cast("bigint").alias("nulls"),
        F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double").alias("approx_distinct"),
        (F.col("top") / rows).cast("double").alias("approx_top_share"),
    ).orderBy("table", "column")
