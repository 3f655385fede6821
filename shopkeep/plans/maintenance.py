"""Table upkeep: derived columns, ledgers, audit trails, deletes and defaults.

Each function is pure: it returns new DataFrames and never mutates its inputs.  Where a
database would abort a statement, these return the offending rows and leave the
decision (write or refuse) to the caller, see :mod:`shopkeep.jobs`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions import money
from shopkeep.operators.fold import guarded_fold
from shopkeep.operators.joins import broadcast_if_small
from shopkeep.operators.ordered import dense_ids, previous_value, running_total
from shopkeep.plans.reports import counted_movements
from shopkeep.schema import DEFAULTS, ORDER_STATUS, TABLES
from shopkeep.sources import distinct_rows


def _ts(value) -> F.Column:
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with total = Σ quantity × unit_price of its lines (0 without lines).

    Lines are reduced to one row per order before the join, which then needs no extra
    shuffle of the order side beyond its own key.
    """
    sums = lines.groupBy("order_id").agg(F.sum(money.line_amount()).alias("line_sum"))
    zero = F.lit(0).cast("decimal(18,2)")
    return orders.join(sums, "order_id", "left").select(
        "order_id", "customer_id", "status",
        F.coalesce(F.col("line_sum").cast("decimal(18,2)"), zero).alias("total"),
        "ordered_at")


def ledger_net(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Entries minus exits per product, over counted movements of existing products."""
    counted = counted_movements(movements).join(
        products.select("product_id"), "product_id", "left_semi")
    return counted.groupBy("product_id").agg(F.sum("delta").cast("bigint").alias("net"))


def reconcile_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Stock = ledger net, or the stored stock for products without movements.

    Negative results are kept and flagged; they are violations, never clamped.
    """
    net = ledger_net(products, movements)
    out = products.select("product_id", "stock").join(net, "product_id", "left")
    stock = F.coalesce(F.col("net"), F.col("stock").cast("bigint"))
    return out.select("product_id", stock.alias("stock"), "net",
                      (stock < 0).alias("negative"))


def reconciled_products(products: DataFrame, reconciled: DataFrame) -> DataFrame:
    """The products table with its stock replaced by the reconciled value."""
    return (products.drop("stock")
            .join(reconciled.select("product_id", F.col("stock").cast("int").alias("stock")),
                  "product_id", "left")
            .select(*TABLES["products"].fieldNames()))


def _batch_rows(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Counted movements of a batch: valid kind, quantity above 0, existing product."""
    known = products.select("product_id", F.col("stock").cast("bigint").alias("opening"))
    good = (counted_movements(movements).where(F.col("quantity") > 0)
            .join(known, "product_id"))
    return good.select("movement_id", "product_id", "delta", "opening")


def apply_movement_batch(products: DataFrame, movements: DataFrame,
                         sample: DataFrame | None = None) -> DataFrame:
    """All-or-nothing application of a movement batch to stored stock.

    Balances run in movement_id order from the stored stock.  One row per product with
    a counted movement: opening, closing, lowest balance, the movement after which the
    balance first fell below zero, and ``accepted`` (the same in every row: no product
    ever went below zero).  Running sums are chunked, so a product holding most of the
    batch is still summed in parallel.
    """
    rows = _batch_rows(products, movements)
    run = running_total(rows, "delta", ["product_id"], ["movement_id"], out="moved",
                        sample=sample)
    run = run.withColumn("balance", F.col("opening") + F.col("moved"))
    per = run.groupBy("product_id").agg(
        F.first("opening").alias("opening"),
        (F.first("opening") + F.sum("delta")).alias("closing"),
        F.min("balance").alias("lowest"),
        F.min(F.when(F.col("balance") < 0, F.col("movement_id"))).alias("first_overdraw_id"))
    per = per.select(
        "product_id", F.col("opening").cast("bigint"), F.col("closing").cast("bigint"),
        F.col("lowest").cast("bigint"), F.col("first_overdraw_id").cast("bigint"))
    return with_batch_verdict(per)


def with_batch_verdict(per_product: DataFrame) -> DataFrame:
    """Add ``accepted``: true in every row when no product ever went below zero.

    The verdict is one number (the count of overdrawn products) brought to the driver,
    like a scalar subquery, and attached as a literal.
    """
    overdraws = per_product.where(F.col("first_overdraw_id").isNotNull()).limit(1).count()
    return per_product.withColumn("accepted", F.lit(overdraws == 0))


def apply_movements_each(products: DataFrame, movements: DataFrame,
                         sample: DataFrame | None = None) -> DataFrame:
    """Apply every movement on its own, in movement_id order per product.

    An invalid movement (kind, quantity, missing product) or an exit that would take the
    balance below zero is rejected and changes nothing; later movements see the balance
    that rejection left.  One row per movement: movement_id, product_id, accepted,
    balance after it (NULL for a missing product).  ``sample`` may give the undistilled ledger, to cut large ones evenly.
    """
    known = products.select("product_id", F.col("stock").cast("bigint").alias("opening"),
                            F.lit(True).alias("known"))
    rows = movements.select("movement_id", "product_id", "kind", "quantity").join(
        known, "product_id", "left")
    valid = F.col("kind").isin("in", "out") & (F.col("quantity") > 0) & F.col("known").isNotNull()
    delta = F.when(F.col("kind") == "in", F.col("quantity")).otherwise(-F.col("quantity"))
    prepared = rows.select(
        F.col("movement_id").alias("row_id"), F.col("product_id").alias("key"),
        F.coalesce(delta.cast("bigint"), F.lit(0).cast("bigint")).alias("delta"),
        F.col("opening"), F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(valid, F.lit(False)).alias("valid"))
    ids = None if sample is None else sample.select(F.col("movement_id").alias("row_id"))
    folded = guarded_fold(prepared, sample=ids)
    return folded.select(F.col("row_id").alias("movement_id"), F.col("key").alias("product_id"),
                         "accepted", "balance")


def final_balances(products: DataFrame, applied: DataFrame) -> DataFrame:
    """Products with stock set to the last balance of their accepted history."""
    last = applied.where(F.col("balance").isNotNull()).groupBy("product_id").agg(
        F.max_by("balance", "movement_id").alias("final"))
    return (products.join(last, "product_id", "left")
            .withColumn("stock", F.coalesce(F.col("final").cast("int"), F.col("stock")))
            .select(*TABLES["products"].fieldNames()))


def valid_status_updates(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Status writes with an exact order-status label, for orders that exist."""
    return (updates.where(F.col("status").isin(*ORDER_STATUS))
            .join(orders.select("order_id"), "order_id", "left_semi"))


def audit_from_updates(updates: DataFrame, orders: DataFrame,
                       sample: DataFrame | None = None) -> DataFrame:
    """One audit row per status change in the log of status writes.

    Per order, writes are taken in update_id order; the first is the opening status;
    a write repeating the current status is a no-op and yields nothing.
    """
    valid = valid_status_updates(updates, orders).select(
        "update_id", "order_id", "status", "recorded_at")
    with_prev = previous_value(valid, "status", ["order_id"], ["update_id"], out="old_status",
                               sample=sample)
    changes = with_prev.where(F.col("old_status").isNotNull()
                              & (F.col("old_status") != F.col("status")))
    return changes.select("update_id", "order_id", "old_status",
                          F.col("status").alias("new_status"),
                          F.col("recorded_at").alias("changed_at"))


def status_snapshot(updates: DataFrame, at) -> DataFrame:
    """Each order's status as of an instant: its largest update_id recorded before it."""
    return (updates.where(F.col("recorded_at") < _ts(at))
            .groupBy("order_id").agg(F.max_by("status", "update_id").alias("status")))


def audit_status_changes(old: DataFrame, new: DataFrame, changed_at) -> DataFrame:
    """Audit rows for orders whose status differs between two snapshots."""
    both = old.select("order_id", F.col("status").alias("old_status")).join(
        new.select("order_id", F.col("status").alias("new_status")), "order_id")
    return both.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "order_id", "old_status", "new_status", _ts(changed_at).alias("changed_at"))


def current_order_status(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders carrying their latest valid status by source write time.

    The latest write per order is an aggregate (max by updated_at, then update_id),
    so a late-landing write never overrides a later one and re-merging is a no-op.
    """
    valid = valid_status_updates(updates, orders)
    latest = valid.groupBy("order_id").agg(
        F.max_by(F.struct("status", "updated_at"),
                 F.struct("updated_at", "update_id")).alias("last"))
    out = orders.join(latest, "order_id", "left")
    return out.select(
        "order_id", "customer_id",
        F.coalesce(F.col("last.status"), F.col("status")).alias("status"),
        "total", "ordered_at", F.col("last.updated_at").alias("status_at"))


def expire_pending_orders(orders: DataFrame, cutoff, as_of) -> tuple[DataFrame, DataFrame]:
    """Cancel orders still pending before ``cutoff``; returns (orders, audit rows)."""
    hit = (F.col("status") == "pending") & (F.col("ordered_at") < _ts(cutoff))
    marked = orders.withColumn("changed", F.coalesce(hit, F.lit(False)))
    updated = update_where(marked, {"status": "cancelled"}, F.col("changed"))
    audit = updated.where("changed").select(
        "order_id", F.lit("pending").alias("old_status"),
        F.lit("cancelled").alias("new_status"), _ts(as_of).alias("changed_at"))
    return updated, audit


def update_where(df: DataFrame, values: dict, cond=None) -> DataFrame:
    """``UPDATE df SET col = value, ... [WHERE cond]`` as one projection.

    ``values`` maps column names to new values (columns or literals); rows where
    ``cond`` is not true keep their values.  Column types are kept.
    """
    cols = []
    for field in df.schema.fields:
        if field.name in values:
            new = values[field.name]
            new = new if isinstance(new, F.Column) else F.lit(new)
            hit = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
            cols.append(F.when(hit, new.cast(field.dataType)).otherwise(F.col(field.name))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def order_history(audit: DataFrame, order_id: int) -> DataFrame:
    """One order's status transitions, newest first."""
    return audit.where(F.col("order_id") == F.lit(order_id)).orderBy(F.desc("update_id"))


def apply_defaults(batch: DataFrame, table: str, as_of) -> DataFrame:
    """Fill the declared columns a batch omits with their defaults.

    Only omitted columns are filled: a column present in the batch keeps its values,
    explicit NULLs included.
    """
    declared = TABLES[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in declared.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        elif field.name in defaults:
            value = defaults[field.name]
            lit = _ts(as_of) if value == "now" else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def assign_ids(df: DataFrame, order_by: list, out: str = "new_id", start: int = 1,
               sample: DataFrame | None = None) -> DataFrame:
    """Dense surrogate ids start.. in a fixed order (no gaps, no repeats)."""
    return dense_ids(df, order_by, out=out, start=start, sample=sample)


def delete_orders_cascade(tables: dict[str, DataFrame], keys: DataFrame):
    """Delete orders ``keys`` (one column order_id) with their dependants.

    Lines, payments and status writes cascade; stock exits are detached (order_id set
    to NULL) and their stock is not given back.  Returns (new tables, affected rows).

    Rows are matched with ``keys`` first and freed of copies afterwards, so the affected rows come
    from a few matches, not from whole tables, and few keys meet the tables without sorting them.
    """
    k = broadcast_if_small(keys.select("order_id").distinct())
    new = dict(tables)
    affected = []
    for name, rid in [("shop_orders", "order_id"), ("order_lines", "line_id"),
                      ("payments", "payment_id"), ("status_updates", "update_id")]:
        df = tables[name]
        gone = df.join(k, "order_id", "left_semi").select(rid).distinct()
        affected.append(gone.select(F.lit(name).alias("table"), F.col(rid).alias("row_id"),
                                    F.lit("deleted").alias("action")))
        new[name] = distinct_rows(df.join(k, "order_id", "left_anti"), rid)
    moves = tables["stock_movements"]
    tied = moves.where(F.col("order_id").isNotNull())
    affected.append(tied.join(k, "order_id", "left_semi").select("movement_id").distinct().select(
        F.lit("stock_movements").alias("table"), F.col("movement_id").alias("row_id"),
        F.lit("detached").alias("action")))
    hit = k.select(F.col("order_id").alias("k_order"))
    left = tied.join(hit, tied["order_id"] == hit["k_order"], "left").withColumn(
        "order_id", F.when(F.col("k_order").isNull(), F.col("order_id"))).select(*moves.columns)
    # Movements without an order skip the join, where they would all meet in one task.
    new["stock_movements"] = distinct_rows(
        left.unionByName(moves.where(F.col("order_id").isNull())), "movement_id")
    out = affected[0]
    for part in affected[1:]:
        out = out.unionByName(part)
    return new, out.select("table", F.col("row_id").cast("bigint"), "action")


def delete_restrict_blockers(keys: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows that block deleting ``keys`` under RESTRICT foreign keys.

    ``keys`` has one column, the parent id; ``children`` maps a child table name to the
    child DataFrame and its referencing column.  One row per key and child table with at
    least one referencing row: key, child_table, blocking_rows.  Any row refuses the
    whole delete.
    """
    key = keys.columns[0]
    parts = []
    for name, (df, column) in children.items():
        refs = df.select(F.col(column).alias(key))
        blocking = refs.join(keys, key, "left_semi").groupBy(key).agg(
            F.count(F.lit(1)).cast("bigint").alias("blocking_rows"))
        parts.append(blocking.select(key, F.lit(name).alias("child_table"), "blocking_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delete_category_set_null(categories: DataFrame, category_id: int) -> DataFrame:
    """Remove one category; its children become roots (parent_id set to NULL)."""
    cid = F.lit(category_id).cast("bigint")
    kept = categories.where(F.col("category_id") != cid)
    return kept.withColumn(
        "parent_id", F.when(F.col("parent_id") == cid, F.lit(None).cast("bigint"))
        .otherwise(F.col("parent_id"))).select("category_id", "name", "parent_id", "created_at")


def soft_delete_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark products that appear on no order line inactive; nothing else changes."""
    sold = lines.select("product_id").distinct().withColumn("sold", F.lit(True))
    out = products.join(sold, "product_id", "left")
    return update_where(out, {"active": False}, F.col("sold").isNull()).select(
        *TABLES["products"].fieldNames())


def first_per_group(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Keep the first row of each group by ``order`` (SQL ``DISTINCT ON``).

    An aggregate (min by the order key) rather than a window: it combines map-side, so
    a group holding most rows never lands whole in one task.
    """
    cols = df.columns
    picked = df.groupBy(*group).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("__row"))
    return picked.select("__row.*")


def first_review_per_pair(reviews: DataFrame) -> DataFrame:
    """The earliest review of each (product, customer) pair, ties to the smaller id."""
    return first_per_group(reviews, ["product_id", "customer_id"], ["reviewed_at", "review_id"])


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge customers who registered more than once under one email.

    Emails are compared without case and outer spaces; a missing or blank one matches nobody.  The
    earliest registration is kept, ties to the smaller id.  Orders and reviews move to
    it, and each product and customer pair keeps its earliest review.  Returns (new tables, summary),
    where the summary counts, for each customer as registered, the orders and the
    reviews left.
    """
    email = F.lower(F.trim("email"))
    first = customers.where(email != "").groupBy(email.alias("key")).agg(
        F.min_by("customer_id", F.struct("registered_at", "customer_id")).alias("kept_id"), F.count(F.lit(1)).alias("accounts")
    ).where("accounts > 1").drop("accounts")
    merged = broadcast_if_small(
        customers.join(first, email == F.col("key")).where("customer_id <> kept_id").select("customer_id", "kept_id"))

    def moved(df: DataFrame) -> DataFrame:
        return df.join(merged, "customer_id", "left").withColumn("stored_id", F.col("customer_id")).withColumn(
            "customer_id", F.coalesce("kept_id", "customer_id")).select(*df.columns, "stored_id")

    moved_orders, left = moved(orders), first_review_per_pair(moved(reviews))
    new = {
        "customers": customers.join(merged, "customer_id", "left_anti").select(*customers.columns),
        "shop_orders": moved_orders.drop("stored_id"),
        "reviews": left.drop("stored_id"),
    }
    summary = customers.select("customer_id").join(merged, "customer_id", "left").withColumn("kept_id", F.coalesce("kept_id", "customer_id"))
    for name, df in (("orders", orders.select(F.col("customer_id").alias("stored_id"))), ("reviews", left)):
        counts = df.groupBy(F.col("stored_id").alias("customer_id")).agg(F.count(F.lit(1)).alias(name))
        summary = summary.join(counts, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return new, summary
