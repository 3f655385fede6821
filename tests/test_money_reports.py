"""Reports on money and time, with results worked out by hand.  All rows are made up for the tests."""

from decimal import Decimal

from shopkeep.plans import reports


def test_payments_settle_what_an_order_owes(spark):
    orders = spark.createDataFrame(
        [(1, "paid"), (2, "paid"), (3, "cancelled"), (4, "cancelled"), (5, "pending"), (6, "delivered"), (7, "shipped")],
        "order_id long, status string").selectExpr("*", "cast(50 as decimal(10,2)) as total")
    payments = spark.createDataFrame(
        [(1, 50, "succeeded"), (2, 50, "failed"), (2, 20, "succeeded"), (3, 50, "refunded"), (4, 50, "succeeded"),
         (6, 50, "refunded"), (7, 50, "succeeded"), (7, 50, "succeeded")],
        "order_id long, amount long, status string").selectExpr("order_id", "cast(amount as decimal(10,2)) as amount", "status")
    got = {r.order_id: (r.outstanding, r.attempts, r.state) for r in reports.payment_reconciliation(orders, payments).collect()}
    assert got == {
        1: (Decimal(0), 1, "settled"), 2: (Decimal(30), 2, "underpaid"), 3: (Decimal(0), 1, "settled"), 4: (Decimal(-50), 1, "overpaid"),
        5: (Decimal(50), 0, "underpaid"), 6: (Decimal(50), 1, "underpaid"), 7: (Decimal(-50), 2, "overpaid")}


def test_products_bought_together_by_hand(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)], "order_id long, product_id long")
    got = [tuple(r) for r in reports.products_bought_together(lines).collect()]
    assert got == [(1, 2, 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]


def test_status_durations_by_hand(spark):
    orders = spark.createDataFrame([(i,) for i in range(1, 5)], "order_id long")
    hours = {1: 1, 2: 2, 3: 9}
    rows = [(10 * i, i, "pending", "2024-03-01 00:00:00") for i in (1, 2, 3, 4)]
    rows += [(10 * i + 1, i, "pending", "2024-03-01 00:30:00") for i in (1, 2)]
    rows += [(10 * i + 2, i, "paid", f"2024-03-01 0{h}:00:00") for i, h in hours.items()]
    updates = spark.createDataFrame(rows, "update_id long, order_id long, status string, at string").selectExpr(
        "update_id", "order_id", "status", "to_timestamp(at) as updated_at")
    got = {r.status: tuple(r)[2:] for r in reports.status_durations(orders, updates).collect()}
    assert got == {"pending": (4, 3, 4.0, 2.0, 9.0), "paid": (3, 0, None, None, None)}
