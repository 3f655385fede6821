"""A tiny shop whose report and upkeep results are worked out by hand.

All names, ids and amounts are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

from shopkeep.schema import TABLES

T0 = datetime(2024, 1, 1)


def d(x):
    return Decimal(x)


def ts(text):
    return datetime.fromisoformat(text)


def edge_tables(spark):
    rows = {
        "categories": [(1, "Tech", None, T0), (2, "Phones", 1, T0), (3, "Cases", 2, T0),
                       (4, "Home", None, T0)],
        "products": [(1, "SKU-00001", "A", 2, d("100.00"), d("40.00"), 5, True, T0),
                     (2, "SKU-00002", "B", 2, d("50.00"), d("20.00"), 7, True, T0),
                     (3, "SKU-00003", "C", 2, d("10.00"), d("4.00"), 0, True, T0),
                     (4, "SKU-00004", "D", 3, d("20.00"), d("8.00"), 9, False, T0)],
        "customers": [(1, "c1@example.com", "C1", "CO", T0), (2, "c2@example.com", "C2", "CO", T0),
                      (3, "c3@example.com", "C3", "CO", T0), (4, "c4@example.com", "C4", None, T0),
                      (5, "c5@example.com", "C5", None, T0), (6, "c6@example.com", "C6", "MX", T0)],
        "shop_orders": [(1, 1, "delivered", d("100.00"), ts("2024-01-10 00:00:00")),
                        (2, 2, "paid", d("50.00"), ts("2024-01-20 00:00:00")),
                        (3, 4, "cancelled", d("50.00"), ts("2024-02-05 00:00:00")),
                        (4, 5, "shipped", d("30.00"), ts("2024-03-01 00:00:00")),
                        (5, 6, "pending", d("0.00"), ts("2024-04-02 00:00:00"))],
        "order_lines": [(1, 1, 1, 1, d("100.00")), (2, 2, 2, 1, d("50.00")),
                        (3, 3, 2, 1, d("50.00")), (4, 4, 3, 2, d("10.00")),
                        (5, 4, 3, 1, d("10.00"))],
        "payments": [(1, 1, d("100.00"), "cash", "succeeded", ts("2024-01-10 01:00:00"))],
        "stock_movements": [
            (11, 1, "out", 3, None, None, ts("2024-05-01 00:00:00"), ts("2024-05-01 00:00:00")),
            (12, 1, "out", 4, None, None, ts("2024-05-02 00:00:00"), ts("2024-05-02 00:00:00")),
            (13, 1, "in", 10, "restock", None, ts("2024-05-03 00:00:00"), ts("2024-05-03 00:00:00")),
            (14, 1, "out", 6, None, None, ts("2024-05-04 00:00:00"), ts("2024-05-04 00:00:00"))],
        "reviews": [(1, 1, 1, 5, "fine", ts("2024-01-15 00:00:00"))],
        "status_updates": [
            (21, 5, "pending", ts("2024-04-02 00:00:00"), ts("2024-04-02 00:00:00")),
            (22, 5, "paid", ts("2024-04-03 00:00:00"), ts("2024-04-03 00:00:00")),
            (23, 5, "paid", ts("2024-04-04 00:00:00"), ts("2024-04-04 00:00:00")),
            (24, 5, "shipped", ts("2024-04-05 00:00:00"), ts("2024-04-05 00:00:00"))],
    }
    return {name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()}
