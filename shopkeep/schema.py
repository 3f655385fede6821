"""Declared shape of the shop tables: columns, types, keys, rules and defaults.

Everything here is plain data, so that loaders, checks and upkeep jobs share one
description of what the shop meant its tables to hold.  The landed files do not enforce
any of it; the checks in :mod:`shopkeep.plans.quality` report where they break it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared columns of the nine shop tables, in stored order.  The first column is the
# row id: rows sharing it are exact copies of each other.
TABLES: dict[str, T.StructType] = {
    "categories": _struct(("category_id", LONG), ("name", STR), ("parent_id", LONG),
                          ("created_at", TS)),
    "products": _struct(("product_id", LONG), ("sku", STR), ("name", STR),
                        ("category_id", LONG), ("price", MONEY), ("cost", MONEY),
                        ("stock", INT), ("active", BOOL), ("created_at", TS)),
    "customers": _struct(("customer_id", LONG), ("email", STR), ("name", STR),
                         ("country", STR), ("registered_at", TS)),
    "shop_orders": _struct(("order_id", LONG), ("customer_id", LONG), ("status", STR),
                           ("total", MONEY), ("ordered_at", TS)),
    "order_lines": _struct(("line_id", LONG), ("order_id", LONG), ("product_id", LONG),
                           ("quantity", INT), ("unit_price", MONEY)),
    "payments": _struct(("payment_id", LONG), ("order_id", LONG), ("amount", MONEY),
                        ("method", STR), ("status", STR), ("paid_at", TS)),
    "stock_movements": _struct(("movement_id", LONG), ("product_id", LONG), ("kind", STR),
                               ("quantity", INT), ("reason", STR), ("order_id", LONG),
                               ("moved_at", TS), ("recorded_at", TS)),
    "reviews": _struct(("review_id", LONG), ("product_id", LONG), ("customer_id", LONG),
                       ("rating", SHORT), ("comment", STR), ("reviewed_at", TS)),
    "status_updates": _struct(("update_id", LONG), ("order_id", LONG), ("status", STR),
                              ("updated_at", TS), ("recorded_at", TS)),
}

# Parents are listed before their children, the order in which full loads are written.
LOAD_ORDER = ["categories", "customers", "products", "shop_orders", "order_lines",
              "payments", "stock_movements", "reviews", "status_updates"]


def id_column(table: str) -> str:
    """The first (row id) column of a table."""
    return TABLES[table].fieldNames()[0]


# Enums, labels in declaration order (which is also their sort order).
ORDER_STATUS = ["pending", "paid", "shipped", "delivered", "cancelled"]
PAYMENT_STATUS = ["pending", "succeeded", "failed", "refunded"]
PAYMENT_METHOD = ["credit_card", "debit_card", "pse", "cash"]
MOVEMENT_KIND = ["in", "out"]

ENUM_COLUMNS: list[tuple[str, str, list[str]]] = [
    ("shop_orders", "status", ORDER_STATUS),
    ("status_updates", "status", ORDER_STATUS),
    ("payments", "status", PAYMENT_STATUS),
    ("payments", "method", PAYMENT_METHOD),
    ("stock_movements", "kind", MOVEMENT_KIND),
]

# Columns that may hold NULL; every other declared column is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "categories": {"parent_id"},
    "customers": {"country"},
    "stock_movements": {"reason", "order_id"},
    "reviews": {"comment"},
}


def not_null_columns(table: str) -> list[str]:
    allowed = NULLABLE.get(table, set())
    return [c for c in TABLES[table].fieldNames() if c not in allowed]


@dataclass(frozen=True)
class Rule:
    """A CHECK rule: ``op`` compares ``column`` with ``low`` (and ``high`` for between)."""
    table: str
    column: str
    op: str
    low: int
    high: int | None = None


# Declared CHECK rules.  A NULL value passes, as in SQL.
CHECK_RULES: list[Rule] = [
    Rule("products", "price", ">=", 0),
    Rule("products", "cost", ">=", 0),
    Rule("products", "stock", ">=", 0),
    Rule("shop_orders", "total", ">=", 0),
    Rule("order_lines", "quantity", ">", 0),
    Rule("order_lines", "unit_price", ">=", 0),
    Rule("payments", "amount", ">=", 0),
    Rule("stock_movements", "quantity", ">", 0),
    Rule("reviews", "rating", "between", 1, 5),
]

# Declared maximum string lengths, in Unicode code points.
MAX_LENGTHS: list[tuple[str, str, int]] = [
    ("categories", "name", 100),
    ("products", "sku", 50),
    ("products", "name", 200),
    ("customers", "email", 150),
    ("customers", "name", 150),
    ("customers", "country", 60),
    ("stock_movements", "reason", 200),
]

# Declared unique keys: every table's row id plus the natural keys.
UNIQUE_KEYS: list[tuple[str, list[str]]] = (
    [(t, [id_column(t)]) for t in LOAD_ORDER]
    + [("products", ["sku"]), ("customers", ["email"]),
       ("reviews", ["product_id", "customer_id"])]
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    on_delete: str  # "cascade", "restrict" or "set null"


# The eleven declared foreign keys and their delete actions.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("categories", "parent_id", "categories", "set null"),
    ForeignKey("products", "category_id", "categories", "restrict"),
    ForeignKey("shop_orders", "customer_id", "customers", "restrict"),
    ForeignKey("reviews", "customer_id", "customers", "cascade"),
    ForeignKey("order_lines", "product_id", "products", "restrict"),
    ForeignKey("stock_movements", "product_id", "products", "restrict"),
    ForeignKey("reviews", "product_id", "products", "cascade"),
    ForeignKey("order_lines", "order_id", "shop_orders", "cascade"),
    ForeignKey("payments", "order_id", "shop_orders", "cascade"),
    ForeignKey("stock_movements", "order_id", "shop_orders", "set null"),
    ForeignKey("status_updates", "order_id", "shop_orders", "cascade"),
]

# Declared column defaults, applied only to columns omitted from an insert.
# "now" stands for the job's as_of instant.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"created_at": "now"},
    "products": {"stock": 0, "active": True, "created_at": "now"},
    "customers": {"registered_at": "now"},
    "shop_orders": {"status": "pending", "total": 0, "ordered_at": "now"},
    "payments": {"status": "pending", "paid_at": "now"},
    "stock_movements": {"moved_at": "now"},
    "reviews": {"reviewed_at": "now"},
    "status_updates": {"updated_at": "now"},
}
