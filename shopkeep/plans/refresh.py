"""The nightly refresh: from landed extracts to consistent tables, reports and verdicts.

Clean tables come from the ingestion; rows that it quarantines play no further part.  Orders then get their
latest status and the total of their lines, and products the stock of the ledger.  All reports are
computed from the tables so refreshed, so they agree with them and with each other.  Everything is
published together at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans import maintenance, quality, reports
from shopkeep.plans.ingest import ingest
from shopkeep.schema import LOAD_ORDER
from shopkeep.sources.published import new_load, publish

# The column that is summed up for each table of the summary; None has no sum.
AMOUNTS = {
    "shop_orders": "total", "products": "stock", "audit_from_updates": None, "category_tree": None,
    "product_ranking": "revenue", "monthly_revenue": "revenue", "customers_above_country_avg": "spend",
    "integrity_suite": "violations",
}


def refreshed_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Orders with their latest status and recomputed total, and products with reconciled stock."""
    orders = maintenance.current_order_status(clean["shop_orders"], clean["status_updates"])
    stock = maintenance.reconcile_stock(clean["products"], clean["stock_movements"])
    return {"shop_orders": maintenance.recompute_order_totals(orders, clean["order_lines"]),
            "products": maintenance.reconciled_products(clean["products"], stock)}


def report_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The audit trail, the four reports and the integrity verdicts."""
    orders, lines, products = (tables[n] for n in ("shop_orders", "order_lines", "products"))
    return {
        "audit_from_updates": maintenance.audit_from_updates(tables["status_updates"], orders),
        "category_tree": reports.category_tree(tables["categories"]),
        "product_ranking": reports.product_ranking(products, tables["categories"], lines),
        "monthly_revenue": reports.monthly_revenue(orders, lines),
        "customers_above_country_avg": reports.customers_above_country_avg(tables["customers"], orders),
        "integrity_suite": quality.integrity_suite(tables, tables),
    }


def refresh(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Refresh all tables and reports from ``data_dir`` and publish them in ``root``.

    Returns the published table ``summary``: for each refreshed table and report its ``rows`` and ``amount``, the
    sum of its money, stock or violations.  A failing integrity test is reported and doesn't stop the refresh.
    A rerun on the same extracts publishes the same tables.
    """
    load = new_load(root)
    paths = {f"quarantine_{name}": f"{load}/quarantine/{name}" for name in LOAD_ORDER}

    def written(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{load}/{name}"
        df.write.mode("errorifexists").parquet(paths[name])
        return spark.read.parquet(paths[name])

    written("ingested", ingest(spark, data_dir, load))
    paths |= {name: f"{load}/clean/{name}" for name in LOAD_ORDER}
    tables = {name: spark.read.parquet(paths[name]) for name in LOAD_ORDER}
    made = {name: written(name, df) for name, df in refreshed_tables(tables).items()}
    made |= {name: written(name, df) for name, df in report_tables(tables | made).items()}
    summary = written("summary", _summary(made))
    publish(spark, root, load, paths)
    return summary


def _summary(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, column in AMOUNTS.items():
        total = F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None)
        parts.append(tables[name].agg(F.count(F.lit(1)).alias("rows"), total.cast("decimal(20,2)").alias("amount"))
                     .select(F.lit(name).alias("table"), "rows", "amount"))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary.coalesce(1)
