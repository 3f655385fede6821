"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<job>.sql`` file beside this module is a plain statement over views named after
the shop tables (``shop_orders``, ``order_lines``, ...).  The test suite runs them with
DuckDB over the same Parquet files and compares the results with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_queries() -> dict[str, str]:
    """Every reference statement, keyed by job name."""
    return {f[:-4]: reference_sql(f[:-4]) for f in sorted(os.listdir(_HERE))
            if f.endswith(".sql")}
