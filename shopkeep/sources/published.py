"""Sets of tables that replace each other as a whole.

A job writes all tables of a load into a folder of its own and publishes them last, by adding one
small file that says where each table is.  Readers look that file up first, so they see the tables of one load:
the old set until the new file is there, and the new set from then on.  A load that fails halfway is never
seen, and needs no clean-up before the next one.  Older loads stay where they are, for readers that still use them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopkeep.session import checkpoint_root

# Where published tables are kept; the shared checkpoint folder if unset.
PUBLISHED_DIR_CONF = "shopkeep.published.dir"
_SCHEMA = "number bigint, load string, tables map<string, string>"


def published_root(spark: SparkSession, label: str, source: str = "") -> str:
    """The folder that loads named ``label`` made from ``source`` are published in."""
    root = spark.conf.get(PUBLISHED_DIR_CONF, None) or f"{checkpoint_root(spark)}/published"
    return f"{root.rstrip('/')}/{label}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def new_load(root: str) -> str:
    """A folder for the tables of a new load, which nobody reads before they are published."""
    return f"{root}/loads/{uuid.uuid4().hex}"


def _newest(spark: SparkSession, root: str):
    try:
        found = spark.read.schema(_SCHEMA).parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return found.orderBy("number", "load", ascending=False).first()


def publish(spark: SparkSession, root: str, load: str, tables: dict[str, str]) -> None:
    """Make ``tables`` (name to path) the current set; all of them must be written."""
    newest = _newest(spark, root)
    row = [(newest["number"] + 1 if newest else 1, load, tables)]
    spark.createDataFrame(row, _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the tables of the current load are, by name; empty if nothing has been published."""
    newest = _newest(spark, root)
    return dict(newest["tables"]) if newest else {}


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the current load.  They stay those of one load, whatever is published meanwhile."""
    return {name: spark.read.parquet(path) for name, path in published_paths(spark, root).items()}
