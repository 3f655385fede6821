"""Reading the text tables, shipping model files and cutting lineage."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shopkeep.session import checkpoint_root

# Rows of a few numbers each that one task reads with ease.
ROWS_PER_TASK = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``, on any store that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where it outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_compactly(df: DataFrame) -> DataFrame:
    """:func:`written` for narrow rows, read again by no more tasks than their number calls for.

    Results that turn out small, such as links between documents, would otherwise drag as many tasks and shuffle
    files through all later steps as the large tables that they come from.
    """
    kept = written(df)
    return kept.coalesce(max(1, -(-kept.count() // ROWS_PER_TASK)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@lru_cache(maxsize=16)
def _shipped(application: str, path: str) -> str:
    with open(path, "rb") as file:
        name = f"{hashlib.sha256(file.read()).hexdigest()[:16]}-{os.path.basename(path)}"
    copy = os.path.join(tempfile.mkdtemp(prefix="shopkeep-file-"), name)
    shutil.copyfile(path, copy)
    SparkSession.getActiveSession().sparkContext.addFile(copy)
    return name


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small file of this machine to all executors; ``SparkFiles.get`` finds it by the name returned.

    The name holds a digest of the content, so that different files of one name don't clash.
    """
    return _shipped(spark.sparkContext.applicationId, path)
