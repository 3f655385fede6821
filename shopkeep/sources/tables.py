"""Typed table scans and small inline sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.schema import TABLES, id_column


class SchemaMismatch(ValueError):
    """A landed file whose columns or types differ from the declared table."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is missing or mistyped."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one declared table, refusing files whose columns or types differ.

    Only the declared columns are selected, in declared order, so later projections
    prune the Parquet scan down to what each job uses.
    """
    declared = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keep one row per row id.

    Rows sharing the row id are exact copies, so one aggregate on the id keeps them
    once.  The aggregate removes copies map-side before the shuffle, so a row copied
    very many times costs one record per map task, not one hot reducer.
    """
    return df.dropDuplicates([key or df.columns[0]])


def load_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a declared table and keep one row per row id."""
    return distinct_rows(load_table(spark, data_dir, name), id_column(name))


def load_many(spark: SparkSession, data_dir: str, names, distinct: bool = True) -> dict:
    loader = load_distinct if distinct else load_table
    return {n: loader(spark, data_dir, n) for n in names}


def inline_rows(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A small literal table (a multi-row VALUES list)."""
    return spark.createDataFrame(rows, schema)


def series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """Inclusive integer series lo..hi, generated on the executors."""
    return spark.range(lo, hi + 1).select(F.col("id").alias(name))
