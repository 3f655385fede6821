"""Run a job with Spark and its reference SQL with DuckDB, and compare the results."""

import datetime
import decimal
import math

import duckdb

from shopkeep.schema import LOAD_ORDER


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOAD_ORDER:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


def compare(spark_df, con, sql: str):
    """(spark columns, duck columns, spark rows, duck rows), rows sorted."""
    rel = con.sql(sql)
    return spark_df.columns, rel.columns, rows_of(spark_df.collect()), rows_of(rel.fetchall())
