"""Ingestion refuses mistyped files and accounts for every landed row."""

import os

import pytest
from pyspark.sql import functions as F

from shopkeep.plans.ingest import ingest
from shopkeep.sources import SchemaMismatch, load_table


def test_every_row_is_written_quarantined_or_repeated(spark, data_root, scratch):
    report = ingest(spark, os.path.join(data_root, "odd"), scratch)
    rows = report.collect()
    assert len(rows) == 9
    for r in rows:
        assert r["written"] + r["quarantined"] + r["repeated"] == r["rows_read"]
    assert sum(r["quarantined"] for r in rows) > 0
    bad = spark.read.parquet(os.path.join(scratch, "quarantine", "stock_movements"))
    assert bad.where(F.size("broken_rules") == 0).count() == 0


def test_mistyped_file_is_refused(spark, scratch):
    folder = os.path.join(scratch, "landed")
    # made-up table whose quantity column has the wrong type
    spark.createDataFrame([(1, 1, 1, "two", None)],
                          "line_id bigint, order_id bigint, product_id bigint, quantity string, "
                          "unit_price decimal(10,2)").write.parquet(os.path.join(folder, "order_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, folder, "order_lines")
