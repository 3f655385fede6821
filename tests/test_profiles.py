"""Sketch-based profiles stay within their error bound; previews return real rows."""

import os
from collections import Counter

from shopkeep import jobs


def test_approx_profile_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    exact = {(r["table"], r["column"]): r for r in jobs.profile_columns(spark, data_dir).collect()}
    approx = jobs.approx_profile_columns(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["table"], r["column"])]
        assert (r["rows"], r["nulls"]) == (e["rows"], e["nulls"])
        assert abs(r["approx_distinct"] - e["distinct"]) <= 0.05 * e["distinct"]
        if e["top_share"] is None:
            assert r["approx_top_share"] is None
        else:
            assert abs(r["approx_top_share"] - e["top_share"]) <= 0.05 * e["top_share"]


def test_preview_rows_are_rows_of_the_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    preview = [tuple(r) for r in jobs.preview_rows(spark, data_dir).collect()]
    table = Counter(tuple(r) for r in
                    spark.read.parquet(os.path.join(data_dir, "stock_movements.parquet")).collect())
    assert len(preview) == jobs.PREVIEW_K
    for row, n in Counter(preview).items():
        assert table[row] >= n
