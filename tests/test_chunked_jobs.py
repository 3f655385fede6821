"""Order-dependent jobs give the same results on the chunked (large-input) path."""

import os

import pytest

from shopkeep import jobs
from shopkeep.operators.sizing import CHUNK_MIN_BYTES_CONF
from shopkeep.plans.sql import reference_sql
from tests.sqlcompare import compare, duck_connection

ORDERED_JOBS = ["stock_balance_history", "audit_from_updates", "assign_ids", "product_ranking",
                "apply_movement_batch", "gen_order_lines", "derive_payments", "derive_reviews",
                "assign_random_parent", "apply_movements_each", "score_customers", "status_durations"]


@pytest.fixture()
def chunked(spark):
    spark.conf.set(CHUNK_MIN_BYTES_CONF, "0")
    yield spark
    spark.conf.unset(CHUNK_MIN_BYTES_CONF)


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_chunked_path_matches_reference_sql(chunked, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(chunked, data_dir)
    s_cols, d_cols, s_rows, d_rows = compare(df, duck_connection(data_dir), reference_sql(name))
    assert s_cols == d_cols
    assert s_rows == d_rows


@pytest.mark.parametrize("name", ["integrity_suite", "check_foreign_keys"])
def test_shared_tables_path_matches_reference_sql(chunked, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(chunked, data_dir)
    s_cols, d_cols, s_rows, d_rows = compare(df, duck_connection(data_dir), reference_sql(name))
    assert s_cols == d_cols
    assert s_rows == d_rows
