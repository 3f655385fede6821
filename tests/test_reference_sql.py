"""Every job with a reference statement returns exactly what the statement returns."""

import os

import pytest

from shopkeep import jobs
from shopkeep.plans.sql import reference_queries
from tests.sqlcompare import compare, duck_connection

REFERENCE = reference_queries()
# Jobs whose output is an arbitrary sample of rows are compared by containment instead.
SAMPLED = {"preview_rows"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    s_cols, d_cols, s_rows, d_rows = compare(df, duck_connection(data_dir), REFERENCE[name])
    assert s_cols == d_cols
    assert s_rows == d_rows
