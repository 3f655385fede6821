"""Plan shape: filters reach the scan and fact rows never pass through one partition."""

import os

import pytest

from shopkeep import jobs
from shopkeep.operators.sizing import CHUNK_MIN_BYTES_CONF


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,pushed", [
    ("orders_of_customer", "EqualTo(customer_id,5)"),
    ("lines_of_product", "EqualTo(product_id,3)"),
    ("products_in_category", "EqualTo(category_id,4)"),
])
def test_lookup_filters_reach_the_scan(spark, data_root, name, pushed):
    plan = executed_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [" in plan and pushed in plan


@pytest.mark.parametrize("chunk_min", [None, "0"])
@pytest.mark.parametrize("name", ["stock_balance_history", "audit_from_updates", "product_ranking",
                                  "customers_above_country_avg", "check_order_totals"])
def test_no_single_partition_over_facts(spark, data_root, name, chunk_min):
    if chunk_min is not None:
        spark.conf.set(CHUNK_MIN_BYTES_CONF, chunk_min)
    try:
        plan = executed_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset(CHUNK_MIN_BYTES_CONF)
    assert "SinglePartition" not in plan
