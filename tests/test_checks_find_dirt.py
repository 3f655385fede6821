"""Every check finds the violations planted in the dirty tables.

An empty result on clean data proves little, so each check must report rows of the
kind it looks for on the `odd` tables, which carry nulls, copies, bad labels, broken
keys, over-long text and a category cycle.
"""

import os

import pytest

from shopkeep import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name,column,expected", [
    ("check_not_null", "table", {"products", "customers", "order_lines", "payments"}),
    ("check_unique", "key", {"product_id,customer_id", "email", "order_id", "line_id"}),
    ("check_predicates", "table", {"products", "order_lines", "stock_movements", "reviews"}),
    ("check_enum", "column", {"status", "method", "kind"}),
    ("check_type_bounds", "table", {"products", "customers", "stock_movements"}),
    ("check_foreign_keys", "child_column", {"parent_id", "customer_id", "product_id", "order_id"}),
    ("check_hierarchy", "issue", {"dangling", "unreachable"}),
])
def test_check_reports_planted_rows(spark, odd, name, column, expected):
    found = {r[column] for r in getattr(jobs, name)(spark, odd).select(column).distinct().collect()}
    assert expected <= found


@pytest.mark.parametrize("name", ["check_order_totals", "check_payment_status",
                                  "check_reviews_have_purchase", "check_negative_stock"])
def test_row_checks_are_not_empty(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).limit(1).count() == 1


def test_integrity_suite_reports_every_test_and_fails_strictly(spark, odd):
    report = {r["test"]: r for r in jobs.integrity_suite(spark, odd).collect()}
    assert set(report) == {"row_counts", "hierarchy", "margin", "product_spread", "order_spread",
                           "totals", "payments", "review_unique", "review_purchase", "ledger"}
    assert not report["totals"]["passed"] and not report["hierarchy"]["passed"]
    with pytest.raises(AssertionError):
        jobs.integrity_suite(spark, odd, strict=True)
