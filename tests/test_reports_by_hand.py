"""Tests for reports on a small synthetic dataset against hand-calculated values."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_raw_line, sale, write_snapshot
from tillroll.named_queries import QUERIES

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    sales = [
        sale("2023-12-30", order_id="1", customer_id="ann", revenue_clean=10.0),
        sale("2023-12-30", order_id="2", customer_id="bo", revenue_clean=30.0),
        sale("2024-01-05", order_id="3", customer_id="ann", revenue_clean=60.0),
        sale(
            "2024-03-02",
            order_id="4",
            customer_id=None,
            revenue_clean=5.0,
            product_name="KETTLE",
        ),
        sale("2024-03-02", order_id=None, revenue_clean=7.0),
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "object_key": "a.csv",
            "uploaded_at": datetime(2024, 2, upload_id),
        }
        for upload_id in (1, 2)
    ]
    orders_by_upload = {1: "aab", 2: "accc"}
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("by_hand"),
        warehouse_sales=sales,
        zone_sales=[sale("2024-01-05", revenue_clean=61.0, file_key="z")],
        fact_history=[sale(sale_key=1), sale(sale_key=1)],
        uploads=uploads,
        raw_sales=[
            make_raw_line(upload_id=n, order_id=order_id)
            for n in orders_by_upload
            for order_id in orders_by_upload[n]
        ],
    )
    return lambda name: QUERIES[name](spark, snapshot_dir)


def test_region_growth_resets_ytd_and_compares_only_consecutive_months(report):
    expected = [(DECEMBER, 40, 40, None), (JANUARY, 60, 60, 1.5), (MARCH, 5, 65, None)]
    assert_same_rows(
        report("region_growth").drop("region", "ratio_to_last_year"), expected
    )


def test_rolling_windows_exclude_sales_after_7_and_28_days(report):
    metrics_by_date = {
        str(row.report_date): row[2:]
        for row in report("rolling_region_sales").collect()
    }
    assert len(metrics_by_date) == 64
    assert metrics_by_date["2024-01-05"] == (60, 100, 100, 2)
    assert metrics_by_date["2024-01-06"] == (0, 60, 100, 2)
    assert metrics_by_date["2024-01-26"] == (0, 0, 100, 2)
    assert metrics_by_date["2024-01-27"] == (0, 0, 60, 1)


def test_cohort_retention_when_one_of_two_customers_returns(report):
    expected = [(DECEMBER, 0, 2, 2, 1.0, 40, 20), (DECEMBER, 1, 2, 1, 0.5, 60, 50)]
    assert_same_rows(report("cohort_retention"), expected)


def test_rfm_scores_for_two_customers(report):
    expected = [("ann", 0, 2, 70, 3, 3, 3), ("bo", 6, 1, 30, 1, 1, 1)]
    assert_same_rows(report("customer_value_scores"), expected)


def test_cube_grand_total_counts_distinct_customers(report):
    cube_rows = report("sales_cube").collect()
    assert len(cube_rows) == 4 * 3 + 4
    assert [row[4:] for row in cube_rows if row.rolled_up == 7] == [(4, 3, 8, 105)]


def test_reupload_diff_counts_duplicate_rows_individually(report):
    assert_same_rows(report("reupload_diff"), [(2, 1, "a.csv", 1, 3, 2)])


def test_revenue_reconciliation_fails_only_for_reloaded_month(report):
    expected = [
        (DECEMBER, 40, 0, 40, 0, 40, True),
        (JANUARY, 61, 0, 60, 0, 60, False),
        (MARCH, 12, 7, 5, 5, 0, True),
    ]
    assert_same_rows(report("mart_revenue_tie_out"), expected)


def test_uppercase_product_name_is_reported_as_spelling_variant(report):
    assert_same_rows(
        report("dq_spelling_variants"), [("product_name", "KETTLE", 1, "Kettle", 3)]
    )


@pytest.mark.parametrize(
    "name, check",
    [
        ("dq_fact_required", "required fact columns"),
        ("dq_unique_keys", "unique sale keys"),
    ],
)
def test_violation_is_logged_as_failed_check(report, caplog, name, check):
    assert report(name).count() == 1
    assert f"check failed: {check}" in caplog.text
