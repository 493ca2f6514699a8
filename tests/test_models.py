"""Tests for the staging view, the marts and their incremental refreshes."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.samples import list_data_files, sale, create_sales_df
from tillroll.errors import ConstraintViolationError
from tillroll.operators import marts
from tillroll.operators.staging import stage_sales
from tillroll.plans import models, refresh
from tillroll.plans.loads import overwrite_dates
from tillroll.sources.lake import from_legacy_zone
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import STAGING_VIEW


def staged(spark, *rows):
    return stage_sales(create_sales_df(spark, list(rows)))


def store_aggregates(warehouse):
    staged_df = stage_sales(warehouse.sales.read())
    models.build_mart(warehouse, models.REGION_MART, staged_df)
    models.store_daily_summary(warehouse.daily_summary, marts.daily_summary(staged_df))
    warehouse.first_purchase.replace(marts.first_purchases(staged_df))
    warehouse.customer_months.overwrite(marts.customer_months(staged_df))


def refresh_aggregates(warehouse, loaded_dates):
    refresh.refresh_region_mart(warehouse, loaded_dates)
    refresh.refresh_cohort_mart(warehouse, loaded_dates)
    changes_df = refresh.merge_daily_summary(warehouse, loaded_dates).filter(
        "action != 'unchanged'"
    )
    return (
        changes_df.count(),
        refresh.merge_first_purchases(warehouse, loaded_dates).count(),
    )


def test_tied_products_share_rank_and_null_revenue_ranks_last(spark):
    revenues = {"a": 5.0, "b": 5.0, "c": -1.0, "d": None, "e": None}
    rows = (
        sale(product_name=name, revenue_clean=amount)
        for name, amount in revenues.items()
    )
    ranks_df = marts.product_performance(staged(spark, *rows))
    ranks_df = ranks_df.select("product_name", "revenue_rank_in_category")
    assert_same_rows(ranks_df, zip("abcde", [1, 1, 3, 4, 4]))


def test_cohorts_use_calendar_months_and_exclude_anonymous_customers(spark):
    staged_df = staged(
        spark, sale("2024-01-31"), sale("2024-02-01"), sale(customer_id=None)
    )
    january = date(2024, 1, 1)
    expected = [(january, 0, 1, 18.0, 18.0), (january, 1, 1, 18.0, 18.0)]
    assert_same_rows(marts.customer_cohorts(staged_df), expected)


def test_staging_view_reflects_current_rows(spark, warehouse):
    warehouse.create_tables()
    assert warehouse.staging_view().count() == 0
    overwrite_dates(
        warehouse.sales, create_sales_df(spark, [sale(), sale(unit_price=0.0)])
    )
    assert spark.table(warehouse.name(STAGING_VIEW)).count() == 1
    assert spark.catalog.getTable(warehouse.name(STAGING_VIEW)).tableType == "VIEW"


def test_mart_failing_audit_keeps_previous_version_while_others_are_published(
    spark, warehouse
):
    overwrite_dates(warehouse.sales, create_sales_df(spark, [sale()]))
    models.build_models(warehouse)
    overwrite_dates(
        warehouse.sales, create_sales_df(spark, [sale(region=None, revenue_clean=1.0)])
    )

    audit_results = models.audit_and_publish(warehouse, warehouse.staging_view())
    assert [result.published for result in audit_results] == [False, True, True]
    published_revenues = [
        spark.table(warehouse.name(f"analytics.{mart.name}")).first()[
            mart.revenue_column
        ]
        for mart in models.MARTS
    ]
    assert published_revenues == [18.0, 1.0, 1.0]


def test_daily_summary_logs_null_keys_and_rejects_duplicate_keys(
    spark, warehouse, caplog
):
    summary_df = marts.daily_summary(staged(spark, sale(), sale(region=None)))
    models.store_daily_summary(warehouse.daily_summary, summary_df)
    assert "1 keys of the daily summary hold a null" in caplog.text
    with pytest.raises(ConstraintViolationError):
        models.store_daily_summary(
            warehouse.daily_summary, summary_df.union(summary_df)
        )
    assert warehouse.daily_summary.read().count() == 2


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, odd_data
):
    snapshot = Snapshot(spark, odd_data)
    warehouse.sales.append(snapshot.table("warehouse_sales"))
    store_aggregates(warehouse)
    loaded_dates = overwrite_dates(
        warehouse.sales, from_legacy_zone(snapshot.table("zone_sales"))
    ).dates

    refresh_aggregates(warehouse, loaded_dates)
    assert refresh_aggregates(warehouse, loaded_dates) == (0, 0)
    staged_df = stage_sales(warehouse.sales.read())
    assert_same_rows(
        warehouse.mart(models.REGION_MART.name).read(), marts.sales_by_region(staged_df)
    )
    assert_same_rows(
        warehouse.mart(models.COHORT_MART.name).read(),
        marts.customer_cohorts(staged_df),
    )
    assert_same_rows(warehouse.daily_summary.read(), marts.daily_summary(staged_df))
    assert_same_rows(warehouse.first_purchase.read(), marts.first_purchases(staged_df))


def test_merge_first_purchases_handles_every_cohort_movement(spark, warehouse):
    customers_by_date = {
        "2024-01-05": "stays",
        "2024-02-05": "later gone undated stays",
        None: "undated",
    }
    customers_by_date["2024-03-05"] = "later earlier"
    rows = [
        sale(day, customer_id=name)
        for day, names in customers_by_date.items()
        for name in names.split()
    ]
    warehouse.sales.append(create_sales_df(spark, rows))
    store_aggregates(warehouse)
    customers = ("earlier", "new")
    batch_df = create_sales_df(
        spark, [sale("2024-02-05", customer_id=name) for name in customers]
    )

    changes_df = refresh.merge_first_purchases(
        warehouse, overwrite_dates(warehouse.sales, batch_df).dates
    )
    expected = [(name, name) for name in ("earlier", "later", "new", "gone")]
    assert_same_rows(
        changes_df.select("customer_id", "movement"), [*expected, ("undated", "gone")]
    )
    rebuilt_df = marts.first_purchases(stage_sales(warehouse.sales.read()))
    assert_same_rows(warehouse.first_purchase.read(), rebuilt_df)


def test_load_and_refresh_do_not_scan_earlier_months(spark, warehouse):
    warehouse.sales.append(
        create_sales_df(spark, [sale("2024-01-08"), sale("2024-02-08")])
    )
    store_aggregates(warehouse)
    table_dir = Path(warehouse.sales.folder.path.removeprefix("file:"))
    (table_dir / list_data_files(table_dir)[0]).write_text(
        "made-up junk in place of January's file"
    )

    batch_df = create_sales_df(spark, [sale("2024-02-08", revenue_clean=2.0)])
    assert refresh_aggregates(
        warehouse, overwrite_dates(warehouse.sales, batch_df).dates
    ) == (1, 0)
    mart_df = warehouse.mart(models.REGION_MART.name).read()
    assert_same_rows(mart_df.select("cumulative_revenue"), [(18.0,), (20.0,)])
