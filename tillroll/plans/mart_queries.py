"""Named queries that build, test and refresh the marts on a snapshot.

The post-load queries start from aggregates of ``warehouse_sales``. They then load ``zone_sales``
into a stored copy of that table and run against the copy.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.functions.money import total
from tillroll.operators import marts
from tillroll.operators.frames import union_all
from tillroll.plans import models, refresh
from tillroll.plans.loads import overwrite_dates
from tillroll.quality.tie_out import tie_out_revenue
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import pin
from tillroll.sources.lake import from_legacy_zone
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import Warehouse


def _load_zone(snapshot: Snapshot, warehouse: Warehouse) -> list[date]:
    return overwrite_dates(
        warehouse.sales, from_legacy_zone(snapshot.table("zone_sales"))
    ).dates


def _build_snapshot_mart(snapshot: Snapshot, mart: models.Mart) -> DataFrame:
    return models.build_mart(snapshot.empty_warehouse(), mart, snapshot.staged())


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: valid order lines with normalized text and one revenue column.

    This is the single definition of a sale: a line with an order id, a positive price and at least
    one unit. As a view, it always reflects the current rows of the sales table.
    """
    return Snapshot(spark, data_dir).readable_warehouse().staging_view()


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's first purchase month, which defines their cohort."""
    return marts.first_purchases(Snapshot(spark, data_dir).staged())


def mart_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, customers, units and revenue by month, region and category.

    ``cumulative_revenue`` is a running total per region, ordered by month and then category so that
    it is deterministic. ``avg_order_value`` is the mean per order line.
    """
    return _build_snapshot_mart(Snapshot(spark, data_dir), models.REGION_MART)


def mart_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of orders, units, revenue, discount and buyers per product.

    Products are ranked by revenue within their category to show its top sellers. Ties share a rank,
    and products without revenue rank last.
    """
    return _build_snapshot_mart(Snapshot(spark, data_dir), models.PRODUCT_MART)


def mart_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of customers and revenue by cohort and months since first purchase.

    It shows customer retention for each monthly cohort. Anonymous sales are excluded.
    """
    return _build_snapshot_mart(Snapshot(spark, data_dir), models.COHORT_MART)


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of orders, revenue and customers by day, region and category.

    Daily dashboards read it instead of the order lines. It is published only if its key is unique.
    """
    snapshot = Snapshot(spark, data_dir)
    summary = marts.daily_summary(snapshot.staged())
    return models.store_daily_summary(snapshot.empty_warehouse().daily_summary, summary)


def marts_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the marts, then return the result of each not-null test.

    Two tests cover the sales table and five cover the stored marts. All tests run, so one failure
    does not mask another.
    """
    warehouse = Snapshot(spark, data_dir).readable_warehouse()
    models.build_models(warehouse)
    results = pin(models.run_model_tests(warehouse))
    models.report_tests(results)
    return results


def marts_audited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts after a load and return each one's publish status and live totals.

    Each mart is tested before publishing. If it fails, dashboards still read the previous version.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    pre_load_df = snapshot.staged()
    builds = (
        partial(models.build_mart, warehouse, mart, pre_load_df)
        for mart in models.MARTS
    )
    run_concurrently(spark, partial(_load_zone, snapshot, warehouse), *builds)
    return union_all(
        warehouse.mart(result.mart.name)
        .read()
        .select(
            lit(result.mart.name).alias("mart"),
            lit(result.candidate_rows).cast("bigint").alias("candidate_rows"),
            lit(result.failures).cast("bigint").alias("failures"),
            lit(result.published).alias("published"),
            count("*").alias("live_rows"),
            total(result.mart.revenue_column).alias("live_revenue"),
        )
        for result in models.audit_and_publish(warehouse, warehouse.staged())
    )


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a load into the stored daily summary and report the inserts, updates and deletes.

    Only the loaded dates are recomputed. Every key is returned with its ``action``.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    warehouse.daily_summary.replace(marts.daily_summary(snapshot.staged()))
    return refresh.merge_daily_summary(warehouse, _load_zone(snapshot, warehouse))


def region_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the region mart after a load.

    Only the affected months are recomputed. The result matches a full rebuild, including the
    running totals.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    models.build_mart(warehouse, models.REGION_MART, snapshot.staged())
    return refresh.refresh_region_mart(warehouse, _load_zone(snapshot, warehouse))


def cohort_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the cohort mart after a load, reading order lines only for the affected months.

    The result matches a full rebuild, even when the load moves customers to another cohort.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    warehouse.customer_months.overwrite(marts.customer_months(snapshot.staged()))
    return refresh.refresh_cohort_mart(warehouse, _load_zone(snapshot, warehouse))


def cohort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose first purchase month was changed by a load.

    Late-arriving and deleted orders change historical cohorts. ``movement`` classifies each change
    as ``new``, ``gone``, ``earlier`` or ``later`` to explain the difference in the mart.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    warehouse.first_purchase.replace(marts.first_purchases(snapshot.staged()))
    return refresh.merge_first_purchases(warehouse, _load_zone(snapshot, warehouse))


def mart_revenue_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the sales table and the stored marts, to the cent.

    The result explains why dashboards show less revenue than the table. The marts are built from
    pre-load data here, so the months that do not reconcile are the ones that need a refresh.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    pre_load_df = snapshot.staged()
    _, *stored_marts = run_concurrently(
        spark,
        lambda: _load_zone(snapshot, warehouse),
        lambda: models.build_mart(warehouse, models.REGION_MART, pre_load_df),
        lambda: models.build_mart(warehouse, models.COHORT_MART, pre_load_df),
    )
    return tie_out_revenue(warehouse.sales.read(), *stored_marts)
