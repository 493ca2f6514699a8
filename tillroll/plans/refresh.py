"""Incrementally refresh stored aggregates after a load, without rescanning the full history.

Each job takes the dates that the load replaced and is idempotent. It reads the warehouse sales
table, listing only the relevant month partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tillroll.functions.dates import date_literal, is_in_months, is_in_dates
from tillroll.operators import marts
from tillroll.operators.days import replace_days
from tillroll.operators.frames import union_all
from tillroll.operators.staging import stage_sales
from tillroll.plans.facts import load_facts
from tillroll.plans.models import (
    COHORT_MART,
    PRODUCT_MART,
    REGION_MART,
    build_mart,
    build_models,
    store_daily_summary,
)
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import pin
from tillroll.schemas import DAILY_SUMMARY, DAILY_SUMMARY_KEY
from tillroll.sources.versioned_table import TableVersion
from tillroll.sources.warehouse import Warehouse


def _read_staged_months(warehouse: Warehouse, dates: Collection[date]) -> DataFrame:
    sales = warehouse.sales.read(warehouse.sales.folders_of(dates))
    return stage_sales(sales).filter(is_in_months("order_date", dates))


def diff_daily_summaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return every key in either summary with its new measures and change type (``action``)."""
    measures = struct(
        *(name for name in DAILY_SUMMARY.names if name not in DAILY_SUMMARY_KEY)
    )
    join_key = struct(*DAILY_SUMMARY_KEY).alias("key")
    joined_df = old_df.select(join_key, measures.alias("old")).join(
        new_df.select(join_key, measures.alias("new")), "key", "full"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select("key.*", "new.*", action.alias("action"))


def merge_daily_summary(
    warehouse: Warehouse, loaded_dates: Collection[date]
) -> DataFrame:
    """Recompute the stored daily summary for the loaded dates and return the diff.

    See ``diff_daily_summaries`` for the result.
    """
    old_df = warehouse.daily_summary.read()
    lines = _read_staged_months(warehouse, loaded_dates).filter(
        is_in_dates("order_date", loaded_dates)
    )
    merged_df = replace_days(
        old_df, marts.daily_summary(lines), loaded_dates, "summary_date"
    )
    return diff_daily_summaries(
        old_df, store_daily_summary(warehouse.daily_summary, merged_df)
    )


def refresh_region_mart(
    warehouse: Warehouse, loaded_dates: Collection[date]
) -> DataFrame:
    """Recompute the region mart for the affected months and return the stored mart.

    Whole months are recomputed because distinct counts are not additive. Running totals for later
    months are recalculated from the mart's own rows.
    """
    mart = warehouse.mart(REGION_MART.name)
    updates_df = marts.monthly_region_sales(
        _read_staged_months(warehouse, loaded_dates)
    )
    months = {day.replace(day=1) for day in loaded_dates}
    merged_df = replace_days(
        mart.read().select(*updates_df.columns), updates_df, months, "month"
    )
    return mart.replace(marts.with_cumulative_revenue(merged_df))


def refresh_cohort_mart(
    warehouse: Warehouse, loaded_dates: Collection[date]
) -> DataFrame:
    """Refresh the cohort mart and return the stored rows.

    A late-arriving order can move all of a customer's activity to another cohort, so the mart
    cannot be updated in place. It is re-aggregated from the ``customer_months`` table, in which
    only the affected months are recomputed from order lines.
    """
    updates_df = marts.customer_months(_read_staged_months(warehouse, loaded_dates))
    warehouse.customer_months.replace_months(updates_df, loaded_dates)
    cohorts = marts.build_cohorts_from_months(warehouse.customer_months.read())
    return warehouse.mart(COHORT_MART.name).replace(cohorts)


def merge_first_purchases(
    warehouse: Warehouse, loaded_dates: Collection[date]
) -> DataFrame:
    """Update the stored first purchases and return the customers whose cohort changed.

    Cohorts before the earliest loaded month are unaffected. All others are recomputed from lines
    dated in or after that month and lines with a null order date.
    """
    first_date = min(loaded_dates, default=date.max)
    first_month = date_literal(first_date.replace(day=1))
    sales = warehouse.sales.read(warehouse.sales.folders_since(first_date))
    recent_sales = sales.filter(
        col("order_date").isNull() | (col("order_date") >= first_month)
    )
    updates_df = marts.first_purchases(stage_sales(recent_sales)).withColumn(
        "has_lines", lit(True)
    )

    is_unaffected = col("cohort_month") < first_month
    existing_df = warehouse.first_purchase.read().select(
        "customer_id",
        col("cohort_month").alias("old_cohort"),
        when(is_unaffected, col("cohort_month")).alias("cohort_month"),
        is_unaffected.alias("has_lines"),
    )
    customers = pin(
        union_all([existing_df, updates_df])
        .groupBy("customer_id")
        .agg(
            F.min("old_cohort").alias("old_cohort"),
            F.min("cohort_month").alias("new_cohort"),
            bool_or("has_lines").alias("has_lines"),
        )
    )

    old_cohort = col("old_cohort")
    new_cohort = col("new_cohort")
    merged_df = customers.filter("has_lines").select(
        "customer_id", new_cohort.alias("cohort_month")
    )
    warehouse.first_purchase.replace(merged_df)
    movement = (
        when(old_cohort.isNull(), "new")
        .when(new_cohort.isNull(), "gone")
        .when(new_cohort < old_cohort, "earlier")
        .otherwise("later")
    )
    changed_df = customers.filter(~old_cohort.eqNullSafe(new_cohort))
    return changed_df.select(
        "customer_id", old_cohort, new_cohort, movement.alias("movement")
    )


def is_built(warehouse: Warehouse) -> bool:
    """Return whether facts, summaries and marts exist. First purchases are published last."""
    return warehouse.first_purchase.latest() is not None


def _refresh_facts(
    warehouse: Warehouse, loaded_dates: Collection[date], name: str | None
) -> None:
    lines = stage_sales(warehouse.sales.read_dates(loaded_dates))
    load_facts(warehouse.fact, lines, also_replace=loaded_dates, name=name)


def _rebuild_customer_tables(warehouse: Warehouse, staged: DataFrame) -> TableVersion:
    """Overwrite ``customer_months``, then build the cohort mart and stage first purchases from it."""
    warehouse.customer_months.overwrite(marts.customer_months(staged))
    monthly_df = warehouse.customer_months.read()
    first_purchases = marts.first_purchases(
        monthly_df.withColumnRenamed("month", "order_date")
    )
    first_purchase_version, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.first_purchase.stage(first_purchases),
        lambda: warehouse.mart(COHORT_MART.name).replace(
            marts.build_cohorts_from_months(monthly_df)
        ),
    )
    return first_purchase_version


def rebuild_warehouse(
    warehouse: Warehouse, loaded_dates: Collection[date] = (), name: str | None = None
) -> None:
    """Rebuild the summaries and marts from the full history.

    Surrogate keys must stay stable, so after the initial build only the facts for ``loaded_dates``
    are replaced. See ``load_facts`` for ``name``.
    """
    staged = warehouse.staged()
    if is_built(warehouse):
        fact_load_task = partial(_refresh_facts, warehouse, loaded_dates, name)
    else:
        fact_load_task = partial(load_facts, warehouse.fact, staged, loaded_dates, name)
    first_purchase_version, *_ = run_concurrently(
        warehouse.spark,
        lambda: _rebuild_customer_tables(warehouse, staged),
        lambda: build_models(warehouse, only=(REGION_MART, PRODUCT_MART)),
        fact_load_task,
        lambda: store_daily_summary(
            warehouse.daily_summary, marts.daily_summary(staged)
        ),
    )
    warehouse.first_purchase.publish(first_purchase_version)


def refresh_warehouse(
    warehouse: Warehouse, loaded_dates: Collection[date], name: str | None = None
) -> None:
    """Refresh facts, summaries and marts after a load, or build them on the first run.

    Only the product mart is always fully rebuilt, because it counts all-time buyers per product.
    """
    if not is_built(warehouse):
        rebuild_warehouse(warehouse, loaded_dates, name)
        return
    run_concurrently(
        warehouse.spark,
        warehouse.staging_view,
        lambda: _refresh_facts(warehouse, loaded_dates, name),
        lambda: merge_daily_summary(warehouse, loaded_dates),
        lambda: merge_first_purchases(warehouse, loaded_dates),
        lambda: refresh_region_mart(warehouse, loaded_dates),
        lambda: refresh_cohort_mart(warehouse, loaded_dates),
        lambda: build_mart(warehouse, PRODUCT_MART, warehouse.staged()),
    )
