"""Aggregate staged order lines into the data marts and the daily summary.

Spark computes distinct counts by shuffling on the grouping key plus the counted value, after
map-side aggregation, so a skewed region, product or account is spread across all tasks. Window
functions only run on pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    rank,
    when,
)

from tillroll.functions.dates import month_number, month_start
from tillroll.functions.integers import round_div
from tillroll.functions.money import from_cents, mean_amount, to_cents, total
from tillroll.functions.text import is_known_customer

COHORT_KEY = ("cohort_month", "months_since_first")


def _revenue_measures() -> list[Column]:
    avg_revenue = mean_amount(F.sum(to_cents("revenue")), count("revenue"))
    return [
        total("revenue").alias("total_revenue"),
        avg_revenue.alias("avg_order_value"),
    ]


def monthly_region_sales(staged: DataFrame) -> DataFrame:
    """Build the regional mart without its running total. Each month is computed independently."""
    return staged.groupBy(
        month_start("order_date").alias("month"), "region", "category"
    ).agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        *_revenue_measures(),
    )


def with_cumulative_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add each region's cumulative revenue. Category breaks ties within a month."""
    running_window = (
        Window.partitionBy("region")
        .orderBy(asc_nulls_last("month"), asc_nulls_last("category"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cents = F.sum(to_cents("total_revenue")).over(running_window)
    return monthly_df.withColumn("cumulative_revenue", from_cents(running_cents))


def sales_by_region(staged: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue by month, region and category."""
    return with_cumulative_revenue(monthly_region_sales(staged))


def product_performance(staged: DataFrame) -> DataFrame:
    """Aggregate sales by product and category, ranked by revenue within each category."""
    discount_tenths = round_div(F.sum("discount_pct") * 10, count("discount_pct"))
    products = staged.groupBy("product_name", "category").agg(
        count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("units_sold"),
        *_revenue_measures(),
        (discount_tenths / 10).alias("avg_discount_pct"),
        count_distinct("customer_id").alias("unique_buyers"),
    )
    rank_window = Window.partitionBy("category").orderBy(
        desc_nulls_last("total_revenue")
    )
    return products.withColumn(
        "revenue_rank_in_category", rank().over(rank_window).cast("bigint")
    )


def daily_summary(staged: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and customers by day, region and category."""
    return staged.groupBy(
        col("order_date").alias("summary_date"), "region", "category"
    ).agg(
        count_distinct("order_id").cast("int").alias("total_orders"),
        *_revenue_measures(),
        count_distinct("customer_id").cast("int").alias("unique_customers"),
    )


def first_purchases(staged: DataFrame) -> DataFrame:
    """Return each known customer's first purchase month, or null if all their lines are undated."""
    known_df = staged.filter(is_known_customer())
    return known_df.groupBy("customer_id").agg(
        month_start(F.min("order_date")).alias("cohort_month")
    )


def customer_months(staged: DataFrame) -> DataFrame:
    """Sum revenue in ``cents`` and count non-null revenue lines per known customer and month."""
    return (
        staged.filter(is_known_customer())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.sum(to_cents("revenue")).alias("cents"),
            count("revenue").alias("priced_lines"),
        )
    )


def cohort_totals(monthly_df: DataFrame) -> DataFrame:
    """Aggregate ``customer_months`` by cohort and cohort age. All three measures are additive.

    The window holds one row per customer and month, regardless of how many lines the account has.
    """
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_age = month_number("month") - month_number("cohort_month")
    return (
        monthly_df.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", cohort_age.alias("months_since_first"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("cents").alias("cents"),
            F.sum("priced_lines").alias("priced_lines"),
        )
    )


def with_cohort_revenue(totals: DataFrame) -> DataFrame:
    """Add the revenue columns of the cohort mart to ``cohort_totals``.

    ``avg_revenue_per_customer`` is actually the mean per order line, but dashboards depend on the
    name. See the retention report for revenue per acquired customer.
    """
    return totals.withColumns(
        {
            "cohort_revenue": when(col("priced_lines") > 0, from_cents("cents")),
            "avg_revenue_per_customer": mean_amount("cents", "priced_lines"),
        }
    )


def build_cohorts_from_months(monthly_df: DataFrame) -> DataFrame:
    """Build the cohort mart from the output of ``customer_months``."""
    return with_cohort_revenue(cohort_totals(monthly_df)).drop("cents", "priced_lines")


def customer_cohorts(staged: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by first purchase month and months since then."""
    return build_cohorts_from_months(customer_months(staged))
