"""Reconcile revenue between the sales table and the marts, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, when

from tillroll.functions.dates import month_start
from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import is_known_customer
from tillroll.operators.frames import sum_or_zero, union_all
from tillroll.operators.staging import is_sellable


def tie_out_revenue(
    sales_df: DataFrame, region_mart_df: DataFrame, cohort_mart_df: DataFrame
) -> DataFrame:
    """Report monthly revenue intentionally excluded by each layer and whether the rest reconciles.

    Staging excludes ``unsellable_revenue``, and the cohort mart also excludes ``anonymous_revenue``.
    A month that does not tie out was loaded after the marts were built.
    """
    revenue_cents = to_cents("revenue_clean")
    sales_revenue_df = sales_df.select(
        month_start("order_date").alias("month"),
        revenue_cents.alias("stored"),
        when(is_sellable(), revenue_cents).alias("staged"),
        when(is_sellable() & is_known_customer(), revenue_cents).alias("known"),
    )
    region_revenue_df = region_mart_df.select(
        "month", to_cents("total_revenue").alias("by_region")
    )
    cohort_revenue_df = cohort_mart_df.select(
        add_months("cohort_month", col("months_since_first").cast("int")).alias(
            "month"
        ),
        to_cents("cohort_revenue").alias("by_cohort"),
    )
    warehouse_cents, staged_cents, known_customer_cents, region_cents, cohort_cents = (
        map(sum_or_zero, ("stored", "staged", "known", "by_region", "by_cohort"))
    )
    return (
        union_all([sales_revenue_df, region_revenue_df, cohort_revenue_df])
        .groupBy("month")
        .agg(
            from_cents(warehouse_cents).alias("warehouse_revenue"),
            from_cents(warehouse_cents - staged_cents).alias("unsellable_revenue"),
            from_cents(region_cents).alias("region_mart_revenue"),
            from_cents(staged_cents - known_customer_cents).alias("anonymous_revenue"),
            from_cents(cohort_cents).alias("cohort_mart_revenue"),
            (
                (region_cents == staged_cents) & (cohort_cents == known_customer_cents)
            ).alias("ties_out"),
        )
    )
