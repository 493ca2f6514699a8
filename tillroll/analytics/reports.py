"""Sales reports not covered by the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    try_divide,
    year,
)

from tillroll.functions.dates import month_number, month_start
from tillroll.functions.money import from_cents, to_cents, total
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import sum_or_zero


def zone_revenue_by_region(zone_df: DataFrame) -> DataFrame:
    """Sum processed zone revenue by stored region value, sorted by descending revenue."""
    by_region = zone_df.groupBy("region").agg(total("revenue_clean").alias("revenue"))
    return by_region.orderBy(desc_nulls_last("revenue"))


def zone_monthly_trend(zone_df: DataFrame) -> DataFrame:
    """Return the processed zone's monthly order line count and revenue in chronological order."""
    monthly = zone_df.groupBy("year", "month").agg(
        count("*").alias("orders"), total("revenue_clean").alias("revenue")
    )
    return monthly.orderBy(asc_nulls_last("year"), asc_nulls_last("month"))


def whole_orders(staged: DataFrame) -> DataFrame:
    """Aggregate lines by order, flagging inconsistent customers or dates as ``conflicting``."""
    has_customer_conflict = F.min("customer_id") != F.max("customer_id")
    has_date_conflict = ~F.min("order_date").eqNullSafe(F.max("order_date"))
    return staged.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_id").alias("customer_id"),
        count("*").alias("line_count"),
        count_distinct("product_name").alias("product_count"),
        F.sum("quantity").alias("units"),
        from_cents(F.sum(col("quantity") * to_cents("unit_price"))).alias(
            "gross_value"
        ),
        total("revenue").alias("order_value"),
        (has_customer_conflict | has_date_conflict).alias("conflicting"),
    )


def payment_mix(staged: DataFrame) -> DataFrame:
    """Return row count, order count, revenue and row share by payment mode for each weekday."""
    weekday_columns = ("day_of_week", "is_weekend")
    by_mode = staged.groupBy(*weekday_columns, "payment_mode").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("total_orders"),
        total("revenue").alias("total_revenue"),
    )
    weekday_row_count = F.sum("row_count").over(Window.partitionBy(*weekday_columns))
    return by_mode.withColumn("row_share", col("row_count") / weekday_row_count)


def _lag_months(column: str, months: int, partition_by: list[str]) -> Column:
    """Lag ``column`` by exactly ``months`` calendar months; null if that month has no row."""
    window = Window.partitionBy(*partition_by).orderBy(month_number("month"))
    return F.max(column).over(window.rangeBetween(-months, -months))


def top_products(staged: DataFrame, places: int = 3) -> DataFrame:
    """Return top products by revenue per region and month, with ties and prior-month rank."""
    product_revenue = (
        staged.dropna(subset=["order_date", "product_name", "revenue"])
        .groupBy(month_start("order_date").alias("month"), "region", "product_name")
        .agg(total("revenue").alias("revenue"))
    )
    rank = F.rank().over(Window.partitionBy("month", "region").orderBy(desc("revenue")))
    return (
        product_revenue.withColumn("revenue_rank", rank.cast("bigint"))
        .withColumn(
            "previous_rank", _lag_months("revenue_rank", 1, ["region", "product_name"])
        )
        .filter(col("revenue_rank") <= places)
    )


def growth_by_region(staged: DataFrame) -> DataFrame:
    """Return monthly and YTD revenue by region, with month-over-month and year-over-year ratios."""
    monthly = (
        filter_dated_lines(staged)
        .groupBy("region", month_start("order_date").alias("month"))
        .agg(sum_or_zero(to_cents("revenue")).alias("cents"))
    )
    cents = col("cents").cast("double")
    ytd_window = Window.partitionBy("region", year("month")).orderBy("month")
    return monthly.select(
        "region",
        "month",
        from_cents("cents").alias("revenue"),
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        try_divide(cents, _lag_months("cents", 1, ["region"])).alias(
            "ratio_to_last_month"
        ),
        try_divide(cents, _lag_months("cents", 12, ["region"])).alias(
            "ratio_to_last_year"
        ),
    )
