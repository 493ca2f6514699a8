"""Rolling revenue and exact rolling distinct customer counts by region and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lag, lead, lit

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import is_known_customer
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import sum_or_zero
from tillroll.operators.sequencing import fill_missing_dates

ACTIVE_WINDOW_DAYS = 28


def rolling_sales(staged: DataFrame) -> DataFrame:
    """Compute daily rolling metrics from each region's first sale to its last, filling date gaps.

    Visits are sessionized to avoid exploding them into every overlapping window. A customer's
    session starts with a visit after a gap of more than 28 days and expires 28 days after its last
    visit. The active customer count is the running total of sessions started minus those expired.
    """
    visits = (
        filter_dated_lines(staged)
        .groupBy("region", "customer_id", col("order_date").alias("report_date"))
        .agg(F.sum(to_cents("revenue")).alias("cents"))
    )
    customer_window = Window.partitionBy("region", "customer_id").orderBy("report_date")

    def is_session_boundary(adjacent_date: Column) -> Column:
        gap_days = F.abs(datediff("report_date", adjacent_date.over(customer_window)))
        return is_known_customer() & coalesce(gap_days > ACTIVE_WINDOW_DAYS, lit(True))

    is_start = is_session_boundary(lag("report_date"))
    is_end = is_session_boundary(lead("report_date"))
    daily = (
        visits.withColumns({"opens": is_start, "ends": is_end})
        .groupBy("region", "report_date")
        .agg(
            sum_or_zero("cents").alias("cents"),
            count_if("opens").alias("opened"),
            count_if("ends").alias("last_visits"),
        )
    )

    region_window = Window.partitionBy("region").orderBy("report_date")

    def window_sum(column: str, start: int, end: int = 0) -> Column:
        return coalesce(
            F.sum(column).over(region_window.rowsBetween(start, end)), lit(0)
        )

    unbounded = Window.unboundedPreceding
    return fill_missing_dates(daily, "report_date", per=["region"]).select(
        "region",
        "report_date",
        from_cents("cents").alias("revenue"),
        from_cents(window_sum("cents", -6)).alias("revenue_7d"),
        from_cents(window_sum("cents", 1 - ACTIVE_WINDOW_DAYS)).alias("revenue_28d"),
        (
            window_sum("opened", unbounded)
            - window_sum("last_visits", unbounded, -ACTIVE_WINDOW_DAYS)
        ).alias("customers_28d"),
    )
