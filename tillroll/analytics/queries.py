"""Named queries that run the reports and models against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import customer_models, customers, regression, reports, sketches
from tillroll.analytics.baskets import frequent_sets
from tillroll.analytics.cube import subtotals
from tillroll.analytics.recommendations import recommend
from tillroll.analytics.rolling import rolling_sales
from tillroll.sources.snapshot import Snapshot

HOLDOUT_DAYS = 90


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region for the whole zone, which receives data before the warehouse."""
    return reports.zone_revenue_by_region(Snapshot(spark, data_dir).table("zone_sales"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for the whole zone. ``orders`` counts lines, not distinct orders."""
    return reports.zone_monthly_trend(Snapshot(spark, data_dir).table("zone_sales"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its total value, unlike the marts, which average over lines.

    An order is ``conflicting`` if its lines have multiple customers or dates: its ID was reused.
    """
    return reports.whole_orders(Snapshot(spark, data_dir).staged())


def weekday_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and share of lines for each payment mode by day of the week."""
    return reports.payment_mix(Snapshot(spark, data_dir).staged())


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each region and month, including ties.

    ``previous_rank`` is the prior month's rank, which separates rising products from steady ones.
    """
    return reports.top_products(Snapshot(spark, data_dir).staged())


def region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month, year-over-year and year-to-date revenue figures per region.

    Comparisons use calendar months, so a month without sales yields a null ratio, not a wrong one.
    """
    return reports.growth_by_region(Snapshot(spark, data_dir).staged())


def rolling_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7- and 28-day revenue and 28-day customer counts per region and calendar day.

    The series has no gaps and smooths weekly seasonality, so dashboards can plot it directly.
    """
    return rolling_sales(Snapshot(spark, data_dir).staged())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all subtotals by month, region and category.

    Orders and customers span multiple rows of the regional mart, so summing those rows overcounts.
    """
    snapshot = Snapshot(spark, data_dir)
    return (
        snapshot.empty_warehouse()
        .mart("sales_cube")
        .replace(subtotals(snapshot.staged()))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention triangle: the share of each cohort that buys in each later month.

    ``cumulative_per_customer`` is the cohort's cumulative revenue per acquired customer.
    """
    return customers.retention(Snapshot(spark, data_dir).staged())


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score known customers from 1 to 5 on recency, frequency and spend for campaign targeting.

    Each score is the customer's exact quintile among all customers; ties share a score.
    """
    return customers.value_scores(Snapshot(spark, data_dir).staged())


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and region, by each dimension alone, and overall.

    One sketch is stored per day and region. Unlike distinct counts, sketches are mergeable, so any
    rollup can be computed from them without rescanning order lines.
    """
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.empty_warehouse().mart("daily_customer_sketches")
    daily_sketches = table.replace(
        sketches.build_daily_customer_sketches(snapshot.staged())
    )
    return sketches.estimate_unique_customers(daily_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month.

    A few bulk orders skew the mean; these quantiles show both the typical order and the tail.
    """
    return sketches.order_value_quantiles(Snapshot(spark, data_dir).staged())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as resellers, with enough raw lines to skew customer metrics."""
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).table("raw_sales"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are ordered together often enough to be bundled.

    A ``lift`` above 1 means the products co-occur more often than expected under independence.
    """
    return frequent_sets(Snapshot(spark, data_dir).staged())


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category for the next four weeks from trend and weekday."""
    return regression.forecast_revenue(Snapshot(spark, data_dir).staged())


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate extra units per line per discount point, to show in which categories it pays off."""
    return regression.units_by_discount(Snapshot(spark, data_dir).staged())


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability alongside the actual outcome.

    Features use only data available 90 days before the last order date.
    """
    return customer_models.repeat_probabilities(Snapshot(spark, data_dir).staged())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each known customer to one of five segments by recency, frequency and volume."""
    return customer_models.segment_customers(Snapshot(spark, data_dir).staged())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unpurchased products for each known customer, best first.

    The last 90 days are held out of training so they can be used for evaluation.
    """
    return recommend(Snapshot(spark, data_dir).staged(), held_out_days=HOLDOUT_DAYS)
