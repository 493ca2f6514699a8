"""Error bounds of the approximate reports."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from tests.compare import fetch_sql_rows
from tillroll.analytics import queries, sketches


def test_distinct_customer_estimates_are_within_tolerance_at_every_grain(
    spark, data_dir
):
    exact_counts = fetch_sql_rows(
        data_dir,
        """
        SELECT ['month_region', 'month', 'region', 'all'][grouping(order_month, region) + 1],
               order_month, region, count(*), count(DISTINCT customer_id)
        FROM ($staged_warehouse) WHERE order_date IS NOT NULL
        GROUP BY CUBE (order_month, region) HAVING count(*) > 0
        """,
    )
    rows = queries.approx_unique_customers(spark, data_dir).collect()
    estimates = {row[:4]: row.approx_customers for row in rows}
    assert len(rows) == len(exact_counts)
    for *group, customer_count in exact_counts:
        assert abs(estimates[tuple(group)] - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    monthly_values = fetch_sql_rows(
        data_dir,
        """
        SELECT order_month, list(amount ORDER BY amount) FROM (
            SELECT order_month, order_id, $exact_revenue::DOUBLE AS amount FROM ($staged_warehouse)
            WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
        """,
    )
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    result = {row.month: row for row in rows}
    assert len(result) == len(monthly_values)
    for month, values in monthly_values:
        assert result[month].order_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, result[month][name]) + 1
            max_rank = bisect_right(values, result[month][name])
            tolerance = 0.002 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def assert_heavy_hitters(estimates, exact_counts):
    estimates = dict(estimates.collect())
    total_rows = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.001 * total_rows
            and abs(estimate - exact_counts[key]) <= 0.001 * total_rows
        )


def test_heavy_hitter_customers_are_within_error_bounds(spark, data_dir):
    counts_sql = "SELECT customer_id, count(*) FROM raw_sales WHERE customer_id NOTNULL GROUP BY ALL"
    assert_heavy_hitters(
        queries.approx_heavy_customers(spark, data_dir),
        dict(fetch_sql_rows(data_dir, counts_sql)),
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    bucket = pmod(xxhash64("id"), lit(10_000))
    customer_id = (
        when(bucket < 3_333, "huge")
        .when(bucket < 3_355, "")
        .when(bucket < 3_364, "just too small")
        .when(col("id") < 3_300, "all in one file")
        .otherwise(col("id").cast("string"))
    )
    raw_df = spark.range(1_000_000, numPartitions=9).select(
        customer_id.alias("customer_id")
    )
    exact_counts = raw_df.groupBy("customer_id").count().toArrow().to_pydict()
    assert_heavy_hitters(
        sketches.find_heavy_hitters(raw_df), dict(zip(*exact_counts.values()))
    )


def test_customer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "cast(id % 400000 AS string) AS customer_id",
        "date_add(DATE'2024-01-30', cast(id % 3 AS int)) AS order_date",
        "'North' AS region",
    )
    sketches_df = sketches.build_daily_customer_sketches(sales_df)
    assert sketches_df.agg(F.max(length("customers"))).first()[0] < 17_000
    overall = (
        sketches.estimate_unique_customers(sketches_df).filter("grain = 'all'").first()
    )
    assert abs(overall.approx_customers - 400_000) < 20_000
