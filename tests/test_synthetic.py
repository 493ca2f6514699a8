"""Synthetic sales data generation."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lower, trim

from tests.compare import assert_same_rows, fetch_sql_rows
from tillroll.operators.cleaning import cleaned_lines
from tillroll.plans import lake_queries
from tillroll.quality.audits import summarize_cleaned_lines, count_raw_defects
from tillroll.runtime.session import session_settings
from tillroll.schemas import RAW_LINE
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.synthetic import (
    ShopConfig,
    generate_sales_like,
    generate_sales,
    inject_defects,
)

NEW_YEAR = date(2024, 1, 1)


def test_generated_sales_are_valid_and_match_shop_config(spark):
    sales_df = generate_sales(spark, 3000, NEW_YEAR, days=366)
    assert sales_df.schema.simpleString() == RAW_LINE.simpleString()
    assert tuple(summarize_cleaned_lines(cleaned_lines(sales_df)).first()) == (
        3000,
        0,
        0,
    )
    products = {name: attributes for name, *attributes in ShopConfig().products}
    for row in sales_df.collect():
        category, min_price, max_price = products[row.product_name]
        assert row.category == category and min_price <= row.unit_price <= max_price
        assert row.order_date.startswith("2024-") and 1 <= row.quantity <= 5


def test_output_depends_on_seed_but_not_partitioning(spark):
    baseline_rows = inject_defects(
        generate_sales(spark, 500, NEW_YEAR, seed=1)
    ).collect()
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert_same_rows(
            inject_defects(generate_sales(spark, 500, NEW_YEAR, seed=1)), baseline_rows
        )
    assert (
        inject_defects(generate_sales(spark, 500, NEW_YEAR, seed=2)).collect()
        != baseline_rows
    )


def test_defects_match_expected_rates_and_cleaning_normalizes_regions(spark):
    sales_df = inject_defects(generate_sales(spark, 100_000, NEW_YEAR))
    lowercase_count = sales_df.filter(col("region") == lower("region")).count()
    counts = (*count_raw_defects(sales_df).first(), lowercase_count)
    assert counts == pytest.approx((100_000, 3000, 1000, 1000, 3000, 5000), rel=0.12)
    assert_same_rows(
        cleaned_lines(sales_df).select("region").distinct(), zip(ShopConfig().regions)
    )


def test_synthetic_sales_match_source_volume_without_leaking_ids(spark, data_dir):
    synthetic_df = lake_queries.lookalike_sales(spark, data_dir)
    volume_sql = """
        SELECT order_date::VARCHAR, product_name, category, count(*)
        FROM ($staged_warehouse) WHERE order_date NOTNULL GROUP BY ALL
    """
    volume_df = synthetic_df.groupBy(
        "order_date", trim("product_name"), "category"
    ).count()
    assert_same_rows(volume_df, fetch_sql_rows(data_dir, volume_sql))

    rows = synthetic_df.collect()
    for column in ("order_id", "customer_id"):
        source_ids = fetch_sql_rows(
            data_dir, f"SELECT {column} FROM warehouse_sales WHERE {column} NOTNULL"
        )
        assert set(source_ids).isdisjoint((row[column],) for row in rows)


@pytest.mark.parametrize("snapshot", ["small_data", "medium_data"])
def test_synthetic_sales_preserve_order_and_customer_group_sizes(
    spark, request, snapshot
):
    source_df = (
        Snapshot(spark, request.getfixturevalue(snapshot))
        .staged()
        .dropna(subset="order_date")
    )

    def get_group_sizes(rows):
        customer_ids = (
            row.customer_id
            for row in rows
            if row.customer_id not in (None, "ANONYMOUS")
        )
        counters = Counter(customer_ids), Counter(row.order_id for row in rows)
        return [sorted(counter.values()) for counter in counters]

    assert get_group_sizes(generate_sales_like(source_df).collect()) == get_group_sizes(
        source_df.collect()
    )
