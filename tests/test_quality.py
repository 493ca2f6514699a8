"""Tests for data quality checks that have no reference SQL, using plain Python as the reference."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_multiset, fetch_sql_rows
from tests.samples import create_raw_df, make_raw_line
from tillroll import schemas
from tillroll.quality import queries
from tillroll.quality.price_outliers import clip_prices
from tillroll.quality.sampling import sample_by_outcome
from tillroll.sources.snapshot import Snapshot


def test_column_profile(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/zone_sales.parquet").to_pydict()
    expected = []
    for field in schemas.LEGACY_ZONE.fields:
        values = columns[field.name]
        dtype = field.dataType.simpleString()
        distinct_values = set(values) - {None}
        numeric_bounds = text_bounds = [None, None]
        if distinct_values and dtype in ("int", "bigint", "double"):
            numeric_bounds = [float(min(distinct_values)), float(max(distinct_values))]
        elif distinct_values:
            text_bounds = [str(min(distinct_values)), str(max(distinct_values))]
            text_bounds = (
                [text.lower() for text in text_bounds]
                if dtype == "boolean"
                else text_bounds
            )
        counts = len(values), values.count(None), len(distinct_values)
        expected.append((field.name, dtype, *counts, *numeric_bounds, *text_bounds))
    assert_same_rows(queries.column_profile(spark, data_dir), expected)


def test_audit_sample_contains_one_percent_of_each_outcome(spark, data_dir):
    sample = to_multiset(queries.audit_sample(spark, data_dir))
    population = to_multiset(
        fetch_sql_rows(
            data_dir,
            """
            WITH raw AS (FROM raw_sales)
            SELECT coalesce(reason, 'clean'), count(*) OVER (PARTITION BY reason),
                   * EXCLUDE (real_date, amount, reason)
            FROM ($judged_lines)
            """,
        )
    )
    assert not sample - population
    sample_counts = Counter(row[0] for row in sample.elements())
    assert sample_counts == {
        outcome: math.ceil(count / 100) for outcome, count, *_ in population
    }


def test_sample_is_independent_of_partitioning_and_row_order(spark, medium_data):
    raw_df = Snapshot(spark, medium_data).table("raw_sales")
    shuffled_df = raw_df.repartition(7).sortWithinPartitions("unit_price")
    assert_same_rows(sample_by_outcome(shuffled_df), sample_by_outcome(raw_df))


def test_duplicate_rows_are_sampled_proportionally(spark):
    lines = [
        make_raw_line(order_id=f"A-{n}", order_date=f"2024-0{2 + n // 10_000}-01")
        for n in range(20_000)
    ]
    sample_df = sample_by_outcome(
        create_raw_df(spark, lines + [make_raw_line()] * 10_000), one_in=20
    )
    counts_by_date = Counter(row.order_date for row in sample_df.collect())
    assert counts_by_date["2024-01-08"] == 500
    assert all(abs(count / 1500 - 1 / 3) < 0.05 for count in counts_by_date.values())


def reference_sigma_clip(prices: Counter) -> tuple:
    """Apply iterative 3-sigma clipping to prices in cents, using exact rational arithmetic."""
    total_count, iterations = prices.total(), 0
    while True:
        mean = Fraction(sum(prices.elements()), prices.total())
        limit = (
            9
            * sum((price - mean) ** 2 * n for price, n in prices.items())
            / prices.total()
        )
        inliers = Counter(
            {price: n for price, n in prices.items() if (price - mean) ** 2 <= limit}
        )
        if inliers == prices:
            inlier_count = inliers.total()
            mean_price = pytest.approx(float(mean / 100), rel=1e-12)
            return (
                inlier_count,
                total_count - inlier_count,
                mean_price,
                min(inliers) / 100,
                max(inliers) / 100,
                iterations,
            )
        prices, iterations = inliers, iterations + 1


def assert_clipped(result_df, prices_by_product):
    expected = {
        name: reference_sigma_clip(Counter(prices))
        for name, prices in prices_by_product.items()
    }
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_price_clipping(spark, data_dir):
    prices = defaultdict(list)
    source_sql = "FROM raw_sales WHERE unit_price > 0 AND product_name NOTNULL"
    for name, price in fetch_sql_rows(
        data_dir, f"SELECT product_name, unit_price {source_sql}"
    ):
        prices[name.strip(" ")].append(round(price * 100))
    assert_clipped(queries.price_outlier_clipping(spark, data_dir), prices)


def test_price_clipping_at_threshold_and_over_multiple_iterations(spark):
    prices = {
        "exactly on the limit": [1999] * 9 + [19990],
        "on the limit from below": [10**13 + 7] * 18 + [3] * 2,
        "just beyond": [1999] * 10 + [2000],
        "constant": [5] * 4,
        "layered": [100] * 40 + [10**power for power in range(3, 9)],
    }
    lines = [
        make_raw_line(product_name=name, unit_price=cents / 100)
        for name, prices_in_cents in prices.items()
        for cents in prices_in_cents
    ]
    assert_clipped(clip_prices(create_raw_df(spark, lines)), prices)
