"""Detect mistyped prices with iterative three-sigma clipping per product."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from tillroll.functions.integers import ceil_div, trunc_div
from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import normalize_columns
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_lookup, build_lookup_with_metrics
from tillroll.runtime.scratch import pin

MAX_STDDEVS = 3


def _to_decimal(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def _moments(price_counts_df: DataFrame) -> DataFrame:
    weighted_cents = _to_decimal("cents") * col("rows")
    return price_counts_df.groupBy("product_name").agg(
        F.sum("rows").alias("kept_rows"),
        F.sum(weighted_cents).alias("total"),
        F.sum(weighted_cents * col("cents")).alias("squares"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )


def _is_outlier(cents_column: str) -> Column:
    """Check whether a price is strictly outside the bounds derived from a ``_moments`` row.

    Exact arithmetic is required: with nine equal prices, a different tenth price falls exactly on
    the bound. Given k standard deviations, n prices summing to m * n + r, a deviation d from m,
    and the sum q of squared deviations from m, the test is

        (k * k + 1) * r * r > n * (k * k * q - n * d * d + 2 * d * r)

    Ceiling division by n keeps every term within 38 digits of precision.
    """
    n = _to_decimal("kept_rows")
    k_squared = MAX_STDDEVS**2
    m = _to_decimal(trunc_div(col("total"), n))
    r = col("total") % n
    d = col(cents_column) - m
    q = col("squares") - m * (col("total") + r)
    return ceil_div((k_squared + 1) * r * r, n) > k_squared * q - n * d * d + 2 * d * r


def clip_prices(raw_df: DataFrame) -> DataFrame:
    """Remove price outliers until convergence and summarize the remaining prices per product.

    The input is scanned once and aggregated to counts per product and price. Retained prices always
    form a contiguous range, so each iteration is a single aggregation over those counts, limited to
    products whose minimum or maximum price is still an outlier.
    """
    priced_df = raw_df.withColumns(normalize_columns("product_name")).dropna(
        subset="product_name"
    )
    priced_df = priced_df.filter(col("unit_price") > 0)
    price_counts = priced_df.groupBy(
        "product_name", to_cents("unit_price").cast("bigint").alias("cents")
    )
    price_counts = pin(price_counts.agg(F.count("*").alias("rows")))

    has_outliers = _is_outlier("low") | _is_outlier("high")
    is_inlier = expr("cents BETWEEN low AND high") & ~_is_outlier("cents")
    iteration_dfs, remaining_df = [], price_counts
    for iteration in count():
        moments_df = _moments(remaining_df).withColumn("is_open", has_outliers)
        moments_lookup, any_outliers = build_lookup_with_metrics(
            moments_df, bool_or("is_open")
        )
        iteration_dfs.append(moments_lookup.rows.withColumn("rounds", lit(iteration)))
        if not any_outliers:
            break
        unconverged_lookup = moments_lookup.narrowed(lambda df: df.filter("is_open"))
        remaining_df = join_lookup(
            price_counts, unconverged_lookup, ["product_name"]
        ).filter(is_inlier)

    # The price range only narrows, so a product's final iteration has its lowest row count.
    inlier_count = F.min("kept_rows")
    inlier_total_cents = F.min("total").cast("double")
    return (
        union_all(iteration_dfs)
        .groupBy("product_name")
        .agg(
            inlier_count.alias("kept_rows"),
            (F.max("kept_rows") - inlier_count).alias("outlier_rows"),
            from_cents(inlier_total_cents / inlier_count).alias("mean_price"),
            from_cents(F.max("low")).alias("low_price"),
            from_cents(F.min("high")).alias("high_price"),
            F.max("rounds").alias("rounds"),
        )
    )
