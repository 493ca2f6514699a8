"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import total
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import sum_or_zero
from tillroll.runtime.scratch import checkpoint_with_metrics

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Enough counters to keep a frequent-items sketch's error below 0.045% of its row count.
_COUNTERS = 8_192
_SKETCH_SHARDS = 1_024
HEAVY_HITTER_SHARE = 0.0015


def build_daily_customer_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of customers for each day and region."""
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _REGISTER_BITS)
    grouped = filter_dated_lines(staged).groupBy("order_date", "region")
    return grouped.agg(
        count("*").alias("row_count"), customer_sketch.alias("customers")
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate customers by (month, region), month, region and overall."""
    measures = (
        F.sum("row_count").alias("row_count"),
        hll_union_agg("customers").alias("customers"),
    )
    monthly = sketches.groupBy(month_start("order_date").alias("month"), "region").agg(
        *measures
    )
    grain = get(
        lit(["month_region", "month", "region", "all"]), grouping_id().cast("int")
    )
    return (
        monthly.cube("month", "region")
        .agg(grain.alias("grain"), *measures)
        .select(
            "grain",
            "month",
            "region",
            "row_count",
            hll_sketch_estimate("customers").alias("approx_customers"),
        )
    )


def order_value_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of order totals. Values are not interpolated."""
    orders = (
        staged.dropna(subset=["order_date", "revenue"])
        .groupBy(month_start("order_date").alias("month"), "order_id")
        .agg(total("revenue").alias("value"))
    )
    percentiles = percentile_approx("value", list(QUANTILES.values()), _RANK_ACCURACY)
    return orders.groupBy("month").agg(
        count("*").alias("order_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(raw_df: DataFrame) -> DataFrame:
    """Find customers with a large share of all rows, in one scan that shuffles only sketches.

    Returns every customer above 0.2% of the rows and none below 0.1%. Sketches are merged in
    shards so that no single task has to merge all of them.
    """
    shards, total_rows = checkpoint_with_metrics(
        raw_df.dropna(subset="customer_id")
        .groupBy(pmod(spark_partition_id(), lit(_SKETCH_SHARDS)).alias("shard"))
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k(customer_id, {_COUNTERS}, {_COUNTERS})").alias(
                "frequent"
            ),
        ),
        sum_or_zero("lines"),
    )
    return (
        shards.select(inline("frequent"))
        .groupBy(col("item").alias("customer_id"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(col("approx_rows") > total_rows * HEAVY_HITTER_SHARE)
    )
