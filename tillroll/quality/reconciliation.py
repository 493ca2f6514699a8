"""Load checks: source-to-target reconciliation and daily volume anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    weekday,
    when,
)

from tillroll.functions.dates import is_in_dates
from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.days import filter_dated_lines
from tillroll.operators.frames import sum_or_zero
from tillroll.operators.joins import null_safe_join
from tillroll.operators.sequencing import fill_missing_dates
from tillroll.runtime.scratch import checkpoint_with_metrics
from tillroll.schemas import ORDER_COLUMNS

# A daily row count is anomalous outside these multiples of its baseline.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def _compare_days(revenue_column: str, **tables: DataFrame) -> DataFrame:
    """Compare two tables by date, matching rows one-to-one. Keyword names label the output.

    Daily totals are computed first from just two columns. Full rows are then shuffled only for
    dates present in both tables, which avoids shuffling a long history that exists on one side.
    """
    (left_name, left_df), (right_name, right_df) = tables.items()
    compare_columns = (*ORDER_COLUMNS, revenue_column)
    combined_df = left_df.select(*compare_columns, lit(left_name).alias("side")).union(
        right_df.select(*compare_columns, lit(right_name))
    )

    def count_rows(side: str) -> Column:
        return count_if(col("side") == side)

    def sum_revenue(side: str) -> Column:
        return from_cents(
            sum_or_zero(when(col("side") == side, to_cents(revenue_column)))
        )

    daily_df = combined_df.groupBy("order_date").agg(
        *(count_rows(side).alias(f"{side}_rows") for side in tables),
        *(sum_revenue(side).alias(f"{side}_revenue") for side in tables),
    )
    left_count = col(f"{left_name}_rows")
    right_count = col(f"{right_name}_rows")
    is_shared = (left_count > 0) & (right_count > 0)
    daily_df, shared_dates = checkpoint_with_metrics(
        daily_df, collect_set(when(is_shared, col("order_date")))
    )
    matches_df = (
        combined_df.filter(
            is_in_dates("order_date", shared_dates) | col("order_date").isNull()
        )
        .groupBy(*compare_columns)
        .agg(least(count_rows(left_name), count_rows(right_name)).alias("pairs"))
        .groupBy("order_date")
        .agg(F.sum("pairs").alias("matched"))
    )

    matched_count = coalesce("matched", lit(0))
    status = (
        when(right_count == 0, f"{left_name}_only")
        .when(left_count == 0, f"{right_name}_only")
        .when(greatest(left_count, right_count) == matched_count, "equal")
        .otherwise("different")
    )
    return null_safe_join(daily_df, matches_df, ["order_date"], "left").select(
        *daily_df.columns,
        (left_count - matched_count).alias(f"unmatched_{left_name}"),
        (right_count - matched_count).alias(f"unmatched_{right_name}"),
        status.alias("status"),
    )


def reconcile_zone_with_warehouse(zone_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return daily row counts, revenue and unmatched counts for the zone and the sales table."""
    return _compare_days("revenue_clean", zone=zone_df, warehouse=sales)


def reconcile_facts_with_staging(fact_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return daily row counts, revenue and unmatched counts for facts and dated staging rows."""
    return _compare_days("revenue", fact=fact_df, staging=filter_dated_lines(staged_df))


def volume_anomalies(sales: DataFrame) -> DataFrame:
    """Classify daily row counts against the same-weekday median of the previous four weeks."""
    daily_counts_df = (
        filter_dated_lines(sales)
        .groupBy("order_date")
        .agg(count("*").alias("row_count"))
    )
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy("order_date")
    prior_counts = sort_array(
        collect_list("row_count").over(weekday_window.rowsBetween(-4, -1))
    )
    median = when(
        size(prior_counts) == 4, (get(prior_counts, 1) + get(prior_counts, 2)) / 2
    )

    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "unrated")
        .when(row_count > HIGH_VOLUME_RATIO * baseline, "high")
        .when(row_count < LOW_VOLUME_RATIO * baseline, "low")
        .otherwise("normal")
    )
    all_dates_df = fill_missing_dates(daily_counts_df, "order_date")
    return all_dates_df.withColumn("baseline", median).withColumn("status", status)
