"""Data quality metrics for raw and cleaned sales rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from tillroll.functions.dates import month_start, time_literal
from tillroll.functions.money import from_cents, to_cents, total
from tillroll.functions.rules import VALIDATION_RULES, first_failed_rule
from tillroll.functions.text import ANONYMOUS, normalize_columns
from tillroll.operators.frames import sum_or_zero


def count_raw_defects(raw_df: DataFrame) -> DataFrame:
    """Return one row of counts for known raw data defects. An input row may have several."""
    return raw_df.agg(
        count("*").alias("total_rows"),
        count_if(col("customer_id").isNull()).alias("null_customers"),
        count_if(col("unit_price") < 0).alias("negative_prices"),
        count_if(col("quantity") == 0).alias("zero_quantities"),
        count_if(col("product_name").startswith(" ")).alias("leading_space_names"),
    )


def summarize_cleaned_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with counts of cleaned rows, anonymous rows and revenue mismatches."""
    return cleaned_df.agg(
        count("*").alias("final_rows"),
        count_if(col("customer_id") == ANONYMOUS).alias("anonymous_rows"),
        count_if("revenue_mismatch").alias("mismatch_rows"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences of each non-null value in a column, most frequent first."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    )
    return counts_df.orderBy(desc("row_count"))


def month_folders(cleaned_df: DataFrame) -> DataFrame:
    """Count cleaned rows, distinct dates and uploads for each target month partition in the zone."""
    daily_counts_df = cleaned_df.groupBy(
        "year", "month", "order_date", "upload_id"
    ).count()
    return daily_counts_df.groupBy("year", "month").agg(
        F.sum("count").alias("row_count"),
        count_distinct("order_date").alias("date_count"),
        count_distinct("upload_id").alias("upload_count"),
    )


def compute_daily_totals(
    df: DataFrame, run_time: datetime, per: Sequence[str] = ()
) -> DataFrame:
    """Return daily row counts and revenue. ``new_rows`` counts rows processed at ``run_time``."""
    return df.groupBy(*per, "order_date").agg(
        count("*").alias("row_count"),
        count_if(col("processed_at") == time_literal(run_time)).alias("new_rows"),
        total("revenue_clean").alias("revenue"),
    )


def count_validation_outcomes(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Count rows by validation outcome per upload, including empty or unlisted uploads.

    ``zero_price_rows`` are reported separately because they pass validation but staging drops them.
    """
    is_zero_price = (col("unit_price") == 0).alias("is_free")
    counts_df = raw_df.groupBy(
        "upload_id", first_failed_rule().alias("reason"), is_zero_price
    ).count()

    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    reason = col("reason")
    return (
        counts_df.unionByName(
            uploads_df.select("upload_id", "object_key"), allowMissingColumns=True
        )
        .groupBy("upload_id")
        .agg(
            F.max("object_key").alias("object_key"),
            sum_or_zero("count").alias("raw_rows"),
            *(count_where(reason == rule).alias(rule) for rule in VALIDATION_RULES),
            count_where(reason.isNotNull()).alias("quarantined_rows"),
            count_where(reason.isNull()).alias("clean_rows"),
            count_where(reason.isNull() & col("is_free")).alias("zero_price_rows"),
        )
    )


def summarize_revenue_mismatches(cleaned_df: DataFrame) -> DataFrame:
    """Summarize differences between source and recomputed revenue by month and category."""
    diff_cents = when(
        col("revenue_mismatch"), to_cents("revenue") - to_cents("revenue_clean")
    )
    return (
        cleaned_df.withColumns({**normalize_columns("category"), "excess": diff_cents})
        .groupBy(month_start("order_date").alias("month"), "category")
        .agg(
            count("*").alias("row_count"),
            count_if(col("revenue_mismatch").isNull()).alias("unchecked_rows"),
            count("excess").alias("mismatch_rows"),
            from_cents(F.sum(greatest("excess", lit(0)))).alias("overstated"),
            from_cents(F.sum(greatest(-col("excess"), lit(0)))).alias("understated"),
        )
    )
