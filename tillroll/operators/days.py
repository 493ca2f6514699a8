"""Find and overwrite the order dates in a batch. Every load operates on whole dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array

from tillroll.functions.dates import is_in_dates


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null order date."""
    return lines.filter("order_date IS NOT NULL")


def collect_distinct_dates() -> Column:
    """Aggregate the sorted distinct order dates. Size is bounded by date range, not row count."""
    return sort_array(collect_set("order_date"))


def count_null_dates() -> Column:
    """Return an aggregate that counts the lines with a null order date."""
    return expr("count_if(order_date IS NULL)")


def replace_days(
    existing_df: DataFrame,
    new_df: DataFrame,
    dates: Collection[date],
    column: str = "order_date",
) -> DataFrame:
    """Replace the existing rows for ``dates`` with ``new_df``, keeping rows with a null date."""
    retained_df = existing_df.filter(col(column).isNull() | ~is_in_dates(column, dates))
    return retained_df.union(new_df.select(*existing_df.columns))


def simulate_load(
    existing_df: DataFrame, batch_df: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the table contents after ``batch_df`` overwrites its dates, along with those dates.

    Nothing is written, so a load can be previewed and tested as a dry run.
    """
    dates = batch_df.agg(collect_distinct_dates()).first()[0]
    return replace_days(existing_df, filter_dated_lines(batch_df), dates), dates
