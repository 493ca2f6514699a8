"""Landing area reports: misfiled rows, late-arriving data and changes between re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    lag,
    least,
    regexp_extract,
)

from tillroll.functions.dates import month_start, strict_date
from tillroll.operators.frames import explode_records
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.operators.uploads import ARRIVAL_ORDER
from tillroll.schemas import RAW_COLUMNS

_MONTH_FOLDER_PATTERN = r"^sales/year=([0-9]{4})/month=([0-9]{1,2})/"


def _count_by_upload_and_date(raw_df: DataFrame) -> DataFrame:
    """Count rows per upload and order date, aggregating before date parsing and upload joins."""
    counts_df = raw_df.groupBy("upload_id", "order_date").count()
    return counts_df.withColumn("order_date", strict_date("order_date"))


def summarize_landing_folders(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Summarize landing folders by order month. A single-folder load misses ``misfiled`` rows."""
    year, month = (
        regexp_extract("object_key", _MONTH_FOLDER_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    folder_stats_df = (
        _count_by_upload_and_date(raw_df)
        .join(uploads_df, "upload_id", "left")
        .groupBy(
            year.alias("landing_year"),
            month.alias("landing_month"),
            month_start("order_date").alias("order_month"),
        )
        .agg(
            count_distinct("upload_id").alias("upload_count"),
            F.sum("count").alias("row_count"),
        )
    )
    year_mismatch = F.year("order_month") != col("landing_year")
    month_mismatch = F.month("order_month") != col("landing_month")
    return folder_stats_df.withColumn("misfiled", year_mismatch | month_mismatch)


def compute_arrival_lags(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Return the row count and cumulative share of rows for each order-to-upload lag in days."""
    lag_days = datediff(col("uploaded_at").cast("date"), "order_date")
    lags_df = (
        _count_by_upload_and_date(raw_df)
        .dropna(subset="order_date")
        .join(uploads_df, "upload_id")
        .groupBy(lag_days.alias("lag_days"))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("upload_id").alias("upload_count"),
            count_distinct("order_date").alias("date_count"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per lag value.
    lag_window = Window.orderBy("lag_days")
    total_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("row_count").over(lag_window) / F.sum("row_count").over(
        total_window
    )
    return lags_df.withColumn("arrived_share", cumulative_share)


def diff_reuploads(raw_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Compare each upload with the previous upload of the same file, as multisets of rows.

    Only rows from re-uploaded files are shuffled, and duplicates are aggregated map-side first.
    """
    file_window = Window.partitionBy("object_key").orderBy(*ARRIVAL_ORDER)
    previous_upload_id = lag("upload_id").over(file_window).alias("previous_upload_id")
    pairs_df = uploads_df.select("upload_id", previous_upload_id, "object_key").dropna()
    pair_members_df = pairs_df.select(
        col("upload_id").alias("pair"),
        explode_records(
            [
                {"upload_id": col("previous_upload_id"), "is_now": False},
                {"upload_id": col("upload_id"), "is_now": True},
            ]
        ),
    )
    row_counts_df = (
        join_lookup(raw_df, build_lookup(pair_members_df), ["upload_id"])
        .groupBy("pair", *RAW_COLUMNS)
        .agg(count_if(~col("is_now")).alias("before"), count_if("is_now").alias("now"))
    )
    unchanged_count = least("before", "now")
    changes_df = row_counts_df.groupBy(col("pair").alias("upload_id")).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(col("now") - unchanged_count).alias("added_rows"),
        F.sum(col("before") - unchanged_count).alias("removed_rows"),
    )
    return pairs_df.join(changes_df, "upload_id", "left").fillna(0)
