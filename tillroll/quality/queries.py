"""Named queries that run data quality audits and checks against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import cleaned_lines
from tillroll.quality import (
    arrivals,
    audits,
    constraints,
    csv_checks,
    profile,
    reconciliation,
)
from tillroll.quality.price_outliers import clip_prices
from tillroll.quality.sampling import sample_by_outcome
from tillroll.quality.spellings import spelling_variants
from tillroll.runtime.scratch import pin
from tillroll.schemas import ORDER_COLUMNS, TEXT_WIDTHS
from tillroll.sources.snapshot import Snapshot

PREVIEW_ROWS = 8


def _load_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_lines(Snapshot(spark, data_dir).table("raw_sales"))


def _load_raw_and_uploads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.table("raw_sales"), snapshot.table("uploads")


def raw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with each known defect before cleaning.

    Returns one row as an initial check on a delivery: null customers, negative prices, zero
    quantities and product names with leading spaces.
    """
    return audits.count_raw_defects(Snapshot(spark, data_dir).table("raw_sales"))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows, anonymous rows and revenue mismatches of more than one cent."""
    return audits.summarize_cleaned_lines(_load_cleaned_lines(spark, data_dir))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows per region, descending. Rare values reveal unnormalized spellings."""
    return audits.value_counts(_load_cleaned_lines(spark, data_dir), "region")


def processed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the month partitions that cleaning would write to the zone, as a dry run.

    A month with few rows from many uploads indicates late-arriving data or mistyped dates.
    """
    return audits.month_folders(_load_cleaned_lines(spark, data_dir))


def gate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined rows per upload, broken down by failed validation rule.

    The counts sum to the upload's row count, confirming that no rows are silently dropped.
    """
    return audits.count_validation_outcomes(*_load_raw_and_uploads(spark, data_dir))


def revenue_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overstated and understated source revenue by month and category.

    The marts use recomputed revenue, so this explains why they differ from the shops' own totals.
    """
    return audits.summarize_revenue_mismatches(_load_cleaned_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1% sample of raw rows, stratified by validation outcome, for manual review.

    The sample is deterministic and includes at least one row for every outcome that occurs.
    """
    return sample_by_outcome(Snapshot(spark, data_dir).table("raw_sales"))


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's normal price range and the number of raw prices outside it.

    A price with a misplaced decimal point passes validation but appears here as an outlier.
    """
    return clip_prices(Snapshot(spark, data_dir).table("raw_sales"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, null count, exact distinct count and range of each zone column."""
    return profile.profile_columns(Snapshot(spark, data_dir).table("zone_sales"))


def zone_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of the zone, in an order independent of the storage layout."""
    detail_columns = (
        "region",
        "product_name",
        "revenue_clean",
        "year",
        "month",
        "processed_at_ns",
    )
    preview_df = (
        Snapshot(spark, data_dir)
        .table("zone_sales")
        .select("order_id", "order_date", *detail_columns)
    )
    return profile.first_rows(
        preview_df, ("order_date", "order_id", *detail_columns), PREVIEW_ROWS
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed file's header with the expected columns.

    The cleaning job rejects any file that is not ``ok``, unless a byte order mark is the only
    difference. The result shows what the sender needs to fix.
    """
    return csv_checks.check_headers(Snapshot(spark, data_dir).table("csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values.

    Detects type drift under an unchanged header, such as numbers exported as ``2.0`` or ``10%``.
    """
    return csv_checks.infer_types(Snapshot(spark, data_dir).table("csv_lines"))


def landing_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order months present in each monthly landing folder.

    Folders are partitioned by upload time, so reading only one month's folder misses backdated rows.
    """
    return arrivals.summarize_landing_folders(*_load_raw_and_uploads(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of order-to-upload lag in days.

    ``arrived_share`` indicates how long daily metrics should be treated as provisional.
    """
    return arrivals.compute_arrival_lags(*_load_raw_and_uploads(spark, data_dir))


def reupload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows for each re-upload of a file.

    A re-upload replaces the previous version, so one that only removes rows may be truncated.
    """
    return arrivals.diff_reuploads(*_load_raw_and_uploads(spark, data_dir))


def zone_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the zone with the warehouse by order date.

    Detects dates that were never loaded, loaded twice or modified after loading.
    """
    snapshot = Snapshot(spark, data_dir)
    zone_df = snapshot.table("zone_sales")
    sales_df = snapshot.table("warehouse_sales")
    return reconciliation.reconcile_zone_with_warehouse(zone_df, sales_df)


def fact_staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with staging by order date.

    Reloading a date assigns new keys to its fact rows, so prefer reloading only dates that differ.
    """
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.reconcile_facts_with_staging(
        snapshot.table("fact_history"), snapshot.staged()
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the warehouse row count for each calendar day as missing, low, normal or high.

    The baseline is the same weekday in previous weeks, so weekly seasonality raises no false alerts.
    """
    return reconciliation.volume_anomalies(
        Snapshot(spark, data_dir).table("warehouse_sales")
    )


def dq_fact_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows missing the order ID or order date that the fact table requires.

    The check is logged as failed if any are found.
    """
    violations_df = constraints.find_rows_missing_required(
        Snapshot(spark, data_dir).table("warehouse_sales")
    )
    constraints.report_check("required fact columns", violations_df)
    return violations_df.select("violation", *ORDER_COLUMNS, "job_version")


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sale keys in the fact table, which would cause fan-out in joins on the key.

    The check is logged as failed if any are found.
    """
    duplicate_keys_df = pin(
        constraints.find_duplicate_sale_keys(
            Snapshot(spark, data_dir).table("fact_history")
        )
    )
    constraints.report_check("unique sale keys", duplicate_keys_df)
    return duplicate_keys_df


def dq_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cleaned strings against the warehouse's column length limits.

    Parquet accepts strings of any length, but one oversized value fails a load into a SQL database.
    """
    return constraints.check_text_lengths(
        _load_cleaned_lines(spark, data_dir), TEXT_WIDTHS
    )


def dq_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with incorrect calendar columns or revenue for each job version.

    Identifies the versions whose output needs reprocessing.
    """
    return constraints.check_derived_columns(
        Snapshot(spark, data_dir).table("warehouse_sales")
    )


def dq_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of product names, categories, regions and payment modes.

    The marts aggregate each variant separately, so these values should be corrected at the source.
    """
    return spelling_variants(Snapshot(spark, data_dir).staged())
