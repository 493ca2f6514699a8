"""Split raw order lines into valid and rejected rows, and enrich the valid ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, when, year

from tillroll.functions.dates import (
    calendar_columns,
    strict_date,
    time_literal,
    utc_now,
)
from tillroll.functions.money import line_revenue, exceeds_cent_tolerance
from tillroll.functions.rules import (
    MALFORMED_RECORD,
    first_failed_rule,
    passes_validation,
)
from tillroll.functions.text import normalize_columns

# Version recorded on cleaned rows. Bump it when the cleaning output changes.
JOB_VERSION = "v1.0"


def quarantine_reason(raw_df: DataFrame) -> Column:
    """Return the reason a line of ``raw_df`` is quarantined, or null if it is valid."""
    if "corrupt_record" not in raw_df.columns:
        return first_failed_rule()
    return when(col("corrupt_record").isNotNull(), MALFORMED_RECORD).otherwise(
        first_failed_rule()
    )


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation, unchanged, with their ``quarantine_reason``."""
    return raw_df.filter(~passes_validation()).withColumn(
        "quarantine_reason", quarantine_reason(raw_df)
    )


def cleaned_lines(raw_df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Return the lines that pass validation, standardized and enriched.

    Extra columns of ``raw_df``, such as lineage metadata, are preserved. Together with
    ``get_rejected_lines`` this accounts for every input row exactly once.
    """
    valid_df = raw_df.filter(passes_validation()).withColumn(
        "order_date", strict_date("order_date")
    )
    return standardize_lines(valid_df, processed_at).withColumns(
        {
            "revenue_mismatch": exceeds_cent_tolerance("revenue", "revenue_clean"),
            "year": year("order_date"),
            "month": month("order_date"),
        }
    )


def standardize_lines(
    lines: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Normalize text, recompute revenue, and add calendar and audit columns to dated lines."""
    return lines.withColumns(
        {
            "revenue_clean": line_revenue(),
            **normalize_columns("customer_id", "product_name", "region"),
            **calendar_columns("order_date"),
            "processed_at": time_literal(processed_at or utc_now()),
            "job_version": lit(JOB_VERSION),
        }
    )
