"""Checks for warehouse constraints that file-based storage cannot enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_if,
    length,
    octet_length,
    rint,
    when,
)

from tillroll.functions.dates import calendar_columns
from tillroll.functions.money import line_revenue
from tillroll.operators.frames import explode_records, sum_or_zero
from tillroll.operators.joins import build_lookup, join_lookup

log = logging.getLogger(__name__)


def report_check(name: str, violations_df: DataFrame) -> bool:
    """Log and return whether a check passed, meaning that ``violations_df`` is empty."""
    passed = violations_df.isEmpty()
    if passed:
        log.info("check passed: %s", name)
    else:
        log.error("check failed: %s", name)
    return passed


def run_not_null_tests(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Check columns for nulls in a single pass and return one result row per column."""
    counts_df = df.agg(
        count("*").alias("_rows"), *(count(column).alias(column) for column in columns)
    )
    return counts_df.select(
        explode_records(
            {
                "table_name": table_name,
                "column_name": column,
                "checked_rows": col("_rows"),
                "failures": col("_rows") - col(column),
                "passed": col("_rows") == col(column),
            }
            for column in columns
        )
    )


def count_key_violations(df: DataFrame, key_columns: Sequence[str]) -> tuple[int, int]:
    """Count the distinct keys that are duplicated and those that contain a null."""
    has_null = reduce(or_, (col(column).isNull() for column in key_columns))
    key_counts_df = df.groupBy(*key_columns).count()
    return tuple(
        key_counts_df.agg(count_if(col("count") > 1), count_if(has_null)).first()
    )


def count_distinct_integers(df: DataFrame, column: str) -> int:
    """Return the exact distinct count of an integer column with a dense value range.

    Shuffles bitmaps with one bit per value instead of the values themselves.
    """
    bitmap = bitmap_construct_agg(bitmap_bit_position(column))
    buckets_df = df.groupBy(bitmap_bucket_number(column)).agg(
        bitmap_count(bitmap).alias("bits")
    )
    return buckets_df.agg(sum_or_zero("bits")).first()[0]


def find_rows_missing_required(sales_df: DataFrame) -> DataFrame:
    """Return sales rows with nulls in required fact columns, labelled with the missing column."""
    id_is_null = col("order_id").isNull()
    date_is_null = col("order_date").isNull()
    violation = (
        when(id_is_null & date_is_null, "both")
        .when(id_is_null, "order_id")
        .otherwise("order_date")
    )
    return sales_df.filter(id_is_null | date_is_null).select(
        violation.alias("violation"), "*"
    )


def find_duplicate_sale_keys(fact_df: DataFrame) -> DataFrame:
    """Find duplicate ``sale_key`` values. Multiple versions mean different sales share a key.

    Only the key column is shuffled to find duplicates; full rows are compared for those keys only.
    """
    duplicate_keys_df = (
        fact_df.groupBy("sale_key").count().filter(col("count") > 1).drop("count")
    )
    versions_df = (
        join_lookup(fact_df, build_lookup(duplicate_keys_df), how="left_semi")
        .groupBy(fact_df.columns)
        .count()
    )
    return versions_df.groupBy("sale_key").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def check_text_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Check string columns against their maximum lengths, in characters and in UTF-8 bytes.

    Databases differ in which unit they use for length limits.
    """
    metrics = {}
    for column, max_length in max_lengths.items():
        char_length = length(column)
        byte_length = octet_length(column)
        metrics[column] = {
            "longest_chars": F.max(char_length),
            "longest_bytes": F.max(byte_length),
            "over_chars": count_if(char_length > max_length),
            "over_bytes": count_if(byte_length > max_length),
        }
    return df.agg(
        explode_records(
            {"column_name": column, "max_allowed": max_length, **metrics[column]}
            for column, max_length in max_lengths.items()
        )
    )


def check_derived_columns(sales_df: DataFrame) -> DataFrame:
    """Count rows whose calendar columns or revenue differ from recomputed values, by job version."""
    calendar_exprs = calendar_columns("order_date").items()
    calendar_mismatch = reduce(
        or_, (~col(name).eqNullSafe(expected) for name, expected in calendar_exprs)
    )
    revenue_matches = rint(col("revenue_clean") * 100).eqNullSafe(
        rint(line_revenue() * 100)
    )
    return sales_df.groupBy("job_version").agg(
        count("*").alias("row_count"),
        count_if(calendar_mismatch).alias("wrong_calendar"),
        count_if(~revenue_matches).alias("wrong_revenue"),
    )
