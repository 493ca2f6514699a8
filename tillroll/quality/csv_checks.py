"""Schema drift detection for landed CSV files with arbitrary headers.

Both checks take one row per CSV line, with ``file_key``, ``line_text`` and ``line_no`` for ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import DataType

from tillroll.functions.text import split_csv_line, unquote
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.schemas import DOUBLE, INT, RAW_COLUMNS, RAW_LINE

# Ordered from narrowest to widest: each type can represent values of the preceding types.
INFERRED_TYPES = ("empty", "integer", "double", "string")
_EMPTY, _INTEGER, _DOUBLE, _STRING = range(len(INFERRED_TYPES))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    non_empty_line_no = when(col("line_text") != "", col("line_no"))
    return lines_df.groupBy("file_key").agg(
        min_by("line_text", non_empty_line_no).alias("header"),
        F.min(non_empty_line_no).alias("header_no"),
        greatest(count(non_empty_line_no) - 1, lit(0)).alias("data_lines"),
    )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's first non-empty line with the expected columns, ignoring case."""
    actual = split(lower("header"), ",")
    expected = lit(list(RAW_COLUMNS))
    status = (
        when(col("header").isNull(), "no_header")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )
    missing = coalesce(array_except(expected, actual), expected)
    extra = F.filter(actual, lambda name: ~array_contains(expected, name))
    return _extract_headers(lines_df).select(
        "file_key",
        status.alias("status"),
        concat_ws(",", missing).alias("missing_columns"),
        concat_ws(",", extra).alias("extra_columns"),
        "data_lines",
    )


def _narrowest_type(value: Column) -> Column:
    return (
        when(value == "", _EMPTY)
        .when(~value.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), _STRING)
        .when(value.contains("."), _DOUBLE)
        .otherwise(_INTEGER)
    )


def _declared_type(column_name: Column) -> Column:
    def is_declared_as(data_type: DataType) -> Column:
        names = [field.name for field in RAW_LINE.fields if field.dataType == data_type]
        return lower(column_name).isin(names)

    return (
        when(is_declared_as(INT), _INTEGER)
        .when(is_declared_as(DOUBLE), _DOUBLE)
        .otherwise(_STRING)
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all lines whose field count matches the header.

    ``fits`` is false if a column contains values that are incompatible with its declared type.
    """
    column_names = split_csv_line(col("header"))
    fields = col("fields")
    header_lookup = build_lookup(
        _extract_headers(lines_df).withColumn("width", array_size(column_names))
    )
    values_df = (
        join_lookup(lines_df, header_lookup, ["file_key"])
        .filter("line_text != '' AND line_no > header_no")
        .withColumn("fields", split_csv_line(col("line_text")))
        .select(
            "file_key", posexplode_outer(when(size(fields) == col("width"), fields))
        )
        .select("file_key", "pos", unquote(col("col")).alias("value"))
    )
    type_stats_df = values_df.groupBy("file_key", "pos").agg(
        count_if(col("value") != "").alias("value_count"),
        F.max(_narrowest_type(col("value"))).alias("widest"),
    )
    columns_df = header_lookup.rows.select("file_key", posexplode(column_names))
    columns_df = columns_df.withColumn("column_name", unquote(col("col")))
    return (
        columns_df.join(type_stats_df, ["file_key", "pos"], "left")
        .fillna({"value_count": 0, "widest": _EMPTY})
        .select(
            "file_key",
            (col("pos") + 1).alias("position"),
            "column_name",
            "value_count",
            get(lit(list(INFERRED_TYPES)), "widest").alias("inferred_type"),
            (col("widest") <= _declared_type(col("column_name"))).alias("fits"),
        )
    )
