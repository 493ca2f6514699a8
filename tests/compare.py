"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from tillroll.sources.snapshot import TABLES
from tillroll.statements import expand_sql_fragments

# Ratios and fitted values are compared with a floating-point tolerance. All other columns,
# including monetary amounts, must match exactly.
UNROUNDED_COLUMNS = {
    "base_units",
    "cumulative_per_customer",
    "ratio_to_last_month",
    "ratio_to_last_year",
    "residual_sd",
    "units_per_point",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, like {sorted(unexpected, key=repr)[:3]};"
        f" {len(missing)} missing rows, like {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same snapshot."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()

    approx_mask = [name in UNROUNDED_COLUMNS for name in result.columns]

    def exact_key(row: tuple) -> tuple:
        return tuple(
            value is None if is_approx else value
            for value, is_approx in zip(row, approx_mask)
        )

    actual = result.collect()
    assert_same_rows(map(exact_key, actual), map(exact_key, expected))
    expected_by_key = {exact_key(row): row for row in expected}
    for row in actual:
        for value, expected_value, is_approx in zip(
            row, expected_by_key[exact_key(row)], approx_mask
        ):
            if is_approx and value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), row


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Expand the library's shared SQL fragments, run the query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql_fragments(sql)).fetchall()
