"""Register existing directories in Spark's catalog. Dropping a table leaves its files intact."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import TillrollError

# Spark's file-based tables do not support NOT NULL, so this column comment records the constraint.
REQUIRED = "required"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, path: str) -> None:
    """Create a schema if it does not exist.

    Raise if it exists at another location, since its tables belong to someone else.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(path)}")
    location = spark.catalog.getDatabase(name).locationUri
    if path not in (location, unquote(location)):
        raise TillrollError(
            f"the schema {name} lies at {location}; choose another catalog prefix"
        )


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    required: Sequence[str] = (),
) -> None:
    """Create an external Parquet table if it does not exist.

    Without ``partition_by``, files are read recursively and no partition columns are inferred.
    """
    column_defs = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}"
        + (f" COMMENT '{REQUIRED}'" if field.name in required else "")
        for field in schema.fields
    )
    layout_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup 'true')"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({column_defs}) USING parquet {layout_clause}"
        f" LOCATION {_quote_literal(path)}"
    )


def create_dated_view(
    spark: SparkSession,
    name: str,
    table: str,
    columns: Sequence[str],
    months: Sequence[int],
    required: Sequence[str] = (),
    excluded_files: Sequence[str] = (),
) -> None:
    """Create or replace a view over the given ``months`` and the undated rows of a table
    partitioned by ``order_month``, in a single catalog update.

    Spark cannot derive the partition from a filter on ``order_date``, so the view joins a calendar
    of the months' dates. The filter is pushed down to the calendar, and dynamic partition pruning
    skips the other months. The calendar is broadcast, as it has at most 31 rows per month.
    """
    column_defs = ", ".join(
        f"{c} COMMENT '{REQUIRED}'" if c in required else c for c in columns
    )
    files = ", ".join(map(_quote_literal, excluded_files))
    file_filter = (
        f"substring_index(_metadata.file_path, '/', -2) NOT IN ({files})"
        if files
        else "true"
    )
    undated_columns = ", ".join(
        "date(NULL)" if c == "order_date" else c for c in columns
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {name} ({column_defs}) AS
        SELECT /*+ BROADCAST(calendar) */ {", ".join(columns)}
        FROM (SELECT * FROM {table} WHERE {file_filter}) AS stored
        JOIN (
            SELECT order_month, explode(sequence(first_day, last_day(first_day))) AS order_date
            FROM (
                SELECT col AS order_month, make_date(int(col div 100), col % 100, 1) AS first_day
                FROM explode(CAST(array({", ".join(map(str, months))}) AS array<int>))
            )
        ) AS calendar USING (order_month, order_date)
        UNION ALL
        SELECT {undated_columns} FROM {table} WHERE order_month IS NULL AND {file_filter}
        """)


def register_partitions(spark: SparkSession, name: str) -> None:
    """Sync a table's partition metadata with the directories in storage."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def set_table_location(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Point a table at ``path`` in a single catalog update, creating the table if needed.

    The data at the new location must have the same columns.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")
    else:
        create_table(spark, name, path, schema)
