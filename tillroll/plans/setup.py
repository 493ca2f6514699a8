"""Initialize the warehouse and describe its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillroll.operators.frames import explode_records, union_all
from tillroll.runtime.actions import run_concurrently
from tillroll.sources.catalog import REQUIRED
from tillroll.sources.file_table import FileTable
from tillroll.sources.warehouse import (
    DAILY_SUMMARY_TABLE,
    FACT_TABLE,
    SALES_TABLE,
    Warehouse,
)

_INITIAL_LOAD = "move-in"


def _load_initial_rows(table: FileTable, df: DataFrame) -> None:
    table.finish_interrupted()
    if not table.has_applied(_INITIAL_LOAD):
        table.append(df, name=_INITIAL_LOAD)


def initialize_warehouse(
    warehouse: Warehouse, sales_df: DataFrame, fact_df: DataFrame
) -> None:
    """Create any missing tables and load the existing data. Repeated calls are no-ops."""
    warehouse.create_tables()
    run_concurrently(
        warehouse.spark,
        lambda: _load_initial_rows(warehouse.sales, sales_df),
        lambda: _load_initial_rows(warehouse.fact, fact_df),
    )


def _describe_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    df = warehouse.spark.table(warehouse.name(table_name))
    return df.agg(
        explode_records(
            {
                "table_name": table_name,
                "column_name": field.name,
                "position": position,
                "data_type": field.dataType.simpleString().removesuffix("_ntz"),
                "required": field.metadata.get("comment") == REQUIRED,
                "filled_rows": count(field.name),
            }
            for position, field in enumerate(df.schema.fields, start=1)
        )
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the catalog metadata and non-null count of each column in the three base tables."""
    tables = (SALES_TABLE, FACT_TABLE, DAILY_SUMMARY_TABLE)
    return union_all(_describe_table(warehouse, table_name) for table_name in tables)
