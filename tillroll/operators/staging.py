"""The staging layer: the sellable warehouse lines that feed every mart and report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillroll.functions.text import NORMALIZATION_SQL
from tillroll.schemas import SALES

# Stricter than validation: a zero-price line is valid, but it does not count as a sale.
_SELLABLE_PREDICATE = "order_id IS NOT NULL AND unit_price > 0 AND quantity > 0"

_EXCLUDED_COLUMNS = ("day", "revenue_mismatch")
_COLUMN_RENAMES = {"revenue_clean": "revenue"}

_PROJECTION = tuple(
    f"{NORMALIZATION_SQL.get(name, name)} AS {_COLUMN_RENAMES.get(name, name)}"
    for name in SALES.names
    if name not in _EXCLUDED_COLUMNS
)


def is_sellable() -> Column:
    """Return whether a row of the sales table counts as a sale."""
    return expr(_SELLABLE_PREDICATE)


def stage_sales(sales: DataFrame) -> DataFrame:
    """Return the sellable sales rows, with normalized text and a single ``revenue`` column."""
    return sales.filter(is_sellable()).selectExpr(*_PROJECTION)


def staging_sql(sales_table: str) -> str:
    """Return the SQL equivalent of ``stage_sales``, for a view over ``sales_table``."""
    return f"SELECT {', '.join(_PROJECTION)} FROM {sales_table} WHERE {_SELLABLE_PREDICATE}"
