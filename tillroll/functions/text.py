"""String column normalization and CSV parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Placeholder customer ID for order lines with an unknown customer.
ANONYMOUS = "ANONYMOUS"

# Defined as SQL strings because the staging view is stored in the catalog as SQL.
NORMALIZATION_SQL = {
    "customer_id": f"coalesce(customer_id, '{ANONYMOUS}')",
    "product_name": "trim(product_name)",
    "category": "trim(category)",
    "region": "initcap(trim(region))",
}

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def normalize_columns(*columns: str) -> dict[str, Column]:
    """Return normalization expressions for the given columns, for use with ``withColumns``."""
    return {column: expr(NORMALIZATION_SQL[column]) for column in columns}


def is_known_customer() -> Column:
    """Check that the customer is not anonymous; null for a null ``customer_id``."""
    return col("customer_id") != ANONYMOUS


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array, preserving quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
