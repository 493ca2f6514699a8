"""Detect spelling variants that remain after staging and produce separate rows in the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, first, lower, regexp_replace, trim

NAME_COLUMNS = ("product_name", "category", "region", "payment_mode")

# One or more spaces, tabs, line breaks or non-breaking spaces.
_WHITESPACE_PATTERN = "[ \t\r\n\xa0]+"


def spelling_variants(
    staged: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return values that differ from their most frequent spelling only in case or whitespace.

    All columns are counted in a single scan. Spellings are then compared once per distinct value.
    """
    spelling_counts_df = (
        staged.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    normalized = lower(trim(regexp_replace("spelling", _WHITESPACE_PATTERN, " ")))
    variant_window = Window.partitionBy("column_name", normalized).orderBy(
        desc("row_count"), "spelling"
    )
    return spelling_counts_df.withColumns(
        {
            "usual_spelling": first("spelling").over(variant_window),
            "usual_rows": first("row_count").over(variant_window),
        }
    ).filter(col("spelling") != col("usual_spelling"))
