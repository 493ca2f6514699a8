"""Column profiling and table previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count_if, lit, when
from pyspark.sql.types import DateType, FractionalType, IntegralType, StructField

from tillroll.operators.frames import explode_records, sum_or_zero

_SLOT_TYPES = {"whole": "bigint", "fraction": "double", "day": "date", "text": "string"}


def _to_typed_slots(position: int, field: StructField) -> dict[str, Column | int]:
    """Map a column's value to the slot that stores its type losslessly; other slots are null."""
    type_classes = {"whole": IntegralType, "fraction": FractionalType, "day": DateType}
    target_slot = next(
        (slot for slot, cls in type_classes.items() if isinstance(field.dataType, cls)),
        "text",
    )
    values = {
        slot: (col(field.name) if slot == target_slot else lit(None)).cast(dtype)
        for slot, dtype in _SLOT_TYPES.items()
    }
    return {"position": position, **values}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column's type, null count, exact distinct count and range in a single scan.

    Grouping by column and value first aggregates frequent values map-side and distributes
    high-cardinality columns across all tasks.
    """
    indexed_fields = list(enumerate(rows.schema.fields))
    values_df = rows.select(
        explode_records(_to_typed_slots(*field) for field in indexed_fields)
    )
    values_df = values_df.groupBy("position", *_SLOT_TYPES).count()

    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    text_value = coalesce(col("day").cast("string"), "text")
    is_null = numeric_value.isNull() & text_value.isNull()
    stats_df = values_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(text_value).alias("min_text"),
        F.max(text_value).alias("max_text"),
    )
    columns_df = rows.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {
                "position": position,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
            }
            for position, field in indexed_fields
        )
    )
    profile_df = columns_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def first_rows(rows: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``. Each task emits only its local top N."""
    return rows.orderBy(*map(asc_nulls_last, order_by)).limit(limit)
