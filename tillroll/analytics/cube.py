"""All subtotals of the regional mart, with exact distinct counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    posexplode,
    row_number,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.frames import union_all

# The bit set in the ``rolled_up`` grouping ID when a dimension is rolled up.
DIMENSION_BITS = {"month": 4, "region": 2, "category": 1}
_CELL_KEY = ("rolled_up", *DIMENSION_BITS)

# Every grouping set is a prefix of one of these sort orders.
_SORT_ORDERS = (
    ("month", "region", "category"),
    ("region", "category"),
    ("category", "month"),
)

# Target input lines per sort task. Larger inputs add tasks instead of increasing task size.
LINES_PER_TASK = 1_000_000


def _first_occurrence_flags(member: str) -> dict[int, Column]:
    """Map each grouping ID to a flag marking the first row per ``member`` in each subtotal."""
    flags = {}
    for sort_order in _SORT_ORDERS:
        window = Window.partitionBy(member).orderBy(*sort_order)
        grouping_id = sum(DIMENSION_BITS.values())
        is_first = row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for column in sort_order:
            grouping_id -= DIMENSION_BITS[column]
            is_first |= ~lag(column).over(window).eqNullSafe(col(column))
            flags[grouping_id] = is_first
    return flags


def _count_distinct_in_subtotals(
    lines: DataFrame, num_partitions: int, member: str, name: str, **measures: Column
) -> DataFrame:
    """Count distinct ``member`` values and sum ``measures`` for all eight grouping sets.

    A plain cube would replicate each member's cells eight times. Instead, sort the cells and flag
    the first occurrence in each subtotal. Flags are additive, so only cell totals are replicated.
    """
    cells = lines.groupBy(member, *DIMENSION_BITS).agg(
        count("*"), *(F.sum(expr).alias(column) for column, expr in measures.items())
    )
    flags = {
        f"first_{grouping_id}": flag
        for grouping_id, flag in sorted(_first_occurrence_flags(member).items())
    }
    masked_dimensions = {
        column: when(col("rolled_up").bitwiseAND(bit) == 0, col(column))
        for column, bit in DIMENSION_BITS.items()
    }
    counts = array(*map(count_if, flags)).alias("counts")
    return (
        cells.repartition(num_partitions, member)
        .withColumns(flags)
        .groupBy(*DIMENSION_BITS)
        .agg(counts, *(F.sum(column).alias(column) for column in measures))
        .select(
            *DIMENSION_BITS, *measures, posexplode("counts").alias("rolled_up", name)
        )
        .withColumns(masked_dimensions)
    )


def subtotals(staged: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue over a cube of month, region and category."""
    lines = staged.withColumn("month", month_start("order_date"))
    parallelism = staged.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(staged.count() / LINES_PER_TASK), parallelism)
    orders = _count_distinct_in_subtotals(lines, num_partitions, "order_id", "orders")
    customers = _count_distinct_in_subtotals(
        lines,
        num_partitions,
        "customer_id",
        "customers",
        units=col("quantity"),
        cents=to_cents("revenue"),
    )
    return (
        union_all([orders, customers])
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("customers").alias("unique_customers"),
            F.sum("units").alias("total_units_sold"),
            from_cents(F.sum("cents")).alias("total_revenue"),
        )
    )
