"""Load the fact table and assign its surrogate keys."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tillroll.errors import ConstraintViolationError
from tillroll.functions.dates import is_in_dates
from tillroll.functions.integers import trunc_div
from tillroll.operators.days import filter_dated_lines, collect_distinct_dates
from tillroll.operators.frames import conform_to_schema, sum_or_zero
from tillroll.operators.joins import (
    Lookup,
    build_lookup,
    join_lookup,
    build_lookup_with_metrics,
)
from tillroll.operators.sequencing import bucket_offsets, assign_sequential_ids
from tillroll.quality.constraints import count_distinct_integers
from tillroll.runtime.scratch import Scratch
from tillroll.sources.file_table import PendingChange
from tillroll.sources.warehouse import MIN_ROWS_PER_TASK, FactTable

log = logging.getLogger(__name__)

# Approximate number of new fact rows that one task sorts and assigns keys to.
ROWS_PER_TASK = 1_000_000

# A cell is the set of lines for one region and date. They are stored contiguously in the table.
_CELL_KEY = ("region", "order_date")

# The bits of ``monotonically_increasing_id`` that hold the row index within a partition.
_PARTITION_ROW_MASK = 2**33 - 1


@dataclass(frozen=True)
class FactLoadReport:
    """Result of a fact load. New rows have ``loaded_rows`` consecutive keys from ``first_key``."""

    first_key: int
    loaded_rows: int
    undated_rows: int


class _RangeWriter(FactTable):
    """Assigns surrogate keys during the write, without materializing or sampling the batch.

    The batch's cells are sorted in table order and split into ranges, whose first keys are derived
    from the cell sizes. One task writes each range and increments from its first key, so a retried
    task assigns the same set of keys.
    """

    def __init__(self, fact: FactTable, first_key: int, row_count: int):
        super().__init__(fact.spark, fact.folder.path)
        rows_per_core = row_count // self.spark.sparkContext.defaultParallelism + 1
        self.first_key = first_key
        self.range_rows = min(max(rows_per_core, MIN_ROWS_PER_TASK), ROWS_PER_TASK)
        self.ranges = row_count // self.range_rows + 1

    def number(self, lines: DataFrame, cell_counts: Lookup) -> PendingChange:
        """Stage the dated ``lines`` with consecutive keys, given their ``cell_counts``."""
        by_month = filter_dated_lines(cell_counts.rows).withColumns(
            self.derived_partitions()
        )
        offsets = bucket_offsets(
            by_month, [*self.partition_by, *_CELL_KEY], weight="lines"
        )
        range_window = Window.partitionBy(trunc_div(col("offset"), self.range_rows))
        first_key = F.min("offset").over(range_window) + self.first_key
        start_keys = build_lookup(
            offsets.select(*_CELL_KEY, first_key.alias("sale_key"))
        )
        return self.prepare(join_lookup(lines, start_keys, _CELL_KEY, "left"))

    def distribute(self, rows: DataFrame) -> DataFrame:
        range_id = trunc_div(col("sale_key") - self.first_key, self.range_rows)
        return rows.repartitionById(self.ranges, range_id.cast("int"))

    def completed(self, rows: DataFrame) -> DataFrame:
        row_index = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
        return rows.withColumn("sale_key", col("sale_key") + row_index)


def _count_cells(staged: DataFrame) -> tuple[Lookup, list[date], int, int, int]:
    """Return per-cell counts, distinct dates, undated and dated row counts, and max cell size."""
    dated_lines = when(col("order_date").isNotNull(), col("lines"))
    return build_lookup_with_metrics(
        staged.groupBy(*_CELL_KEY).agg(count("*").alias("lines")),
        collect_distinct_dates(),
        sum_or_zero("lines") - sum_or_zero(dated_lines),
        sum_or_zero(dated_lines),
        coalesce(F.max(dated_lines), lit(0)),
    )


def _checksum(fact: FactTable, lines: DataFrame) -> Decimal | None:
    """Return an order-independent checksum of the fact columns of ``lines``, excluding the key."""
    values = conform_to_schema(lines, fact.schema).drop("sale_key")
    return values.agg(F.sum(xxhash64(*values.columns).cast("decimal(38, 0)"))).first()[
        0
    ]


def load_facts(
    fact: FactTable,
    staged: DataFrame,
    also_replace: Collection[date] = (),
    name: str | None = None,
) -> FactLoadReport:
    """Overwrite the facts for the dates in ``staged``, assigning previously unused surrogate keys.

    Keys continue from the table's high-water mark. Loading an empty table initializes it. Rows are
    committed only if the required columns are populated and the new keys are unique. Only the month
    partitions of the loaded dates are scanned.

    Facts for the dates in ``also_replace`` are deleted even if ``staged`` has no lines for them.
    Rerunning an interrupted load only completes it, and a load with a ``name`` is applied exactly
    once, so a crash does not change the assigned keys.
    """
    recovered = fact.finish_interrupted()
    if name and (previous_commit := fact.applied(name)):
        return FactLoadReport(*previous_commit.notes["report"])

    cell_counts, dates, undated_rows, dated_rows, max_cell_rows = _count_cells(staged)
    dates = sorted({*dates, *also_replace})
    batch_key = list(map(date.isoformat, dates))
    if recovered and recovered.notes.get("batch") == batch_key:
        if _checksum(fact, fact.read_dates(dates)) == _checksum(
            fact, filter_dated_lines(staged)
        ):
            return FactLoadReport(*recovered.notes["report"])

    max_key = fact.greatest_key()
    if cell_counts.is_small and max_cell_rows <= ROWS_PER_TASK:
        change = _RangeWriter(fact, max_key + 1, dated_rows).number(
            filter_dated_lines(staged), cell_counts
        )
    else:
        # Rows of a cell that spans several tasks can only be distinguished once materialized.
        with Scratch(fact.spark) as scratch:
            batch = scratch.keep(filter_dated_lines(staged))
            change = fact.prepare(assign_sequential_ids(batch, "sale_key", max_key + 1))

    if change.new_rows != dated_rows:
        raise ConstraintViolationError(
            f"the batch changed from {dated_rows} to {change.new_rows} rows"
        )
    if undated_rows:
        log.warning("left out %d staged rows without an order date", undated_rows)
    if duplicate_count := change.new_rows - count_distinct_integers(
        fact.preview(change), "sale_key"
    ):
        raise ConstraintViolationError(
            f"{duplicate_count} new facts repeat the sale key of another"
        )
    report = FactLoadReport(max_key + 1, change.new_rows, undated_rows)
    change = fact.remove_where(
        change, is_in_dates("order_date", dates), fact.folders_of(dates)
    ).noting(
        batch=batch_key,
        report=astuple(report),
        greatest_key=max_key + report.loaded_rows,
    )
    fact.commit(change, name)
    return report
