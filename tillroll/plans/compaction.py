"""Compact the zone or the sales table into fewer, larger files, with one folder per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    floor,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from tillroll.errors import ConstraintViolationError
from tillroll.functions.dates import is_in_dates
from tillroll.operators.joins import build_lookup, join_lookup, null_safe_join
from tillroll.operators.sequencing import bucket_offsets
from tillroll.runtime.scratch import checkpoint_with_metrics
from tillroll.sources.file_table import ROWS_PER_FILE, MonthlyTable
from tillroll.sources.lake import PADDED_MONTH

_REPORT_METRICS = (
    "source_files",
    "source_rows",
    "dropped_rows",
    "row_count",
    "file_count",
)


def _plan_months(
    table: MonthlyTable, row_counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return each month's stats, target file count (``files``) and rewrite flag (``is_untidy``)."""
    folder = regexp_replace(table.folder.relative_column(col("_file")), "/[^/]*$", "")
    months = row_counts.groupBy(*table.partition_by).agg(
        count_distinct("_written_as").alias("source_files"),
        F.sum("count").alias("source_rows"),
        expr("sum(if(doubled, count, 0)) AS dropped_rows"),
        expr("sum(if(doubled, 0, count)) AS row_count"),
        count_distinct("_file").alias("file_count"),
        collect_set(folder).alias("folders"),
        bool_or(folder.contains(PADDED_MONTH)).alias("is_padded"),
    )
    return months.selectExpr(
        "*",
        f"least(source_files, ceil(row_count / {rows_per_file})) AS files",
        "is_padded OR dropped_rows > 0 OR file_count > files AS is_untidy",
    )


def _with_file_numbers(
    df: DataFrame,
    row_counts: DataFrame,
    months: DataFrame,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Split each month into evenly sized files by date, salting large days with ``_spread``."""
    # The unpartitioned window processes only one row per month.
    first_file = F.sum("files").over(Window.orderBy(*partition_cols)) - col("files")
    months = months.select(*partition_cols, "files", first_file.alias("first_file"))
    day_offsets = bucket_offsets(
        row_counts, ["order_date"], within=partition_cols, weight="count"
    )
    day_offsets = build_lookup(
        null_safe_join(day_offsets, months, partition_cols, "inner")
    )

    row_offset = col("offset") + pmod("_spread", "count")
    file_number = col("first_file") + floor(row_offset * col("files") / col("all_rows"))
    joined = join_lookup(df, day_offsets, [*partition_cols, "order_date"])
    return joined.withColumn("file_number", file_number.cast("int"))


def compact(
    table: MonthlyTable,
    written_as: Column | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite months with too many files or a zero-padded folder; return metrics for every month.

    A date present in both ``month=1`` and ``month=01`` was stored by two writers, so the padded
    duplicate is dropped. ``written_as`` is a row's original file path and defaults to its current
    path. The new files are committed only if every month has the expected row count.
    """
    table.finish_interrupted()
    partition_cols = table.partition_by
    lineage_cols = {"_written_as": col("_file") if written_as is None else written_as}
    is_padded = col("_written_as").contains(PADDED_MONTH)
    row_counts = table.located().withColumns(lineage_cols)
    row_counts = row_counts.groupBy(
        *partition_cols, "order_date", "_file", "_written_as"
    ).count()
    row_counts, unpadded_dates = checkpoint_with_metrics(
        row_counts, collect_set(when(~is_padded, col("order_date")))
    )
    is_duplicate = (is_padded & is_in_dates("order_date", unpadded_dates)).eqNullSafe(
        True
    )

    months, folders, total_files = checkpoint_with_metrics(
        _plan_months(
            table, row_counts.withColumn("doubled", is_duplicate), rows_per_file
        ),
        expr("flatten(collect_list(if(is_untidy, folders, NULL)))"),
        expr("sum(if(is_untidy, files, 0))"),
    )
    unchanged = months.filter("NOT is_untidy")
    to_compact = months.filter("is_untidy")
    if not folders:
        return unchanged.select(*partition_cols, *_REPORT_METRICS)

    salt = xxhash64("_file", "_metadata.row_index")
    df = (
        table.located(folders)
        .withColumns({**lineage_cols, "_spread": salt})
        .filter(~is_duplicate)
    )
    df = _with_file_numbers(
        df, row_counts.filter(~is_duplicate), to_compact, partition_cols
    )
    change = table.prepare(
        df.repartitionById(total_files or 1, "file_number"), superseded=folders
    )

    written = table.preview(change).groupBy(*partition_cols)
    written = written.agg(
        count("*").alias("new_rows"),
        count_distinct("_metadata.file_path").alias("file_count"),
    )
    compacted = null_safe_join(
        to_compact.drop("file_count"), written, partition_cols, "left"
    )
    compacted = compacted.fillna(0, ["new_rows", "file_count"])
    compacted, mismatch_count = checkpoint_with_metrics(
        compacted, expr("count_if(new_rows != row_count)")
    )
    if mismatch_count:
        raise ConstraintViolationError(
            f"compaction changed the row counts of {table.folder.path}"
        )
    table.commit(change)
    return compacted.select(*partition_cols, *_REPORT_METRICS).union(
        unchanged.select(*partition_cols, *_REPORT_METRICS)
    )
