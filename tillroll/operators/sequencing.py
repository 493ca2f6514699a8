"""Global row numbers and running totals without shuffling a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, least, lit, sequence

from tillroll.operators.frames import sum_or_zero, union_all
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.runtime.scratch import pin

# Maximum number of copies that one input row is exploded into within a task.
_REPEAT_CHUNK_SIZE = 10_000


def _exclusive_running_sum(weight: Column | str, window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(weight).over(preceding_rows), lit(0))


def bucket_offsets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows per bucket (``count``), in prior buckets (``offset``) and overall (``all_rows``).

    Rows are weighted by the ``weight`` column, if given. The window processes one row per bucket,
    regardless of bucket size.
    """
    window = Window.partitionBy(*within)
    size = F.sum(weight) if weight else count("*")
    bucket_sizes = df.groupBy(*within, *bucket_cols).agg(size.alias("count"))
    return bucket_sizes.select(
        "*",
        _exclusive_running_sum("count", window.orderBy(*bucket_cols)).alias("offset"),
        F.sum("count").over(window).alias("all_rows"),
    )


def with_position(
    df: DataFrame, offsets: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return distinct rows with their count (``copies``) and preceding row count (``position``).

    Each bucket of ``offsets`` (see ``bucket_offsets``) is sorted independently. Rows whose bucket
    is not in ``offsets`` are filtered out before the shuffle.
    """
    offsets = offsets.drop("count")
    bucket_cols = [
        name for name in offsets.columns if name not in ("offset", "all_rows")
    ]
    joined_df = join_lookup(df, build_lookup(offsets), bucket_cols)
    distinct_df = joined_df.groupBy(joined_df.columns).agg(count("*").alias("copies"))
    local_offset = _exclusive_running_sum(
        "copies", Window.partitionBy(*bucket_cols).orderBy(*order_by)
    )
    return distinct_df.withColumn("position", col("offset") + local_offset).drop(
        "offset"
    )


def assign_sequential_ids(df: DataFrame, id_column: str, first: int = 1) -> DataFrame:
    """Assign consecutive ids, starting at ``first``, to the rows of a Parquet scan.

    Each id is derived from the row's file path and row index. This needs no shuffle and is
    deterministic across task retries, even for duplicate rows.
    """
    indexed_df = df.withColumns(
        {"_file": col("_metadata.file_path"), "_place": col("_metadata.row_index")}
    )
    offsets = build_lookup(bucket_offsets(indexed_df, ["_file"]))
    row_id = col("offset") + col("_place") + first
    return join_lookup(indexed_df, offsets, ["_file"]).select(
        row_id.alias(id_column), *df.columns
    )


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Emit each row ``times`` times, with a zero-based ``copy_no``.

    Large counts are split into chunks, which are repartitioned before they are exploded.
    """
    last_index = col("_times") - 1
    chunk_starts = sequence(lit(0).cast("bigint"), last_index, lit(_REPEAT_CHUNK_SIZE))
    chunk = sequence(
        "_start", least(col("_start") + (_REPEAT_CHUNK_SIZE - 1), last_index)
    )
    return (
        df.withColumn("_times", times)
        .filter(col("_times") > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(*df.columns, "_start")
        .select(*df.columns, explode(chunk).alias("copy_no"))
    )


def fill_missing_dates(
    daily_df: DataFrame, date_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Fill the gaps between each series' first and last date, with all measures set to 0.

    ``daily_df`` has one row per ``per`` and ``date_col``; its other columns are integers.
    """
    daily_df = pin(daily_df)
    date_spine = daily_df.groupBy(*per).agg(
        explode(sequence(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    measures = [name for name in daily_df.columns if name not in date_spine.columns]
    grouped = union_all([daily_df, date_spine]).groupBy(*per, date_col)
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in measures))
