"""Streaming jobs that incrementally maintain aggregate tables, with no cutoff for late data.

Each table write is tagged with its micro-batch name or ID. Replaying a batch is therefore
idempotent, and no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.errors import TillrollError
from tillroll.functions.money import from_cents, mean_amount, to_cents
from tillroll.functions.rules import passes_validation
from tillroll.operators.cleaning import cleaned_lines
from tillroll.operators.frames import explode_records, union_all
from tillroll.operators.joins import join_lookup, build_lookup_with_metrics
from tillroll.operators.marts import (
    COHORT_KEY,
    with_cohort_revenue,
    cohort_totals,
    customer_months,
)
from tillroll.operators.staging import stage_sales
from tillroll.runtime.scratch import pin, checkpoint_with_metrics
from tillroll.sources.file_table import FileTable
from tillroll.sources.versioned_table import VersionedTable
from tillroll.sources.warehouse import MonthlyAggregateTable
from tillroll.streaming.runner import (
    CHECKPOINT_DIR,
    format_batch_name,
    start_stream,
    aggregate_with_new_flag,
)

MONITOR_WINDOW_DURATION = "7 days"


class StreamingDailySummary(MonthlyAggregateTable):
    """Daily summary table, including the running totals used to derive its revenue metrics."""

    schema = schemas.struct(
        schemas.DAILY_SUMMARY, cents=schemas.CENTS, priced_lines=schemas.BIGINT
    )
    date_column = "summary_date"


class _CustomerActivity(FileTable):
    """Per-batch deltas of monthly customer activity, partitioned by a hash of the customer ID."""

    schema = schemas.CUSTOMER_MONTHS
    partition_by = ("bucket",)
    sort_by = ("customer_id",)
    buckets = 64

    def derived_partitions(self) -> dict[str, Column]:
        return {"bucket": pmod(F.hash("customer_id"), lit(self.buckets))}

    def distribute(self, rows: DataFrame) -> DataFrame:
        return self.regroup(rows)

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        return self.read(
            sorted({f"bucket={bucket}" for bucket in buckets} & set(self.entries()))
        )


def _sum_by_key(dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union ``dfs``, group by ``key`` and sum the non-key columns found in the first DataFrame."""
    measure_cols = [name for name in dfs[0].columns if name not in key]
    return (
        union_all(dfs)
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )


def _read_previous_state(table: VersionedTable, batch_id: int) -> list[DataFrame]:
    """Return a list holding the previous batch's table version, empty for the first batch."""
    if batch_id == 0:
        return []
    version = table.numbered(batch_id - 1)
    if version is None:
        raise TillrollError(
            f"{table.folder.path} has lost the version before batch {batch_id}"
        )
    return [version.rows]


def _build_summary_updates(raw: DataFrame) -> DataFrame:
    """Build a stateful aggregation that tracks orders, customers and revenue per summary key."""
    null_cents = lit(None).cast("bigint")
    state_records = explode_records(
        [
            {"kind": "order", "member": col("order_id"), "cents": null_cents},
            {"kind": "customer", "member": col("customer_id"), "cents": null_cents},
            {"kind": "revenue", "member": "", "cents": to_cents("revenue")},
        ]
    )
    staged_df = stage_sales(cleaned_lines(raw)).withColumnRenamed(
        "order_date", "summary_date"
    )
    return aggregate_with_new_flag(
        staged_df.select(*schemas.DAILY_SUMMARY_KEY, state_records),
        (*schemas.DAILY_SUMMARY_KEY, "kind", "member"),
        F.sum("cents").alias("cents"),
        count("cents").alias("priced_lines"),
    )


def maintain_daily_summary(
    raw: DataFrame, table: StreamingDailySummary, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the daily summary of the ``raw`` stream, with exact distinct counts.

    Each order and customer has its own state entry per summary key, so entries stay a fixed size.
    Each batch increments the counts by the number of new entries and updates the running revenue
    of the affected keys. Only the month partitions containing those keys are read and rewritten.
    """

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df, affected_dates = checkpoint_with_metrics(
            updates_df, collect_set("summary_date")
        )
        if table.has_applied(format_batch_name(batch_id)):
            return
        increments = {
            count_col: (col("is_new") & (col("kind") == kind)).cast("int")
            for count_col, kind in (
                ("total_orders", "order"),
                ("unique_customers", "customer"),
            )
        }
        cents = max_by("cents", "priced_lines")
        priced_lines = F.max("priced_lines")
        summary_df = (
            union_all(
                [
                    updates_df.withColumns(increments),
                    table.read(table.folders_of(affected_dates)),
                ]
            )
            .groupBy(*schemas.DAILY_SUMMARY_KEY)
            .agg(
                F.sum("total_orders").cast("int").alias("total_orders"),
                from_cents(cents).alias("total_revenue"),
                mean_amount(cents, priced_lines).alias("avg_order_value"),
                F.sum("unique_customers").cast("int").alias("unique_customers"),
                cents.alias("cents"),
                priced_lines.alias("priced_lines"),
            )
        )
        table.replace_months(summary_df, affected_dates, format_batch_name(batch_id))

    checkpoint_path = table.folder.locate(CHECKPOINT_DIR)
    return start_stream(
        _build_summary_updates(raw), merge_batch, checkpoint_path, every, "update"
    )


def maintain_cohorts(
    raw: DataFrame, table: VersionedTable, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the cohort matrix of the ``raw`` stream.

    A late-arriving order can move all of a customer's activity to an earlier cohort, so each batch
    retracts its customers' previous contributions and adds the recomputed ones.
    """
    activity_table = _CustomerActivity(table.spark, table.folder.locate("activity"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if activity_table.has_applied(format_batch_name(batch_id)):
            return
        buckets_metric = collect_set(activity_table.derived_partitions()["bucket"])
        delta_lookup, buckets = build_lookup_with_metrics(
            customer_months(batch_df), buckets_metric
        )
        month_key = ("customer_id", "month")
        history_df = join_lookup(
            activity_table.read_buckets(buckets),
            delta_lookup,
            ["customer_id"],
            "left_semi",
        )
        previous_activity_df = pin(_sum_by_key([history_df], month_key))

        additions_df = cohort_totals(
            _sum_by_key([previous_activity_df, delta_lookup.rows], month_key)
        )
        negated_measures = {
            name: -col(name) for name in additions_df.columns if name not in COHORT_KEY
        }
        retractions_df = cohort_totals(previous_activity_df).withColumns(
            negated_measures
        )
        totals_df = _sum_by_key(
            [additions_df, retractions_df, *_read_previous_state(table, batch_id)],
            COHORT_KEY,
        )
        table.replace(
            with_cohort_revenue(totals_df.filter(col("active_customers") > 0)), batch_id
        )
        activity_table.append(delta_lookup.rows, format_batch_name(batch_id))

    staged_df = stage_sales(cleaned_lines(raw)).select(
        "customer_id", "order_date", "revenue"
    )
    return start_stream(
        staged_df, merge_batch, table.folder.locate(CHECKPOINT_DIR), every
    )


def monitor_bad_rows(
    raw: DataFrame,
    read_uploads: Callable[[], DataFrame],
    table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Track the validation failure rate over seven-day windows that slide by one day.

    The state holds two counts per upload, and only those are expanded into the upload's seven
    windows. Upload metadata is reloaded for each batch, so rows count once their upload is listed.
    """

    def write_failure_rates(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so Spark updates all state, even if the join does not consume it.
        window_counts_df = (
            pin(batch_df)
            .join(read_uploads(), "upload_id")
            .groupBy(
                window("uploaded_at", MONITOR_WINDOW_DURATION, slideDuration="1 day")
            )
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("bad_rows").alias("bad_rows"),
            )
        )
        failure_rates_df = window_counts_df.select(
            col("window.start").cast("date").alias("window_start"),
            "row_count",
            "bad_rows",
            (col("bad_rows") / col("row_count")).alias("bad_share"),
        )
        table.replace(failure_rates_df, batch_id)

    upload_counts_df = raw.groupBy("upload_id").agg(
        count("*").alias("row_count"), count_if(~passes_validation()).alias("bad_rows")
    )
    return start_stream(
        upload_counts_df,
        write_failure_rates,
        table.folder.locate(CHECKPOINT_DIR),
        every,
        "complete",
    )
