"""Named queries that run the streaming jobs.

Each query replays a snapshot in two increments, restarts the job from its checkpoint for each
increment, and returns the final stored result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillroll.functions.money import total
from tillroll.functions.rules import CLEAN, REFUSED_HEADER
from tillroll.operators.frames import union_all
from tillroll.plans import refresh
from tillroll.plans.housekeeping import summarize_datasets_by_period
from tillroll.schemas import DAILY_SUMMARY
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import aggregates, ingest


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and revenue per CSV file and outcome after streaming ingestion.

    Every data line is counted once: as clean, under its quarantine reason, or as part of a file
    that was rejected for an invalid header.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake
    for landing in snapshot.file_arrivals(waves=2):
        ingest.ingest_files(landing, lake).awaitTermination()

    outcomes_df = union_all(
        [
            lake.zone.read().select(
                "source_file", lit(CLEAN).alias("outcome"), "revenue_clean"
            ),
            lake.quarantine.read().selectExpr(
                "source_file", "quarantine_reason AS outcome"
            ),
            lake.files.refused().withColumn("outcome", lit(REFUSED_HEADER)),
        ]
    )
    return (
        outcomes_df.groupBy(col("source_file").alias("file_key"), "outcome")
        .agg(
            F.sum(coalesce("data_lines", lit(1))).alias("line_count"),
            total("revenue_clean").alias("revenue"),
        )
        .filter(col("line_count") > 0)
    )


def stream_arrival_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every dataset by period after streaming the CSV files through to the marts.

    Streaming lets dashboards reflect shop sales within minutes instead of overnight. The result
    matches a single batch run over all files, regardless of micro-batch boundaries or restarts.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    for landing in snapshot.file_arrivals(waves=2):
        ingest.carry_arrivals(
            landing, snapshot.workspace.path, warehouse.prefix
        ).awaitTermination()
    if not refresh.is_built(warehouse):
        refresh.rebuild_warehouse(warehouse)
    return summarize_datasets_by_period(snapshot.lake, warehouse)


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines deduplicated across overlapping exports and re-sent files.

    Duplicates are dropped however late they arrive. An edited line counts as distinct and is kept.
    """
    snapshot = Snapshot(spark, data_dir)
    output = ingest.DeduplicatedLines(
        spark, snapshot.workspace.locate("distinct_lines")
    )
    for raw in snapshot.row_arrivals():
        ingest.pass_on_once(raw, output).awaitTermination()
    return output.read()


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload, row count and revenue per file and date after a streaming load.

    A stream cannot overwrite whole dates, because a date's rows span multiple files and batches.
    A re-upload therefore replaces only the rows from the same file for that date.
    """
    snapshot = Snapshot(spark, data_dir)
    read_uploads = partial(snapshot.table, "uploads")
    table = ingest.UploadedSalesTable(spark, snapshot.workspace.locate("sales"))
    for raw in snapshot.row_arrivals():
        ingest.load_uploads(raw, read_uploads, table).awaitTermination()
    return (
        table.read()
        .groupBy(col("source_file").alias("object_key"), "order_date", "upload_id")
        .agg(count("*").alias("row_count"), total("revenue_clean").alias("revenue"))
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary, maintained incrementally from the stream of raw lines.

    Late data is never dropped, so the result exactly matches a batch run over all lines.
    """
    snapshot = Snapshot(spark, data_dir)
    table = aggregates.StreamingDailySummary(
        spark, snapshot.workspace.locate("daily_summary")
    )
    for raw in snapshot.row_arrivals():
        aggregates.maintain_daily_summary(raw, table).awaitTermination()
    return table.read().select(*DAILY_SUMMARY.names)


def stream_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort matrix, maintained incrementally from out-of-order raw lines.

    When a customer's earliest order arrives late, all their activity moves to that order's cohort.
    """
    snapshot = Snapshot(spark, data_dir)
    table = VersionedTable(spark, snapshot.workspace.locate("cohorts"))
    for raw in snapshot.row_arrivals():
        aggregates.maintain_cohorts(raw, table).awaitTermination()
    return table.read().drop("cents", "priced_lines")


def stream_quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation failure rate per seven-day sliding window of upload time.

    A rising rate indicates a broken export. The window smooths out noise from small files.
    """
    snapshot = Snapshot(spark, data_dir)
    read_uploads = partial(snapshot.table, "uploads")
    table = VersionedTable(spark, snapshot.workspace.locate("bad_row_shares"))
    for raw in snapshot.row_arrivals():
        aggregates.monitor_bad_rows(raw, read_uploads, table).awaitTermination()
    return table.read()
