"""Streaming jobs that ingest order lines. Each stores its checkpoint alongside its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators.cleaning import cleaned_lines
from tillroll.operators.days import collect_distinct_dates
from tillroll.operators.frames import union_all
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.operators.uploads import (
    ARRIVAL_ORDER,
    get_latest_upload,
    with_upload_metadata,
)
from tillroll.plans.cleaning import clean_lines
from tillroll.plans.daily_run import RUNS_FOLDER, DailyRun
from tillroll.runtime.scratch import pin, checkpoint_with_metrics
from tillroll.sources.file_table import FileTable
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingArea
from tillroll.sources.warehouse import UploadedSalesTable
from tillroll.streaming.runner import (
    CHECKPOINT_DIR,
    format_batch_name,
    start_stream,
    aggregate_with_new_flag,
)

_FILE_PART_KEY = ("source_file", "source_part")
_FILE_DAY_KEY = ("source_file", "order_date")


class DeduplicatedLines(FileTable):
    """Table of deduplicated raw order lines."""

    schema = schemas.RAW_LINE


def ingest_files(
    landing: LandingArea,
    lake: Lake,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the cleaning job on each CSV file when it lands.

    A replayed batch overwrites its own rows, and rejected files are recorded without stopping the
    stream. Spark tracks files by path, so an overwritten file must be reprocessed by the batch job.
    """

    def clean_batch(lines: DataFrame, _: int) -> None:
        clean_lines(lines, landing, lake, replace_by=_FILE_PART_KEY)

    lines = landing.watch_lines(max_files_per_batch)
    return start_stream(lines, clean_batch, f"{lake.root}/{CHECKPOINT_DIR}", every)


def carry_arrivals(
    landing: LandingArea,
    target: str,
    catalog_prefix: str = "",
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Process each new CSV file end to end: clean zone, warehouse, marts and data tests.

    Each batch is an incremental ``DailyRun`` named after the batch, so a replayed batch resumes
    its run. Rejected files and failed tests are reported without blocking later files.
    """

    def run_pipeline(lines: DataFrame, batch_id: int) -> None:
        clean_step = partial(clean_lines, lines, landing, replace_by=_FILE_PART_KEY)
        options = {"catalog_prefix": catalog_prefix, "incremental": True}
        DailyRun(
            landing.spark, clean_step, target, format_batch_name(batch_id), **options
        ).run().raise_errors()

    lines = landing.watch_lines(max_files_per_batch)
    return start_stream(
        lines, run_pipeline, f"{target}/{RUNS_FOLDER}/{CHECKPOINT_DIR}", every
    )


def pass_on_once(
    raw: DataFrame, output: DeduplicatedLines, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the ``raw`` stream, appending only the first occurrence of each line."""

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        output.append(lines.filter("is_new"), format_batch_name(batch_id))

    lines = aggregate_with_new_flag(raw, schemas.RAW_COLUMNS)
    return start_stream(
        lines, append_batch, output.folder.locate(CHECKPOINT_DIR), every, "update"
    )


def merge_uploads(table: UploadedSalesTable, lines: DataFrame, name: str) -> None:
    """Merge cleaned lines, keeping only the latest upload per source file and order date.

    Additional rows from that upload are appended. Late rows from older uploads are ignored.
    """
    if table.has_applied(name):
        return
    incoming_df, affected_dates = checkpoint_with_metrics(
        lines.select(*_FILE_DAY_KEY, *ARRIVAL_ORDER).distinct(),
        collect_distinct_dates(),
    )
    existing_df = pin(
        table.located(table.folders_of(affected_dates))
        .select(*incoming_df.columns, "_file")
        .distinct()
    )
    latest_uploads = build_lookup(
        get_latest_upload(union_all([incoming_df, existing_df]), _FILE_DAY_KEY).drop(
            "uploaded_at"
        )
    )

    filter_latest = partial(table.join, lookup=latest_uploads, how="left_semi")
    superseded_df = join_lookup(existing_df, latest_uploads, how="left_anti")
    table.commit(
        table.rewrite(
            table.prepare(filter_latest(lines)), superseded_df, filter_latest
        ),
        name,
    )


def load_uploads(
    raw: DataFrame,
    read_uploads: Callable[[], DataFrame],
    table: UploadedSalesTable,
    every: str | None = None,
) -> StreamingQuery:
    """Clean the ``raw`` stream and merge it into ``table``.

    Upload metadata is reloaded for each batch. Rows with no matching upload are dropped.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = cleaned_lines(with_upload_metadata(batch_df, read_uploads()))
        merge_uploads(table, lines, format_batch_name(batch_id))

    return start_stream(raw, load_batch, table.folder.locate(CHECKPOINT_DIR), every)
