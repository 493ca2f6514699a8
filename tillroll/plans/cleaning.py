"""The cleaning job: write valid lines to the zone and invalid lines to the quarantine.

Runs are idempotent: each one replaces only the rows that earlier runs stored for the same files or
uploads, so it can be retried at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import ConstraintViolationError
from tillroll.operators.cleaning import cleaned_lines, get_rejected_lines
from tillroll.operators.days import collect_distinct_dates
from tillroll.operators.joins import Lookup, build_lookup, join_lookup
from tillroll.operators.uploads import (
    get_latest_upload,
    filter_by_uploads,
    with_upload_metadata,
)
from tillroll.runtime.actions import observe_metrics, run_concurrently
from tillroll.runtime.scratch import Scratch
from tillroll.sources.lake import Lake, Quarantine
from tillroll.sources.landing import LandingArea
from tillroll.sources.sales_csv import ParsedBatch, read_delivery

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row counts for one cleaning run. ``raw_rows`` excludes lines from rejected files.

    ``dates`` covers both the new rows and the rows they replaced.
    """

    raw_rows: int
    quarantined_rows: int
    written_rows: int
    refused_files: int = 0
    dates: Sequence[date] = field(default=(), compare=False, repr=False)


def store_batch(
    records: DataFrame,
    sources: Lookup,
    replace_by: Sequence[str],
    lake: Lake,
    processed_at: datetime | None = None,
    expected_rows: int | None = None,
) -> CleaningReport:
    """Validate and store raw lines, replacing existing rows from the same ``sources``.

    A source is registered in ``lake.files`` before its rows are committed, so the zone is scanned
    for rows matching on ``replace_by`` only if the source is already registered.
    """
    source_keys = sources.narrowed(lambda df: df.select(*replace_by))
    cleaned = lake.zone.regroup(cleaned_lines(records, processed_at))
    cleaned, get_metrics = observe_metrics(cleaned, collect_distinct_dates())
    zone_change, quarantine_change, files_change = run_concurrently(
        lake.spark,
        lambda: lake.zone.prepare(cleaned),
        lambda: lake.quarantine.prepare(get_rejected_lines(records)),
        lambda: lake.files.remove_keys(lake.files.prepare(sources.rows), source_keys),
    )
    (dates,), raw_rows = (
        get_metrics(),
        zone_change.new_rows + quarantine_change.new_rows,
    )
    if expected_rows not in (None, raw_rows):
        raise ConstraintViolationError(
            f"lines are unaccounted for: {raw_rows} stored of {expected_rows}"
        )
    if files_change.superseded:
        zone_change = lake.zone.remove_keys(zone_change, source_keys)
        quarantine_change = lake.quarantine.remove_keys(quarantine_change, source_keys)
        replaced = join_lookup(
            lake.zone.read(zone_change.superseded), source_keys, how="left_semi"
        )
        dates = sorted({*dates, *replaced.agg(collect_distinct_dates()).first()[0]})

    lake.changed_dates.note(dates)
    for table, change in (
        (lake.files, files_change),
        (lake.zone, zone_change),
        (lake.quarantine, quarantine_change),
    ):
        table.commit(change)
    report = CleaningReport(
        raw_rows, quarantine_change.new_rows, zone_change.new_rows, dates=dates
    )
    log.info("%s", report)
    return report


def quarantine_uploads(raw: DataFrame, quarantine: Quarantine) -> int:
    """Quarantine the invalid lines of the uploads in ``raw`` and return their count."""
    change = quarantine.prepare(get_rejected_lines(raw))
    if not quarantine.is_empty():
        change = quarantine.remove_keys(
            change, build_lookup(raw.select("upload_id").distinct())
        )
    log.info(
        "quarantined %d rows in %s", quarantine.commit(change), quarantine.folder.path
    )
    return change.new_rows


def clean_uploads(
    raw: DataFrame, lake: Lake, processed_at: datetime | None = None
) -> CleaningReport:
    """Clean typed lines, replacing existing rows with the same ``upload_id``."""
    uploads = build_lookup(raw.select("upload_id").distinct())
    return store_batch(raw, uploads, ["upload_id"], lake, processed_at)


def clean_file_uploads(
    raw: DataFrame, uploads: DataFrame, lake: Lake, processed_at: datetime | None = None
) -> CleaningReport:
    """Clean the lines of ``uploads``, replacing each file's rows with its latest upload.

    An empty upload also replaces the file's rows. Uploads older than the stored one are skipped.
    """
    incoming = uploads.withColumnRenamed("object_key", "source_file")
    existing = lake.files.read().select(*incoming.columns)
    latest = get_latest_upload(incoming.union(existing), per=["source_file"])
    current_uploads = build_lookup(latest.join(incoming, "upload_id", "left_semi"))
    lines = filter_by_uploads(raw, current_uploads)
    return store_batch(lines, current_uploads, ["source_file"], lake, processed_at)


def rebuild_lake(raw: DataFrame, uploads: DataFrame, lake: Lake) -> CleaningReport:
    """Overwrite the zone and quarantine from each file's latest upload, even if it is empty."""
    current_uploads = get_latest_upload(uploads, per=["object_key"])
    lines = with_upload_metadata(raw, current_uploads)
    cleaned, get_metrics = observe_metrics(
        lake.zone.regroup(cleaned_lines(lines)), collect_distinct_dates()
    )
    files_change, zone_change, quarantine_change = run_concurrently(
        lake.spark,
        lambda: lake.files.prepare_all(
            current_uploads.withColumnRenamed("object_key", "source_file")
        ),
        lambda: lake.zone.prepare_all(cleaned),
        lambda: lake.quarantine.prepare_all(get_rejected_lines(lines)),
    )
    lake.files.commit(files_change)
    written = lake.zone.commit(zone_change)
    quarantined = lake.quarantine.commit(quarantine_change)
    report = CleaningReport(
        written + quarantined, quarantined, written, dates=get_metrics()[0]
    )
    log.info("%s", report)
    return report


def log_rejected_files(batch: ParsedBatch) -> int:
    """Log each rejected file with its header and return the number of rejected files."""
    headers = dict(batch.refused.select("source_file", "header").collect())
    for file, header in sorted(headers.items()):
        log.warning("refused %s, whose header is: %s", file, header or "(absent)")
    return len(headers)


def clean_lines(
    lines: DataFrame,
    landing: LandingArea,
    lake: Lake,
    processed_at: datetime | None = None,
    replace_by: Sequence[str] = ("source_file",),
) -> CleaningReport:
    """Parse and clean the text lines of complete files from ``landing``.

    Existing rows that match one of these files on ``replace_by`` are replaced, even if the file is
    now rejected.
    """
    with Scratch(lake.spark) as scratch:
        batch = read_delivery(lines, landing, scratch)
        report = store_batch(
            batch.records, batch.files, replace_by, lake, processed_at, batch.data_lines
        )
        return replace(report, refused_files=log_rejected_files(batch))


def clean_files(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str] = (),
    processed_at: datetime | None = None,
) -> CleaningReport:
    """Clean the CSV files in the landing folder ``source`` into the lake at ``target``.

    ``keys`` selects files or folders within ``source``; by default all files are read.
    """
    landing = LandingArea(spark, source)
    return clean_lines(
        landing.read_lines(keys), landing, Lake(spark, target), processed_at
    )
