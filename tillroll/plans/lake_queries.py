"""Landing area, zone and quarantine jobs, exposed as named queries over a snapshot.

Each query executes its job in an isolated workspace and returns the job's stored output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillroll import schemas
from tillroll.functions.dates import utc_now
from tillroll.functions.money import line_revenue
from tillroll.functions.rules import CLEAN
from tillroll.operators.cleaning import cleaned_lines, quarantine_reason
from tillroll.plans import cleaning, quarantine_review, zone_upkeep
from tillroll.plans.compaction import compact
from tillroll.plans.recovery import recover_files
from tillroll.quality.audits import compute_daily_totals
from tillroll.runtime.actions import run_concurrently
from tillroll.sources.lake import LegacyZone, from_legacy_zone
from tillroll.sources.sales_csv import read_delivery
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.synthetic import generate_sales_like, inject_defects
from tillroll.sources.warehouse import ZONE_TABLE

# Alternative column names seen in exports, mapped to their names in the declared schema.
KNOWN_RENAMES = {"qty": "quantity", "area": "region"}

# Zone columns, excluding the processing timestamp and lineage columns, which vary between runs.
_CLEANED_COLUMNS = (
    *(name for name in schemas.SALES.names if name != "processed_at"),
    "year",
    "month",
)


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the landed CSV files with the declared schema.

    Nothing is inferred, because a misparsed line is worse than a missing one: files with a header
    mismatch are rejected and logged, and malformed lines keep their text in ``corrupt_record``.
    """
    snapshot = Snapshot(spark, data_dir)
    landing = snapshot.landed_files()
    batch = read_delivery(landing.read_lines(), landing, snapshot.workspace)
    cleaning.log_rejected_files(batch)
    return batch.records.drop("source_part").withColumnRenamed(
        "source_file", "file_key"
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich all typed raw lines and return the resulting zone.

    Valid lines get a parsed date with calendar attributes, normalized text and a recomputed
    revenue, because the source's totals are not trusted. Invalid lines are quarantined.
    """
    snapshot = Snapshot(spark, data_dir)
    cleaning.clean_uploads(snapshot.table("raw_sales"), snapshot.lake)
    return snapshot.lake.zone.read().select(*_CLEANED_COLUMNS)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw lines and return each with the first validation rule it fails.

    The lines are stored exactly as received, so that the data team can correct them.
    """
    snapshot = Snapshot(spark, data_dir)
    quarantine = snapshot.lake.quarantine
    cleaning.quarantine_uploads(snapshot.table("raw_sales"), quarantine)
    return quarantine.read().select(
        *schemas.RAW_COLUMNS, "upload_id", "quarantine_reason"
    )


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job over all landed CSV files and return the resulting zone.

    Runs end to end from text to Parquet: header check, parsing, validation and enrichment. Each row
    records its ``source_file``, so that reprocessing the file replaces it.
    """
    snapshot = Snapshot(spark, data_dir)
    cleaning.clean_files(spark, snapshot.landed_files().path, snapshot.lake.root)
    return snapshot.lake.zone.read().select("source_file", *_CLEANED_COLUMNS)


def refused_files_recovery(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = KNOWN_RENAMES
) -> DataFrame:
    """Recover the files rejected for their header and return each line with its ``outcome``.

    To avoid losing sales to schema drift, columns are matched by name. The lines are then validated
    and written to the zone or the quarantine as usual.
    """
    snapshot = Snapshot(spark, data_dir)
    records = recover_files(
        snapshot.landed_files(), snapshot.lake, renames, snapshot.workspace
    )
    reason = quarantine_reason(records)
    return records.select(
        col("source_file").alias("file_key"),
        *schemas.RAW_COLUMNS,
        "corrupt_record",
        coalesce(reason, lit(CLEAN)).alias("outcome"),
        when(reason.isNull(), line_revenue()).alias("revenue_clean"),
    )


def uploads_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the zone from the latest version of every uploaded file and return it.

    Use this to apply changed cleaning rules to the full history. For a file uploaded several times,
    only the latest upload is used, even if it is empty.
    """
    snapshot = Snapshot(spark, data_dir)
    cleaning.rebuild_lake(
        snapshot.table("raw_sales"), snapshot.table("uploads"), snapshot.lake
    )
    return snapshot.lake.zone.read().select(
        "source_file", "upload_id", *_CLEANED_COLUMNS
    )


def zone_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw lines' dates in the zone and return its daily row counts and revenue.

    Unlike a full or month partition overwrite, this preserves dates outside the batch. Files that
    contain none of the replaced dates are not rewritten.
    """
    snapshot = Snapshot(spark, data_dir)
    zone, processed_at = snapshot.lake.zone, utc_now()
    zone.append(from_legacy_zone(snapshot.table("zone_sales")))
    zone_upkeep.replace_zone_dates(
        zone, cleaned_lines(snapshot.table("raw_sales"), processed_at)
    )
    return compute_daily_totals(zone.read(), processed_at, per=zone.partition_by)


def zone_month_scan(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Read one month of the zone, scanning only that month's partition.

    The cost depends on the size of the month, not on the length of the history.
    """
    zone = Snapshot(spark, data_dir).restored_zone()
    return zone_upkeep.read_month(zone, year, month).drop("file_key")


def zone_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, date and file counts per month, queried through a catalog table over the zone.

    The table is external, so no data is copied. It is created before the latest month is written,
    and includes that month once the partitions are registered again.
    """
    snapshot = Snapshot(spark, data_dir)
    df = snapshot.table("zone_sales")
    year_month = col("year").cast("bigint") * 100 + col("month")
    is_latest_month = year_month.eqNullSafe(df.agg(F.max(year_month)).first()[0])

    zone = LegacyZone(spark, snapshot.workspace.locate("sales"))
    table_name = snapshot.empty_warehouse().name(ZONE_TABLE)
    for batch in (df.filter(~is_latest_month), df.filter(is_latest_month)):
        zone.append(batch)
        zone_upkeep.register_zone(zone, table_name)
    return (
        spark.table(table_name)
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_date").alias("date_count"),
            count_distinct("file_key").alias("source_files"),
        )
    )


def zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the zone into one layout and return monthly file and row counts before and after.

    Small files slow down every scan, and a date present in both ``month=1`` and ``month=01`` is
    double-counted. ``dropped_rows`` counts the duplicates removed from zero-padded partitions.
    """
    zone = Snapshot(spark, data_dir).restored_zone(padded_folders=True)
    return compact(zone, written_as=col("file_key"))


def zone_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, date, file and byte statistics for each zone and quarantine folder.

    The statistics come from a listing of the stored files, so they show what a job actually wrote.
    """
    snapshot = Snapshot(spark, data_dir)
    zone, quarantine = run_concurrently(
        spark, snapshot.restored_zone, snapshot.restored_quarantine
    )
    return zone_upkeep.get_folder_stats(zone, quarantine)


def quarantine_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quarantined lines to CSV for the data team and read them back.

    Whitespace, quotes and empty strings are preserved, as they are often why a line is invalid.
    """
    snapshot = Snapshot(spark, data_dir)
    backlog = snapshot.table("quarantine_backlog")
    return quarantine_review.export_csv(
        backlog, snapshot.workspace.locate("export")
    ).read()


def lookalike_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic raw lines with the warehouse's volume, skew and typical defects.

    They contain no real orders or customers, so they can be used for load tests and demos.
    """
    return inject_defects(generate_sales_like(Snapshot(spark, data_dir).staged()))
