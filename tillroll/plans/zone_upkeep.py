"""Processed zone maintenance: date-level overwrites, catalog registration and file statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from tillroll import schemas
from tillroll.operators.frames import empty_dataframe, union_all
from tillroll.sources import catalog
from tillroll.sources.file_table import FileTable
from tillroll.sources.lake import MONTH_PARTITION_COLUMNS, Quarantine, Zone

log = logging.getLogger(__name__)

_FILE_STATS_SCHEMA = schemas.struct(
    file=schemas.STRING,
    year=schemas.INT,
    month=schemas.INT,
    bytes=schemas.BIGINT,
    row_count=schemas.BIGINT,
    first_date=schemas.DATE,
    last_date=schemas.DATE,
)


def replace_zone_dates(zone: Zone, batch_df: DataFrame) -> int:
    """Overwrite the dates present in the cleaned ``batch_df``, leaving other dates unchanged."""
    change, _ = zone.prepare_dates(batch_df, misfiled=True)
    return zone.commit(change)


def read_month(zone: Zone, year: int, month: int) -> DataFrame:
    """Read one month of the zone without listing other months' partition directories."""
    df = zone.read(zone.month_folders(year, month))
    return df.filter((col("year") == year) & (col("month") == month))


def register_zone(zone: Zone, table_name: str) -> DataFrame:
    """Register the zone as a catalog table. Call again to discover new partitions."""
    catalog.create_table(
        zone.spark, table_name, zone.folder.path, zone.schema, zone.partition_by
    )
    catalog.register_partitions(zone.spark, table_name)
    return zone.spark.table(table_name)


def list_files(table: FileTable) -> DataFrame:
    """List the URI (``file``) and size (``bytes``) of each data file without opening it."""
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(table.folder.pattern())
    return files_df.selectExpr("_metadata.file_path AS file", "length AS bytes")


def get_file_stats(table: Zone | Quarantine) -> DataFrame:
    """Return the month partition, size, row count and date range of each data file."""
    if table.is_empty():
        log.warning("%s holds no data files", table.folder.path)
        return empty_dataframe(table.spark, _FILE_STATS_SCHEMA)
    has_date_type = table.schema["order_date"].dataType == schemas.DATE
    order_date = col("order_date") if has_date_type else lit(None).cast("date")
    row_stats = table.scan().groupBy(col("_metadata.file_path").alias("file"))
    row_stats = row_stats.agg(
        count("*").alias("row_count"),
        F.min(order_date).alias("first_date"),
        F.max(order_date).alias("last_date"),
    )
    relative_path = table.folder.relative_column(col("file"))
    partition_values = {
        column: regexp_extract(relative_path, f"(?:^|/){column}=([^/]+)/", 1).try_cast(
            "int"
        )
        for column in MONTH_PARTITION_COLUMNS
    }
    files_df = (
        list_files(table).join(row_stats, "file", "left").fillna(0, ["row_count"])
    )
    return files_df.withColumns(partition_values).select(*_FILE_STATS_SCHEMA.names)


def get_folder_stats(zone: Zone, quarantine: Quarantine) -> DataFrame:
    """Summarize rows, dates, files and bytes per non-empty partition, skipping missing tables."""
    tables_by_area = {"sales": zone, "quarantine": quarantine}
    file_stats_df = union_all(
        get_file_stats(table).withColumn("area", lit(area))
        for area, table in tables_by_area.items()
    )
    partition_stats_df = file_stats_df.groupBy("area", *MONTH_PARTITION_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("file_count"),
        F.sum("bytes").alias("total_bytes"),
    )
    return partition_stats_df.filter(col("row_count") > 0)
