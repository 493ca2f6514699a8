"""Output tables of the cleaning job: the processed zone and the quarantine."""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.dates import timestamp_from_nanos
from tillroll.runtime.storage import Folder, unique_name
from tillroll.sources.file_table import FileTable, MonthlyTable
from tillroll.sources.landing import CSV_DIALECT

MONTH_PARTITION_COLUMNS = ("year", "month")

# Path fragment that identifies zero-padded month partitions, such as ``month=01``.
PADDED_MONTH = "/month=0"

# Hadoop's local file system keeps a checksum beside each file, which goes stale on a manual edit.
_IGNORE_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Zone(MonthlyTable):
    """Cleaned lines in ``year=2024/month=1`` folders."""

    schema = schemas.ZONE
    partition_by = MONTH_PARTITION_COLUMNS

    def month_folders(self, year: int, month: int) -> list[str]:
        candidate_paths = {
            f"year={year}/month={month}",
            f"year={year}/month={month:02d}",
        }
        return sorted(filter(self.folder.exists, candidate_paths))


class LegacyZone(Zone):
    """A zone whose rows store the source file key and the processing time in epoch nanoseconds."""

    schema = schemas.LEGACY_ZONE


def from_legacy_zone(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and a microsecond-precision ``processed_at`` to legacy zone rows."""
    return df.withColumns(
        {
            "source_file": col("file_key"),
            "processed_at": timestamp_from_nanos("processed_at_ns"),
        }
    )


class Quarantine(FileTable):
    """Lines that failed validation, stored unchanged with their rejection reason and lineage."""

    schema = schemas.QUARANTINE

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files, since each task has only a few invalid lines."""
        return self.regroup(rows)


class CleanedFiles(FileTable):
    """One row per processed file or upload, recording whether its header was ``accepted``."""

    schema = schemas.struct(
        schemas.LINEAGE,
        uploaded_at=schemas.TIMESTAMP_NTZ,
        header=schemas.STRING,
        data_lines=schemas.BIGINT,
        accepted=schemas.BOOLEAN,
    )

    def refused(self) -> DataFrame:
        return self.read().filter("NOT accepted")


class ChangedDates(Folder):
    """A write-ahead log of dates that changed in the zone and are not yet synced to the warehouse.

    Each entry is written before the zone changes, so a date removed by a corrected file is still
    tracked even if the run fails and no rows remain for that date.
    """

    def note(self, dates: Iterable[date]) -> None:
        self.write_json(unique_name(), [day.isoformat() for day in dates])

    def open_notes(self) -> dict[str, list[str]]:
        return {name: self.read_json(name) for name in self.names()}

    def close(self, names: Iterable[str]) -> None:
        for name in filter(self.exists, names):
            self.move(name, f"_closed/{name}")


class Lake:
    """The outputs of the cleaning job under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.zone = Zone(spark, f"{root}/sales")
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.files = CleanedFiles(spark, f"{root}/files")
        self.changed_dates = ChangedDates(spark, f"{root}/_changed_dates")

    def tables(self) -> list[FileTable]:
        return [self.files, self.zone, self.quarantine]


class CsvExport(FileTable):
    """CSV files with a header, written so that every value round-trips losslessly.

    Null is written as an empty field and an empty string as ``""``. Spark reads both as null by
    default, so the reader sets ``nullValue`` to a sentinel that matches no real value. Reading
    fails if an edit has left a file malformed.
    """

    file_format = "csv"
    write_options = CSV_DIALECT
    _OWN_FILES = "part-*.csv"

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema
        self.read_options = {
            **CSV_DIALECT,
            **_IGNORE_LOCAL_CHECKSUMS,
            "mode": "FAILFAST",
            "enforceSchema": "false",
            "multiLine": "true",
            "nullValue": unique_name(),
            "pathGlobFilter": self._OWN_FILES,
        }

    def entries(self) -> list[str]:
        """List the export's part files. Other files in the directory are left untouched."""
        return fnmatch.filter(self.folder.names(), self._OWN_FILES)
