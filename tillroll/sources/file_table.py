"""A table stored as a plain directory of data files, with crash-safe row replacement.

Spark's overwrite modes delete whole partitions before writing, so a failure can lose rows that
should have been retained. Here a change is applied in two phases:

* ``prepare``: Spark writes the new files to a staging directory, where they can be validated.
* ``commit``: the superseded files are moved out and the new ones in. A manifest of the change is
  written first, so the next writer can complete the commit after a failure.

Superseded files are archived under ``_changes``; nothing is deleted. A table supports one writer
at a time. Use ``shared_sales`` for concurrent writers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillroll.errors import (
    ConstraintViolationError,
    IncompleteCommitError,
    WriteConflictError,
)
from tillroll.functions.dates import is_in_dates
from tillroll.operators.days import collect_distinct_dates
from tillroll.operators.frames import conform_to_schema, empty_dataframe
from tillroll.operators.joins import Lookup, join_lookup, join_sparse
from tillroll.runtime.actions import observe_metrics
from tillroll.runtime.storage import Folder, unique_name

_PENDING_FILE = "_pending.json"
_APPLIED_FOLDER = "_applied"
_CHANGES_FOLDER = "_changes"

# Target for jobs that control file sizes: around 100 MB of Parquet.
ROWS_PER_FILE = 5_000_000

# An ``entries`` argument limits a method to those files and directories. This selects them all.
WHOLE_TABLE = ("",)


@dataclass(frozen=True)
class PendingChange:
    """A staged, uncommitted change. ``notes`` holds metadata that is persisted with it."""

    folder: str
    earlier_changes: int
    new_rows: int
    kept_rows: int
    superseded: list[str]
    notes: dict[str, Any] = field(default_factory=dict)

    def noting(self, **notes: Any) -> PendingChange:
        return replace(self, notes={**self.notes, **notes})


class FileTable:
    """Base class for file-based tables. Subclasses declare the schema and storage layout."""

    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    file_format = "parquet"
    read_options: Mapping[str, str] = {}
    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def completed(self, rows: DataFrame) -> DataFrame:
        """Hook to finalize rows after the sort within partitions, just before they are written."""
        return rows

    def derived_partitions(self) -> dict[str, Column]:
        """Return expressions for derived integer partition columns that are not in the schema."""
        return {}

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Distribute rows across write tasks. By default, keep the existing partitioning.

        Sales arrive roughly in date order, so each task writes to few partition directories.
        Skipping the shuffle also keeps a skewed date from overloading a single task.
        """
        return rows

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns so that not every task writes to every partition.

        Adaptive query execution splits skewed partitions into normally sized tasks.
        """
        return rows.withColumns(self.derived_partitions()).hint(
            "rebalance", *self.partition_by
        )

    def join(
        self,
        rows: DataFrame,
        lookup: Lookup,
        join_keys: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Apply ``join_sparse`` to rows being written, rebalancing any that are shuffled."""
        return join_sparse(rows, lookup, join_keys, how, self.regroup)

    def before_change(self, change: PendingChange) -> PendingChange:
        """Pre-commit hook: return the change to persist, just before its files are swapped."""
        return change

    def after_change(self, change: PendingChange) -> None:
        """Post-commit hook: called once a change is visible, and again if it needs recovery."""

    def entries(self) -> list[str]:
        """List the table's top-level files and partition directories."""
        return self.folder.names()

    def is_empty(self) -> bool:
        self.require_settled()
        return not self.entries()

    def require_settled(self) -> None:
        """Raise ``IncompleteCommitError`` if a commit is in progress or was interrupted."""
        if self.folder.exists(_PENDING_FILE):
            raise IncompleteCommitError(
                f"{self.folder.path} is being changed; if its writer has stopped, run it again"
            )

    def leftovers(self) -> list[str]:
        """List the directories that hold superseded files or uncommitted changes."""
        self.require_settled()
        return [
            f"{_CHANGES_FOLDER}/{name}" for name in self.folder.names(_CHANGES_FOLDER)
        ]

    def scan(
        self, entries: Sequence[str] = WHOLE_TABLE, schema: StructType | None = None
    ) -> DataFrame:
        """Scan existing files, exposing their partition columns and Spark's ``_metadata``."""
        return self._load(entries, "", schema or self.schema)

    def read(self, entries: Sequence[str] = WHOLE_TABLE) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written."""
        if self.is_empty() or not entries:
            return empty_dataframe(self.spark, self.schema)
        return self.scan(entries).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def located(self, entries: Sequence[str] = WHOLE_TABLE) -> DataFrame:
        """Return the current rows, with each row's file path in a ``_file`` column."""
        if self.is_empty() or not entries:
            return empty_dataframe(self.spark, self.schema).withColumn("_file", lit(""))
        return self.scan(entries).withColumn("_file", col("_metadata.file_path"))

    def append(self, rows: DataFrame, name: str | None = None) -> int:
        """Append rows and return the row count. See ``commit`` for ``name``."""
        return self.commit(self.prepare(rows), name)

    def overwrite(self, rows: DataFrame) -> int:
        """Replace all rows. The new ``rows`` may be derived from the table itself."""
        return self.commit(self.prepare_all(rows))

    def prepare_all(self, rows: DataFrame) -> PendingChange:
        """Stage ``rows`` to replace the whole table."""
        self.finish_interrupted()
        return self.prepare(rows, superseded=self.entries())

    def begin(self) -> PendingChange:
        """Start an empty change for ``rewrite`` to extend."""
        self.finish_interrupted()
        return PendingChange(
            f"{_CHANGES_FOLDER}/{unique_name()}",
            self.folder.count(_APPLIED_FOLDER),
            0,
            0,
            [],
        )

    def prepare(self, rows: DataFrame, superseded: Sequence[str] = ()) -> PendingChange:
        """Stage ``rows`` to replace the ``superseded`` entries."""
        change = self.begin()
        return replace(
            change, new_rows=self._write(rows, change.folder), superseded=[*superseded]
        )

    def rewrite(
        self,
        change: PendingChange,
        matched_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> PendingChange:
        """Extend a change to rewrite the files listed in ``matched_df`` using ``transform``.

        Collecting the paths is safe: they are a subset of the file listing that the driver holds
        for any scan of the table.
        """
        uris = matched_df.select("_file").distinct().collect()
        files = sorted(self.folder.relative(uri) for (uri,) in uris)
        retained_count = (
            self._write(transform(self.scan(files)), change.folder) if files else 0
        )
        return replace(change, kept_rows=retained_count, superseded=files)

    def remove_where(
        self,
        change: PendingChange,
        condition: Column,
        entries: Sequence[str] = WHOLE_TABLE,
    ) -> PendingChange:
        """Extend a change to delete the existing rows that match ``condition``."""
        is_retained = ~condition.eqNullSafe(True)
        return self.rewrite(
            change,
            self.located(entries).filter(condition),
            lambda df: df.filter(is_retained),
        )

    def remove_keys(self, change: PendingChange, keys: Lookup) -> PendingChange:
        """Extend a change to delete the existing rows that match a row in ``keys``."""
        matched_df = join_lookup(self.located(), keys, how="left_semi")
        return self.rewrite(
            change, matched_df, lambda rows: self.join(rows, keys, how="left_anti")
        )

    def preview(self, change: PendingChange) -> DataFrame:
        """Scan a change's staged files so they can be validated before the commit."""
        staging_dir = f"{change.folder}/new"
        return self._load([staging_dir], staging_dir, self.schema)

    def commit(self, change: PendingChange, name: str | None = None) -> int:
        """Commit a change and return its number of new rows.

        ``name`` is an idempotency key: only the first change committed under it takes effect.
        """
        name = name or unique_name()
        if self.has_applied(name):
            return change.new_rows
        if self.folder.count(_APPLIED_FOLDER) != change.earlier_changes:
            raise WriteConflictError(
                f"{self.folder.path} changed after {change.folder} was prepared"
            )
        if not self.folder.exists(f"{change.folder}/new"):
            raise WriteConflictError(
                f"the files of {self.folder.locate(change.folder)} have expired"
            )
        change = self.before_change(change)
        self.folder.write_json(_PENDING_FILE, {"name": name, "change": asdict(change)})
        self._apply(change, name)
        return change.new_rows

    def has_applied(self, name: str) -> bool:
        """Return whether a change was committed under this name."""
        self.finish_interrupted()
        return self.folder.exists(f"{_APPLIED_FOLDER}/{name}.json")

    def applied(self, name: str) -> PendingChange | None:
        """Return the change committed under this name, if any."""
        if not self.has_applied(name):
            return None
        return PendingChange(
            **self.folder.read_json(f"{_APPLIED_FOLDER}/{name}.json")["change"]
        )

    def finish_interrupted(self) -> PendingChange | None:
        """Complete and return an interrupted commit, if any. Writers call this before reading."""
        if not self.folder.exists(_PENDING_FILE):
            return None
        manifest = self.folder.read_json(_PENDING_FILE)
        change = PendingChange(**manifest["change"])
        self._apply(change, manifest["name"])
        return change

    def _write(self, rows: DataFrame, change_dir: str) -> int:
        """Stage rows and return the count, checking required columns for nulls in the same pass."""
        df = self.distribute(
            conform_to_schema(rows, self.schema).withColumns(self.derived_partitions())
        )
        df, get_metrics = observe_metrics(df, count("*"), *map(count, self.required))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df = self.completed(df)
        writer = df.write.partitionBy(*self.partition_by).options(**self.write_options)
        writer.save(
            self.folder.locate(f"{change_dir}/new"), self.file_format, mode="append"
        )

        row_count, *non_null_counts = get_metrics()
        null_counts = {
            name: row_count - n
            for name, n in zip(self.required, non_null_counts)
            if n < row_count
        }
        if null_counts:
            raise ConstraintViolationError(
                f"{self.folder.path}: nulls in required columns: {null_counts}"
            )
        return row_count

    def _apply(self, change: PendingChange, name: str) -> None:
        self._swap_files(change)
        self.after_change(change)
        self.folder.move(_PENDING_FILE, f"{_APPLIED_FOLDER}/{name}.json")

    def _swap_files(self, change: PendingChange) -> None:
        self._move_out(change)
        if change.new_rows or change.kept_rows:
            self._move_in(f"{change.folder}/new/", "")

    def _move_out(self, change: PendingChange) -> None:
        for entry in change.superseded:
            archive_path = f"{change.folder}/old/{entry}"
            if not self.folder.exists(archive_path):
                self.folder.move(entry, archive_path)

    def _move_in(self, source: str, target: str) -> None:
        """Merge a staged directory into the table. New directories need only a single rename."""
        for entry in self.folder.names(source):
            if self.folder.is_folder(target + entry):
                self._move_in(f"{source}{entry}/", f"{target}{entry}/")
            else:
                self.folder.move(source + entry, target + entry)

    def _load(
        self, entries: Sequence[str], base_dir: str, schema: StructType
    ) -> DataFrame:
        read_schema = StructType(list(schema.fields))
        for column in self.partition_by:
            if column not in schema.names:
                read_schema.add(column, "integer")
        reader = self.spark.read.format(self.file_format).schema(read_schema)
        if list(entries) != [base_dir]:
            reader = reader.option("basePath", self.folder.locate(base_dir))
        return reader.load(
            [self.folder.pattern(entry) for entry in entries], **self.read_options
        )


class MonthlyTable(FileTable, ABC):
    """Order lines partitioned by month. Operations on given dates list only their partitions.

    Files are sorted by date, so a date filter can skip most of them using file statistics.
    """

    sort_by = ("order_date",)

    @abstractmethod
    def month_folders(self, year: int, month: int) -> list[str]:
        """Return a month's partition directories, or an empty list if it has no rows."""

    def folders_of(self, dates: Collection[date]) -> list[str]:
        """Return the partition directories that cover the given dates."""
        months = sorted({(day.year, day.month) for day in dates})
        return [folder for month in months for folder in self.month_folders(*month)]

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read only the rows for the given dates."""
        return self.read(self.folders_of(dates)).filter(
            is_in_dates("order_date", dates)
        )

    def prepare_dates(
        self, rows: DataFrame, misfiled: bool = False
    ) -> tuple[PendingChange, list[date]]:
        """Stage an overwrite of the dates present in ``rows``; return the change and those dates.

        With ``misfiled``, scan the whole table to also find rows stored in the wrong partition.
        """
        rows, get_metrics = observe_metrics(rows, collect_distinct_dates())
        change = self.prepare(rows)
        (dates,) = get_metrics()
        entries = WHOLE_TABLE if misfiled else self.folders_of(dates)
        return (
            self.remove_where(change, is_in_dates("order_date", dates), entries),
            dates,
        )
