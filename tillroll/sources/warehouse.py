"""Warehouse tables, their storage layout and their catalog registration."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tillroll import schemas
from tillroll.operators.frames import empty_dataframe
from tillroll.operators.staging import stage_sales, staging_sql
from tillroll.runtime.storage import Folder
from tillroll.sources import catalog
from tillroll.sources.file_table import (
    ROWS_PER_FILE,
    PendingChange,
    FileTable,
    MonthlyTable,
)
from tillroll.sources.versioned_table import VersionedTable

ZONE_TABLE = "staging.zone_sales"
SALES_TABLE = "staging.sales_raw"
STAGING_VIEW = "staging.stg_sales"
FACT_TABLE = "analytics.fact_sales"
DAILY_SUMMARY_TABLE = "analytics.daily_sales_summary"
FIRST_PURCHASE_TABLE = "analytics.first_purchase"
CUSTOMER_MONTHS_TABLE = "staging.customer_months"
REJECTED_SALES_TABLE = "staging.rejected_sales"

_MONTH_SCHEMA = schemas.struct(order_month=schemas.INT)
_USED_KEYS = "_used_keys"

# Below this row count, a separate task and output file are not worth the overhead.
MIN_ROWS_PER_TASK = 20_000


def _to_month_key(date_col: str) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def _month_partition_dir(year: int, month: int) -> str:
    return f"order_month={year * 100 + month}"


class WarehouseTable(FileTable):
    """A large table exposed to SQL users through the catalog."""

    def __init__(self, spark: SparkSession, path: str, catalog_name: str | None = None):
        super().__init__(spark, path)
        self.catalog_name = catalog_name

    def register(self) -> None:
        """Create the directory and the catalog table if they do not exist."""
        if not self.folder.exists():
            self.folder.create()
        catalog.create_table(
            self.spark,
            self.catalog_name,
            self.folder.path,
            self.schema,
            required=self.required,
        )

    def after_change(self, change: PendingChange) -> None:
        """Refresh the catalog table, because the session caches its file listing."""
        if self.catalog_name:
            self.register()
            self.spark.catalog.refreshTable(self.catalog_name)


class MonthPartitionedTable(WarehouseTable, MonthlyTable):
    """Order lines in folders like ``order_month=202401``.

    The catalog name is a view with just the declared columns, over a partitioned table. A filter on
    ``order_date`` opens only its months' files. The view also hides a change's new files until all
    are in, and from then on its old ones, so SQL sees the old rows or the new ones wherever a
    commit stops.
    """

    partition_by = ("order_month",)

    def derived_partitions(self) -> dict[str, Column]:
        return {"order_month": _to_month_key("order_date")}

    def month_folders(self, year: int, month: int) -> list[str]:
        folder = _month_partition_dir(year, month)
        return [folder] if self.folder.exists(folder) else []

    def register(self, hidden_files: Sequence[str] = ()) -> None:
        """Register the partitioned table and its view to reflect the currently stored data."""
        if not self.catalog_name:
            return
        self.folder.create()
        table = f"{self.catalog_name}_by_month"
        table_schema = schemas.struct(self.schema, _MONTH_SCHEMA)
        catalog.create_table(
            self.spark, table, self.folder.path, table_schema, self.partition_by
        )
        catalog.register_partitions(self.spark, table)
        months = (folder.removeprefix("order_month=") for folder in self.entries())
        catalog.create_dated_view(
            self.spark,
            self.catalog_name,
            table,
            self.schema.names,
            [int(month) for month in months if month.isdigit()],
            self.required,
            hidden_files,
        )

    def before_change(self, change: PendingChange) -> PendingChange:
        """Record added and superseded files individually, since they will temporarily share
        partition directories."""
        if not self.entries():
            return change
        staging_dir = f"{change.folder}/new"
        added = [
            file.removeprefix(f"{staging_dir}/")
            for file in self.folder.files(staging_dir)
        ]
        superseded = [
            file for entry in change.superseded for file in self.folder.files(entry)
        ]
        return replace(change, superseded=superseded).noting(added=added)

    def after_change(self, change: PendingChange) -> None:
        self.register()

    def _swap_files(self, change: PendingChange) -> None:
        if "added" not in change.notes:
            super()._swap_files(change)
            return
        added = change.notes["added"]
        if pending_files := [file for file in added if not self.folder.exists(file)]:
            self.register(hidden_files=added)
        for file in pending_files:
            self.folder.move(f"{change.folder}/new/{file}", file)
        if change.superseded:
            self.register(hidden_files=change.superseded)
        self._move_out(change)
        for month_dir in {file.partition("/")[0] for file in change.superseded}:
            if self.folder.exists(month_dir) and not self.folder.names(month_dir):
                self.folder.move(month_dir, f"{change.folder}/emptied/{month_dir}")


class SalesTable(MonthPartitionedTable):
    """All loaded order lines."""

    schema = schemas.SALES

    def folders_since(self, start_date: date) -> list[str]:
        """List partitions from the month of ``start_date`` onward, plus the null-date partition."""
        start_month = start_date.year * 100 + start_date.month
        months = {
            folder: folder.removeprefix("order_month=") for folder in self.entries()
        }
        return [
            folder
            for folder, month in months.items()
            if not month.isdigit() or int(month) >= start_month
        ]


class UploadedSalesTable(SalesTable):
    """A sales table with lineage columns identifying each row's upload."""

    schema = schemas.struct(
        schemas.SALES,
        source_file=schemas.STRING,
        upload_id=schemas.BIGINT,
        uploaded_at=schemas.TIMESTAMP_NTZ,
    )


class ExternalSalesTable(SalesTable):
    """A read-only sales table at an external location, with any file layout."""

    register = WarehouseTable.register


class RejectedSalesTable(WarehouseTable):
    """Previously loaded rows that fail current validation, stored unchanged with the reason."""

    schema = schemas.struct(schemas.SALES, quarantine_reason=schemas.STRING)


class FactTable(MonthPartitionedTable):
    """Sales with surrogate keys, clustered by region and sorted by date within each month.

    Range partitioning with ``sale_key`` after region and date splits a large region, or even one
    heavily skewed day within it, into evenly sized files.
    """

    schema = schemas.FACT
    sort_by = ("region", "order_date", "sale_key")
    required = ("sale_key", "order_id", "order_date")

    def distribute(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows evenly, regardless of the session's shuffle settings.

        The partition count is explicit because AQE sizes partitions by compressed bytes and would
        coalesce those of a heavily duplicated line. The input partition ID breaks ties on the key.
        """
        row_count = df.count()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            row_count // ROWS_PER_FILE,
            min(row_count // MIN_ROWS_PER_TASK, parallelism),
            1,
        )
        range_cols = (*self.partition_by, *self.sort_by, "_task")
        with_partition_id = df.withColumn("_task", spark_partition_id())
        return with_partition_id.repartitionByRange(num_partitions, *range_cols).drop(
            "_task"
        )

    def before_change(self, change: PendingChange) -> PendingChange:
        if "greatest_key" not in change.notes:
            (max_key,) = self.preview(change).agg(F.max("sale_key")).first()
            change = change.noting(greatest_key=max_key)
        return super().before_change(change)

    def after_change(self, change: PendingChange) -> None:
        max_key = change.notes["greatest_key"]
        if max_key is not None and not self.folder.exists(f"{_USED_KEYS}/{max_key}"):
            self.folder.write_json(f"{_USED_KEYS}/{max_key}", {})
        super().after_change(change)

    def greatest_key(self) -> int:
        """Return the ``sale_key`` high-water mark, or 0 if there is none. Each change records its
        own maximum key."""
        return max(map(int, self.folder.names(_USED_KEYS)), default=0)


class MonthlyAggregateTable(WarehouseTable):
    """Aggregates partitioned by the month of ``date_column`` and overwritten per partition."""

    date_column: str
    partition_by = ("order_month",)

    def derived_partitions(self) -> dict[str, Column]:
        return {"order_month": _to_month_key(self.date_column)}

    def distribute(self, df: DataFrame) -> DataFrame:
        return self.regroup(df)

    def folders_of(self, dates: Collection[date]) -> list[str]:
        """List the existing partition directories for the months of ``dates``."""
        folders = {_month_partition_dir(day.year, day.month) for day in dates}
        return sorted(folders.intersection(self.entries()))

    def replace_months(
        self, df: DataFrame, dates: Collection[date], name: str | None = None
    ) -> None:
        """Overwrite the partitions for the months of ``dates`` with ``df``."""
        self.finish_interrupted()
        self.commit(self.prepare(df, superseded=self.folders_of(dates)), name)


class CustomerMonthsTable(MonthlyAggregateTable):
    """Monthly revenue per known customer, which is all the sales data the cohort mart needs."""

    schema = schemas.CUSTOMER_MONTHS
    date_column = "month"


class Warehouse:
    """The ``staging`` and ``analytics`` schemas under one root directory, created if missing.

    All state is stored in files, so catalog entries can be recreated at any time. ``prefix`` is
    prepended to the schema names so that multiple warehouses can share a catalog. ``sales_path``
    points to an external sales table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        sales_path: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.prefix = prefix
        self._sales_path = sales_path
        for schema in ("staging", "analytics"):
            catalog.create_schema(spark, self.name(schema), self._path(schema))

    def name(self, table: str) -> str:
        """Return the table's prefixed name in the session catalog."""
        return self.prefix + table

    @cached_property
    def sales(self) -> SalesTable:
        if self._sales_path:
            return ExternalSalesTable(
                self.spark, self._sales_path, self.name(SALES_TABLE)
            )
        return SalesTable(self.spark, self._path(SALES_TABLE), self.name(SALES_TABLE))

    @cached_property
    def rejected_sales(self) -> RejectedSalesTable:
        path = self._path(REJECTED_SALES_TABLE)
        name = self.name(REJECTED_SALES_TABLE)
        return RejectedSalesTable(self.spark, path, name)

    @cached_property
    def fact(self) -> FactTable:
        return FactTable(self.spark, self._path(FACT_TABLE), self.name(FACT_TABLE))

    @cached_property
    def customer_months(self) -> CustomerMonthsTable:
        path = self._path(CUSTOMER_MONTHS_TABLE)
        name = self.name(CUSTOMER_MONTHS_TABLE)
        return CustomerMonthsTable(self.spark, path, name)

    @cached_property
    def daily_summary(self) -> VersionedTable:
        return self._versioned(DAILY_SUMMARY_TABLE)

    @cached_property
    def first_purchase(self) -> VersionedTable:
        return self._versioned(FIRST_PURCHASE_TABLE)

    def mart(self, name: str) -> VersionedTable:
        """Return a precomputed table in the analytics schema."""
        return self._versioned(f"analytics.{name}")

    def file_tables(self) -> list[WarehouseTable]:
        """Return the tables that are updated at the file level."""
        return [self.sales, self.fact, self.customer_months, self.rejected_sales]

    def versioned_tables(self) -> list[VersionedTable]:
        """Return the marts and summaries that exist in storage."""
        names = (f"analytics.{name}" for name in self.folder.names("analytics"))
        return [self._versioned(name) for name in names if name != FACT_TABLE]

    def create_tables(self) -> None:
        """Create the sales, fact and daily summary tables if they do not exist."""
        self.sales.register()
        self.fact.register()
        if self.daily_summary.latest() is None:
            self.daily_summary.replace(
                empty_dataframe(self.spark, schemas.DAILY_SUMMARY)
            )
        else:
            self.daily_summary.register()

    def staging_view(self) -> DataFrame:
        """Create or replace the staging view over the catalog sales table, and read from it."""
        self.sales.require_settled()
        self.sales.register()
        view = self.name(STAGING_VIEW)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {staging_sql(self.name(SALES_TABLE))}"
        )
        return self.spark.table(view)

    def staged(self) -> DataFrame:
        """Read staged sales directly from files. Jobs do not need the view's calendar pruning."""
        return stage_sales(self.sales.read())

    def _versioned(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self._path(table), self.name(table))

    def _path(self, table: str) -> str:
        return self.folder.locate(table.replace(".", "/"))
