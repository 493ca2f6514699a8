"""A snapshot of a sales platform's state, exported as one Parquet table per dataset.

Named queries treat the snapshot as read-only. When a job needs landed files, a zone or a warehouse,
they are restored from the snapshot, row for row, into a new directory on shared storage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    first,
    floor,
    min_by,
    when,
    xxhash64,
)

from tillroll import schemas
from tillroll.operators.staging import stage_sales
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import Workspace
from tillroll.runtime.storage import unique_name
from tillroll.sources.file_table import FileTable
from tillroll.sources.inbox import read_inbox_stream
from tillroll.sources.lake import PADDED_MONTH, Lake, LegacyZone, Quarantine
from tillroll.sources.landing import LandingArea
from tillroll.sources.warehouse import Warehouse

TABLES = {
    "raw_sales": schemas.UPLOADED_LINE,
    "uploads": schemas.UPLOADS,
    "csv_lines": schemas.struct(
        file_key=schemas.STRING, line_no=schemas.BIGINT, line_text=schemas.STRING
    ),
    "zone_sales": schemas.LEGACY_ZONE,
    "warehouse_sales": schemas.SALES,
    "fact_history": schemas.FACT,
    "quarantine_backlog": schemas.struct(
        schemas.RAW_LINE, quarantine_reason=schemas.STRING
    ),
}

# Longer files are restored in multiple parts, so no single task has to write the whole file.
LINES_PER_PART = 250_000

# Keys that do not match stay escaped, as they could cause path traversal or create hidden files.
_PLAIN_KEY_PATTERN = re.compile(
    r"(?!file_key=)(?:[A-Za-z0-9][\w=-]*/)*[A-Za-z0-9][\w.-]*\.csv", re.ASCII
)


def _split_into_parts(lines: DataFrame) -> DataFrame:
    """Split files into parts, repeating the header in each part after the first."""
    with_part = lines.withColumn("part", floor(col("line_no") / LINES_PER_PART))
    first_lines = (
        with_part.filter(col("line_text") != "")
        .groupBy("file_key", "part")
        .agg(min_by("line_text", "line_no").alias("top"))
    )
    file_window = Window.partitionBy("file_key").orderBy("part")
    preceding_parts = file_window.rowsBetween(Window.unboundedPreceding, -1)
    headers = first_lines.select(
        "file_key", "part", first("top").over(preceding_parts).alias("line_text")
    )
    return with_part.unionByName(
        headers.dropna(subset="line_text"), allowMissingColumns=True
    )


class _MonthPaddingZone(LegacyZone):
    """A zone that zero-pads a row's month partition if its ``file_key`` has a padded month."""

    def derived_partitions(self) -> dict[str, Column]:
        needs_padding = col("file_key").contains(PADDED_MONTH) & col("month").between(
            1, 9
        )
        return {
            "month": concat(
                when(needs_padding, "0").otherwise(""), col("month").cast("string")
            )
        }


class Snapshot:
    """The tables in ``data_dir``, plus a workspace for job output.

    The workspace is created on first write. It outlives the query because the result reads from it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._run_name = unique_name()

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self._run_name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self._path(name))

    def staged(self) -> DataFrame:
        """Return ``warehouse_sales`` with the staging transformation applied."""
        return stage_sales(self.table("warehouse_sales"))

    @cached_property
    def lake(self) -> Lake:
        """A lake whose zone and quarantine are initially empty."""
        return Lake(self.spark, self.workspace.locate("lake"))

    @cached_property
    def landing(self) -> LandingArea:
        """The landing area, empty until populated by ``landed_files`` or ``file_arrivals``."""
        self.workspace.create("landing")
        return LandingArea(self.spark, self.workspace.locate("landing"))

    def empty_warehouse(self) -> Warehouse:
        return self._warehouse(sales_path=None)

    def readable_warehouse(self) -> Warehouse:
        """Return a warehouse using ``warehouse_sales`` in place, for jobs that only read sales."""
        warehouse = self._warehouse(sales_path=self._path("warehouse_sales"))
        if not warehouse.sales.folder.exists():
            raise FileNotFoundError(warehouse.sales.folder.path)
        return warehouse

    def restored_warehouse(self) -> Warehouse:
        """Return a warehouse with a copy of ``warehouse_sales``, for jobs that write to it."""
        warehouse = self.empty_warehouse()
        warehouse.sales.append(self.table("warehouse_sales"))
        return warehouse

    def restored_zone(self, padded_folders: bool = False) -> LegacyZone:
        """Restore ``zone_sales`` unchanged, partitioned by year and month.

        With ``padded_folders``, rows from zero-padded partitions like ``month=01`` stay padded.
        """
        path = self.workspace.locate("legacy/sales")
        zone_cls = _MonthPaddingZone if padded_folders else LegacyZone
        zone_cls(self.spark, path).append(self.table("zone_sales"))
        return LegacyZone(self.spark, path)

    def restored_quarantine(self) -> Quarantine:
        """Populate the lake's quarantine from ``quarantine_backlog`` and return it."""
        self.lake.quarantine.append(self.table("quarantine_backlog"))
        return self.lake.quarantine

    @contextmanager
    def copies_without_history(self) -> Iterator[dict[str, FileTable]]:
        """Yield copies of the zone, quarantine, sales and fact tables, keyed by dataset name.

        Files superseded by a job are deleted when the ``with`` block exits. This is safe because
        this run wrote all of them and the snapshot still contains their rows.
        """
        fact = self.empty_warehouse().fact
        zone, quarantine, warehouse, _ = run_concurrently(
            self.spark,
            self.restored_zone,
            self.restored_quarantine,
            self.restored_warehouse,
            lambda: fact.append(self.table("fact_history")),
        )
        tables = (zone, quarantine, warehouse.sales, fact)
        yield dict(zip(("zone", "quarantine", "warehouse", "fact_sales"), tables))
        for table in tables:
            relative_path = table.folder.path.removeprefix(f"{self.workspace.path}/")
            for name in table.leftovers():
                self.workspace.discard(f"{relative_path}/{name}")

    def landed_files(self) -> LandingArea:
        """Populate the landing area with every file in ``csv_lines`` and return it."""
        return next(self.file_arrivals(waves=1))

    def file_arrivals(self, waves: int) -> Iterator[LandingArea]:
        """Land the files in ``csv_lines`` in ``waves`` batches, yielding after each batch."""
        (
            _split_into_parts(self.table("csv_lines"))
            .repartition("file_key", "part")
            .sortWithinPartitions("file_key", "part", asc_nulls_first("line_no"))
            .drop("line_no")
            .write.partitionBy("file_key", "part")
            .text(self.landing.locate("_outbox"))
        )
        pending_dirs = self.landing.names("_outbox")
        for batch_index in range(waves):
            for partition_dir in pending_dirs[batch_index::waves]:
                self._land(partition_dir)
            yield self.landing

    def row_arrivals(self) -> Iterator[DataFrame]:
        """Deliver ``raw_sales`` to the inbox in two batches, yielding the inbox stream after each.

        Rows are batched by the sign of their hash, so uploads span batches and some older orders
        arrive late.
        """
        raw_sales = self.table("raw_sales")
        is_early = xxhash64("order_id", "unit_price", "upload_id") < 0
        batches = {
            "early": raw_sales.filter(is_early),
            "late": raw_sales.filter(~is_early),
        }

        def write_batch(name: str) -> None:
            batches[name].write.parquet(self.workspace.locate(f"outbox/{name}"))

        run_concurrently(self.spark, *(partial(write_batch, name) for name in batches))
        for name in batches:
            self.workspace.move(f"outbox/{name}", f"inbox/{name}")
            yield read_inbox_stream(self.spark, self.workspace.locate("inbox"))

    def _land(self, partition_dir: str) -> None:
        file_key = unquote(partition_dir.removeprefix("file_key="))
        source_dir = f"_outbox/{partition_dir}"
        parts = self.landing.names(source_dir)
        if len(parts) == 1 and _PLAIN_KEY_PATTERN.fullmatch(file_key):
            (file,) = self.landing.names(f"{source_dir}/{parts[0]}")
            self.landing.move(f"{source_dir}/{parts[0]}/{file}", file_key)
        else:
            self.landing.move(source_dir, partition_dir)

    def _warehouse(self, sales_path: str | None) -> Warehouse:
        prefix = f"run_{self._run_name}_"
        return Warehouse(
            self.spark, self.workspace.locate("warehouse"), prefix, sales_path
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
