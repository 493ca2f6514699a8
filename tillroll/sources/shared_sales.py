"""A sales table that supports concurrent loads and dashboard reads.

Each load writes to its own directory and then creates a single commit marker. It never modifies
another load's files, so it needs no lock and cannot cause lost updates. Visible rows are resolved
at read time (merge-on-read) from the markers that exist at that moment:

* base table rows are hidden for every date covered by a load;
* for each date and source file, only rows from the latest upload are visible.

The result is independent of commit order, and each load becomes visible atomically. ``publish``
then applies the loads to the base table as a regular load of their dates, so they also appear in
its catalog table, the views and the marts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.dates import is_in_dates
from tillroll.operators.days import collect_distinct_dates, replace_days
from tillroll.operators.frames import conform_to_schema
from tillroll.operators.joins import join_lookup, build_lookup_with_metrics
from tillroll.operators.uploads import ARRIVAL_ORDER
from tillroll.runtime.storage import Folder, unique_name
from tillroll.sources.warehouse import SalesTable

_COMMITTED = "_committed"
_MERGED = "_merged"
_PUBLISHED = "_published"
_REPLACEMENT_KEY = ("order_date", "source_file")
_LINEAGE_SCHEMA = schemas.struct(
    source_file=schemas.STRING,
    upload_id=schemas.BIGINT,
    uploaded_at=schemas.TIMESTAMP_NTZ,
    load=schemas.STRING,
)
_ROWS_SCHEMA = schemas.struct(schemas.SALES, _LINEAGE_SCHEMA)
_CLAIMS_SCHEMA = schemas.struct(_LINEAGE_SCHEMA, order_date=schemas.DATE)


class SharedSalesTable:
    """Loads stored at ``path``, overlaid on a ``base`` table that only ``publish`` modifies."""

    def __init__(self, base: SalesTable, path: str):
        self.base = base
        self.spark = base.spark
        self.folder = Folder(base.spark, path)

    def prepare(self, lines: DataFrame) -> str:
        """Write the cleaned lines of complete uploads as an uncommitted load and return its ID.

        Also writes ``claims``, a manifest of the load's uploads for each date and source file.
        """
        load_id = unique_name()
        df = conform_to_schema(lines.withColumn("load", lit(load_id)), _ROWS_SCHEMA)
        df.sortWithinPartitions("order_date").write.parquet(
            self.folder.locate(f"{load_id}/rows")
        )
        manifest = self._part([load_id], "rows", _CLAIMS_SCHEMA).distinct()
        manifest.write.parquet(self.folder.locate(f"{load_id}/claims"))
        return load_id

    def commit(self, load_id: str) -> None:
        self.folder.write_json(f"{_COMMITTED}/{load_id}", {})

    def load(self, lines: DataFrame) -> None:
        """Prepare and commit a load. If an upload is loaded twice, only one copy is visible."""
        self.commit(self.prepare(lines))

    def read(self) -> DataFrame:
        """Return the current table, with lineage for loaded rows. Later loads do not affect it."""
        base = conform_to_schema(self.base.read(), _ROWS_SCHEMA)
        load_ids = self.folder.names(_COMMITTED)
        return replace_days(base, *self._winning_rows(load_ids)) if load_ids else base

    def publish(self) -> list[date]:
        """Overwrite the base table for the dates in unpublished loads and return those dates.

        Uses the same commit as a daily run: SQL readers of the catalog table see all dates change
        atomically, and a rerun completes an interrupted commit. Only one publisher may run at a
        time, but loads can run concurrently.
        """
        self.base.finish_interrupted()
        load_ids = self.folder.names(_COMMITTED)
        new_load_ids = sorted(set(load_ids).difference(self.folder.names(_PUBLISHED)))
        if not new_load_ids:
            return []
        (dates,) = (
            self._part(new_load_ids, "claims", _CLAIMS_SCHEMA)
            .agg(collect_distinct_dates())
            .first()
        )
        latest_rows, _ = self._winning_rows(load_ids, dates)
        change, _ = self.base.prepare_dates(self.base.regroup(latest_rows))
        self.base.commit(change)
        for load_id in new_load_ids:
            self.folder.write_json(f"{_PUBLISHED}/{load_id}", {})
        return dates

    def consolidate(self) -> None:
        """Compact the committed loads into one, so reads do not slow down as loads accumulate.

        The compacted load contains the latest uploads, so readers see the same data while the old
        markers still exist, and other loads can run concurrently.
        """
        load_ids = self.folder.names(_COMMITTED)
        if len(load_ids) > 1:
            latest_rows, _ = self._winning_rows(load_ids)
            self.load(latest_rows)
            for load_id in load_ids:
                self.folder.move(f"{_COMMITTED}/{load_id}", f"{_MERGED}/{load_id}")

    def _winning_rows(
        self, load_ids: list[str], target_dates: list[date] | None = None
    ) -> tuple[DataFrame, list[date]]:
        """Return the latest upload's rows for each date and source file, and the dates covered."""
        date_filter = (
            lit(True)
            if target_dates is None
            else is_in_dates("order_date", target_dates)
        )
        grouped = (
            self._part(load_ids, "claims", _CLAIMS_SCHEMA)
            .filter(date_filter)
            .groupBy(*_REPLACEMENT_KEY)
        )
        latest_uploads = grouped.agg(
            F.max(struct(*ARRIVAL_ORDER, "load")).alias("best")
        )
        latest_uploads = latest_uploads.select(
            *_REPLACEMENT_KEY, "best.upload_id", "best.load"
        )
        latest_uploads, dates = build_lookup_with_metrics(
            latest_uploads, collect_distinct_dates()
        )
        candidate_rows = self._part(load_ids, "rows", _ROWS_SCHEMA).filter(date_filter)
        return join_lookup(candidate_rows, latest_uploads, how="left_semi"), dates

    def _part(
        self, load_ids: Iterable[str], subdir: str, schema: StructType
    ) -> DataFrame:
        paths = (self.folder.pattern(f"{load_id}/{subdir}") for load_id in load_ids)
        return self.spark.read.schema(schema).parquet(*paths)
