"""Load, upsert into and deduplicate the warehouse's sales table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, trim

from tillroll.operators.days import filter_dated_lines, count_null_dates
from tillroll.operators.joins import Lookup, build_lookup, join_lookup
from tillroll.operators.uploads import get_latest_upload
from tillroll.runtime.actions import observe_metrics, run_concurrently
from tillroll.runtime.scratch import Workspace, pin
from tillroll.schemas import ORDER_COLUMNS, SALES
from tillroll.sources.file_table import FileTable
from tillroll.sources.warehouse import SalesTable

log = logging.getLogger(__name__)

# Order lines have no primary key; order and product are the closest thing to a natural key.
LINE_KEY = ("order_id", "product_key")


@dataclass(frozen=True)
class LoadReport:
    """The dates a load overwrote, with counts of loaded rows and skipped undated rows."""

    dates: list[date]
    loaded_rows: int
    undated_rows: int


def line_key_columns() -> dict[str, Column]:
    """Return the derived columns of ``LINE_KEY``."""
    return {"product_key": trim("product_name")}


def find_existing_line_keys(sales: FileTable, line_keys: Lookup) -> DataFrame:
    """Return the key and ``_file`` of each existing row whose key is in ``line_keys``."""
    existing = (
        sales.located().withColumns(line_key_columns()).select(*LINE_KEY, "_file")
    )
    return join_lookup(existing, line_keys, LINE_KEY, "left_semi")


def overwrite_dates(sales: SalesTable, batch: DataFrame) -> LoadReport:
    """Overwrite all existing rows for the order dates in ``batch``.

    Dates are derived from the data, so backdated batches need no special handling. The load is
    idempotent: repeating it or retrying after an interruption produces the same table.
    """
    batch, get_metrics = observe_metrics(batch, count_null_dates())
    change, dates = sales.prepare_dates(filter_dated_lines(batch))
    (undated_rows,) = get_metrics()
    if undated_rows:
        log.warning("skipping %d rows without an order date", undated_rows)
    loaded_rows = sales.commit(change)
    log.info("loaded %d rows of %d days", loaded_rows, len(dates))
    return LoadReport(dates, loaded_rows, undated_rows)


def upsert_lines(sales: SalesTable, incoming: DataFrame) -> Lookup:
    """Upsert cleaned lines by order and product, and return the keys that already existed.

    ``incoming`` must have ``uploaded_at`` and ``upload_id``. For each key, the latest upload's
    lines replace all existing ones regardless of date; other rows for those dates are preserved.

    Only keys are shuffled to find the few that appear in several uploads or already exist.
    Full rows are then joined against just that subset.
    """
    sales.finish_interrupted()
    keyed = incoming.withColumns(line_key_columns())
    has_conflict = (F.min("upload_id") != F.max("upload_id")).alias("is_contested")
    latest_uploads = build_lookup(
        get_latest_upload(keyed, LINE_KEY, has_conflict).drop("uploaded_at")
    )

    resolved_conflicts = latest_uploads.rows.filter("is_contested").selectExpr(
        *LINE_KEY, "upload_id AS winner"
    )
    joined = sales.join(keyed, build_lookup(resolved_conflicts), LINE_KEY, "left")
    change, matches = run_concurrently(
        sales.spark,
        lambda: sales.prepare(joined.filter("winner IS NULL OR winner = upload_id")),
        lambda: pin(find_existing_line_keys(sales, latest_uploads).distinct()),
    )
    updated_keys = build_lookup(matches.select(*LINE_KEY).distinct())

    def drop_updated_lines(existing: DataFrame) -> DataFrame:
        return sales.join(
            existing.withColumns(line_key_columns()), updated_keys, how="left_anti"
        )

    sales.commit(sales.rewrite(change, matches, drop_updated_lines))
    return updated_keys


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Return the latest processed row per distinct order line, with its row count as ``copies``."""
    other_cols = [
        name for name in SALES.names if name not in (*ORDER_COLUMNS, "processed_at")
    ]
    deduplicated = df.groupBy(*ORDER_COLUMNS).agg(
        F.max(struct("processed_at", *other_cols)).alias("latest"),
        count("*").alias("copies"),
    )
    return deduplicated.select(*ORDER_COLUMNS, "latest.*", "copies")


def deduplicate_table(
    source: DataFrame, target: SalesTable, scratch: Workspace
) -> DataFrame:
    """Overwrite ``target`` with the deduplicated lines of ``source``; they may be the same table.

    Returns the retained rows with their ``copies`` count, readable as long as ``scratch`` exists.
    """
    deduplicated = scratch.keep(deduplicate_lines(source))
    target.overwrite(target.regroup(deduplicated))
    return deduplicated
