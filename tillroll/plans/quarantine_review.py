"""Export quarantined lines for the data team to review, then import and reprocess corrections."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillroll.operators.cleaning import cleaned_lines, quarantine_reason
from tillroll.operators.joins import build_lookup, join_lookup
from tillroll.plans.loads import LINE_KEY, line_key_columns, find_existing_line_keys
from tillroll.runtime.actions import run_concurrently
from tillroll.schemas import LINEAGE, RAW_COLUMNS
from tillroll.sources.file_table import MonthlyTable
from tillroll.sources.lake import CsvExport, Quarantine

log = logging.getLogger(__name__)

RELEASED = "released"
ALREADY_LOADED = "already_loaded"


def export_csv(df: DataFrame, path: str) -> CsvExport:
    """Overwrite the export at ``path`` with ``df``. An empty export contains no data file."""
    export = CsvExport(df.sparkSession, path, df.schema)
    log.info("exported %d rows to %s", export.overwrite(df), export.folder.path)
    return export


def import_csv(quarantine: Quarantine, path: str) -> int:
    """Import a manually corrected quarantine export and return its row count.

    Imported rows replace those from the same files and uploads. Other lines quarantined since the
    export are preserved.
    """
    corrected_df = CsvExport(quarantine.spark, path, quarantine.schema).read()
    lineage_keys = build_lookup(corrected_df.select(*LINEAGE.names).distinct())
    return quarantine.commit(
        quarantine.remove_keys(quarantine.prepare(corrected_df), lineage_keys)
    )


def _revalidate_lines(quarantine: Quarantine, sales: MonthlyTable) -> DataFrame:
    """Deduplicate and revalidate quarantined lines. The result does not re-read either table."""
    deduped_df = (
        quarantine.read()
        .groupBy(*RAW_COLUMNS, "corrupt_record")
        .agg(F.max(struct(*LINEAGE.names)).alias("origin"))
        .select(*RAW_COLUMNS, "corrupt_record", "origin.*")
    )
    derived_columns = {
        "quarantine_reason": quarantine_reason(deduped_df),
        **line_key_columns(),
    }
    lines = build_lookup(deduped_df.withColumns(derived_columns))

    existing_keys = find_existing_line_keys(sales, lines).select(*LINE_KEY).distinct()
    existing_keys = build_lookup(
        existing_keys.withColumn("outcome", lit(ALREADY_LOADED))
    )
    outcome = coalesce("quarantine_reason", "outcome", lit(RELEASED))
    return join_lookup(lines.rows, existing_keys, LINE_KEY, "left").withColumn(
        "outcome", outcome
    )


def reprocess(
    quarantine: Quarantine, sales: MonthlyTable, processed_at: datetime | None = None
) -> DataFrame:
    """Release quarantined lines that now pass validation and return each line's ``outcome``.

    ``sales`` is the warehouse sales table or the zone, and is committed first. If the job stops
    before the quarantine commit, the next run sees the released lines as already loaded, so none
    are lost or duplicated.
    """
    quarantine.finish_interrupted()
    sales.finish_interrupted()
    lines = _revalidate_lines(quarantine, sales)
    released_df = cleaned_lines(lines.filter(col("outcome") == RELEASED), processed_at)
    sales_change, quarantine_change = run_concurrently(
        sales.spark,
        lambda: sales.prepare(sales.regroup(released_df)),
        lambda: quarantine.prepare_all(lines.filter("quarantine_reason IS NOT NULL")),
    )
    released_count = sales.commit(sales_change)
    quarantined_count = quarantine.commit(quarantine_change)
    log.info(
        "released %d lines; %d stay in quarantine", released_count, quarantined_count
    )
    return lines
