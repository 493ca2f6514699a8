"""Apply the current cleaning rules to rows loaded by older versions of the cleaning job."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql.functions import col

from tillroll.functions.rules import VALIDATION_RULES_WITH_DATE, first_failed_rule
from tillroll.operators.cleaning import JOB_VERSION, standardize_lines
from tillroll.runtime.actions import run_concurrently
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpgradeReport:
    kept_rows: int
    cleaned_rows: int
    quarantined_rows: int


def upgrade_sales(
    warehouse: Warehouse, processed_at: datetime | None = None
) -> UpgradeReport:
    """Reprocess rows from older job versions and move the invalid ones to ``rejected_sales``.

    Current-version rows are unchanged, and files containing only such rows are not rewritten.
    Rejected rows are committed first, with a hash of their source file names as the idempotency
    key. If a run stops before the sales commit, the retry finds the same files and does not
    duplicate the rejected rows.
    """
    sales = warehouse.sales
    quarantine = warehouse.rejected_sales
    sales.finish_interrupted()
    is_outdated = ~col("job_version").eqNullSafe(JOB_VERSION)
    outdated_df = sales.read().filter(is_outdated)
    outdated_df = outdated_df.withColumn(
        "quarantine_reason", first_failed_rule(VALIDATION_RULES_WITH_DATE)
    )
    valid_df = standardize_lines(
        outdated_df.filter("quarantine_reason IS NULL"), processed_at
    )
    sales_change, quarantine_change, unchanged_count = run_concurrently(
        warehouse.spark,
        lambda: sales.remove_where(sales.prepare(valid_df), is_outdated),
        lambda: quarantine.prepare(outdated_df.filter("quarantine_reason IS NOT NULL")),
        sales.read().filter(~is_outdated).count,
    )
    if sales_change.superseded:
        quarantine.commit(
            quarantine_change,
            sha256("\n".join(sales_change.superseded).encode()).hexdigest(),
        )
        sales.commit(sales_change)
    report = UpgradeReport(
        unchanged_count, sales_change.new_rows, quarantine_change.new_rows
    )
    log.info("%s", report)
    return report
