"""Build the marts from the staging view, then test and publish them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from tillroll.errors import ConstraintViolationError
from tillroll.operators import marts
from tillroll.operators.frames import union_all
from tillroll.quality.constraints import count_key_violations, run_not_null_tests
from tillroll.runtime.actions import run_concurrently
from tillroll.schemas import DAILY_SUMMARY_KEY
from tillroll.sources.versioned_table import VersionedTable
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A dashboard table, defined by a transformation of staged lines and its not-null columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    not_null: tuple[str, ...]
    revenue_column: str = "total_revenue"


REGION_MART = Mart(
    "mart_sales_by_region", marts.sales_by_region, ("month", "region", "total_revenue")
)
PRODUCT_MART = Mart(
    "mart_product_performance", marts.product_performance, ("product_name",)
)
COHORT_MART = Mart(
    "mart_customer_cohorts", marts.customer_cohorts, ("cohort_month",), "cohort_revenue"
)
MARTS = (REGION_MART, PRODUCT_MART, COHORT_MART)

# The sales table's name in test results, and its not-null columns.
SOURCE = "warehouse_sales"
SOURCE_NOT_NULL = ("order_id", "unit_price")


@dataclass(frozen=True)
class PublishResult:
    """The audit result and publish status of a rebuilt mart."""

    mart: Mart
    candidate_rows: int
    failures: int

    @property
    def published(self) -> bool:
        return self.failures == 0


def build_mart(warehouse: Warehouse, mart: Mart, staged: DataFrame) -> DataFrame:
    """Build a mart, replace its previous version and return the stored rows."""
    return warehouse.mart(mart.name).replace(mart.build(staged))


def build_models(warehouse: Warehouse, only: Sequence[Mart] = MARTS) -> None:
    """Create the staging view, then build the marts, which have no other dependencies."""
    warehouse.staging_view()
    staged = warehouse.staged()
    run_concurrently(
        warehouse.spark,
        *(partial(build_mart, warehouse, mart, staged) for mart in only),
    )


def run_model_tests(warehouse: Warehouse) -> DataFrame:
    """Return one row per not-null test on the sales table and the stored marts."""
    results = [run_not_null_tests(warehouse.sales.read(), SOURCE, SOURCE_NOT_NULL)]
    for mart in MARTS:
        results.append(
            run_not_null_tests(
                warehouse.mart(mart.name).read(), mart.name, mart.not_null
            )
        )
    return union_all(results)


def report_tests(results_df: DataFrame) -> list[Row]:
    """Collect the results of ``run_model_tests``, log the outcome and return the failed tests."""
    results = results_df.collect()
    failed = [test for test in results if not test.passed]
    for test in failed:
        log.error(
            "%s.%s is null in %d rows", test.table_name, test.column_name, test.failures
        )
    if failed:
        log.error(
            "model run failed: %d of %d tests did not pass", len(failed), len(results)
        )
    else:
        log.info("model run passed all %d tests", len(results))
    return failed


def _publish_if_valid(
    warehouse: Warehouse, mart: Mart, staged: DataFrame
) -> PublishResult:
    table = warehouse.mart(mart.name)
    candidate = table.stage(mart.build(staged))
    test_results = run_not_null_tests(
        candidate.rows, mart.name, mart.not_null
    ).collect()
    result = PublishResult(
        mart, test_results[0].checked_rows, sum(test.failures for test in test_results)
    )
    if result.published:
        table.publish(candidate)
    else:
        log.error("%s keeps its earlier version: %d nulls", mart.name, result.failures)
    return result


def audit_and_publish(warehouse: Warehouse, staged: DataFrame) -> list[PublishResult]:
    """Stage a rebuild of each mart and publish it only if its tests pass (write-audit-publish)."""
    rebuilds = (partial(_publish_if_valid, warehouse, mart, staged) for mart in MARTS)
    return run_concurrently(warehouse.spark, *rebuilds)


def store_daily_summary(table: VersionedTable, summary: DataFrame) -> DataFrame:
    """Publish a daily summary if its key is unique. Log a warning if any keys contain nulls."""
    candidate = table.stage(summary)
    duplicate_key_count, null_key_count = count_key_violations(
        candidate.rows, DAILY_SUMMARY_KEY
    )
    if duplicate_key_count:
        raise ConstraintViolationError(
            f"{duplicate_key_count} keys of the daily summary are not unique"
        )
    if null_key_count:
        log.warning("%d keys of the daily summary hold a null", null_key_count)
    table.publish(candidate)
    return candidate.rows
