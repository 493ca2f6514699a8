"""Anonymize the sales of long-inactive customers consistently across all datasets."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when

from tillroll import schemas
from tillroll.functions.dates import date_literal, strict_date
from tillroll.functions.text import ANONYMOUS, is_known_customer
from tillroll.operators.frames import sum_or_zero, union_all
from tillroll.operators.joins import Lookup, build_lookup, join_lookup
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import pin
from tillroll.sources.file_table import FileTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Erasure results for one dataset. Holds only counts, to keep customer ids out of the logs."""

    erased_customers: int
    changed_rows: int


def find_inactive_customers(datasets: Iterable[DataFrame], cutoff: date) -> DataFrame:
    """Return each known ``customer_id`` with no row on or after ``cutoff`` in any dataset.

    Ids are matched exactly. Null dates and strings that are not valid ``yyyy-MM-dd`` dates do not
    count as activity.
    """

    def flag_recent_activity(df: DataFrame) -> DataFrame:
        is_string = df.schema["order_date"].dataType == schemas.STRING
        order_date = strict_date("order_date") if is_string else col("order_date")
        is_recent = (order_date >= date_literal(cutoff)).eqNullSafe(True)
        return df.filter(is_known_customer()).select(
            "customer_id", is_recent.alias("is_recent")
        )

    by_customer = union_all(map(flag_recent_activity, datasets)).groupBy("customer_id")
    customer_activity = by_customer.agg(bool_or("is_recent").alias("is_active"))
    return customer_activity.filter("NOT is_active").select("customer_id")


def erase_customers(table: FileTable, customers: Lookup) -> ErasureReport:
    """Replace the ids of ``customers`` with ``ANONYMOUS``, rewriting only the affected files."""
    table.finish_interrupted()
    matched = join_lookup(
        table.located().select("customer_id", "_file"), customers, how="left_semi"
    )
    match_counts = pin(matched.groupBy("customer_id", "_file").count())
    totals = match_counts.agg(count_distinct("customer_id"), sum_or_zero("count"))
    report = ErasureReport(*totals.first())
    erasure_flags = customers.narrowed(
        lambda ids: ids.withColumn("is_erased", lit(True))
    )

    def anonymize(df: DataFrame) -> DataFrame:
        masked_id = when(col("is_erased"), ANONYMOUS).otherwise(col("customer_id"))
        return table.join(df, erasure_flags, ["customer_id"], "left").withColumn(
            "customer_id", masked_id
        )

    if report.changed_rows:
        table.commit(table.rewrite(table.begin(), match_counts, anonymize))
    return report


def erase_inactive_customers(
    tables: Mapping[str, FileTable], cutoff: date
) -> dict[str, ErasureReport]:
    """Erase from all ``tables`` the customers with no activity in any of them since ``cutoff``.

    Every row is retained with its key and revenue. Erasure does not affect other customers'
    activity, so a rerun finds the same customers in the tables an interrupted run did not process.

    Superseded files still contain the ids: erasure is complete only once the table owner has
    expired the tables' ``leftovers``. The raw text of malformed lines is not searched.
    """
    for table in tables.values():
        table.finish_interrupted()
    customers = build_lookup(
        find_inactive_customers((table.read() for table in tables.values()), cutoff)
    )
    erase_tasks = (
        partial(erase_customers, table, customers) for table in tables.values()
    )
    reports = dict(
        zip(tables, run_concurrently(customers.rows.sparkSession, *erase_tasks))
    )
    for name, report in reports.items():
        log.info("%s: %s", name, report)
    return reports
