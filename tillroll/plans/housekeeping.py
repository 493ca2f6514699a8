"""Table maintenance: crash recovery, finding unused folders and reconciling datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.functions.money import total
from tillroll.operators.frames import union_all
from tillroll.plans.models import COHORT_MART, PRODUCT_MART, REGION_MART
from tillroll.sources.lake import Lake
from tillroll.sources.warehouse import Warehouse


def recover_pending_commits(lake: Lake, warehouse: Warehouse) -> None:
    """Complete all interrupted commits. Must not run concurrently with any other job."""
    for table in (*lake.tables(), *warehouse.file_tables()):
        table.finish_interrupted()


def find_unused_folders(lake: Lake, warehouse: Warehouse) -> dict[str, int]:
    """Return the folders no longer referenced by any table, with their sizes in bytes.

    Jobs retain superseded files instead of deleting them, so that a bad load can be rolled back.
    Expiring them is left to the operator, who should skip those just created by running jobs.
    """
    tables = (*lake.tables(), *warehouse.file_tables(), *warehouse.versioned_tables())
    return {
        table.folder.locate(name): table.folder.size(name)
        for table in tables
        for name in table.leftovers()
    }


def find_folders_to_purge(lake: Lake, warehouse: Warehouse) -> list[str]:
    """Return the folders that may still contain the id of an erased customer.

    These are the unused folders and the first-purchase versions otherwise retained for rollback.
    """
    table = warehouse.first_purchase
    previous_versions = map(table.folder.locate, table.leftovers(spare=1))
    return sorted({*find_unused_folders(lake, warehouse), *previous_versions})


def summarize_datasets_by_period(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Return each stored dataset's row count, revenue and customer count per day or month, for
    reconciliation."""
    # Dataset name -> (table, period column, revenue column, customer count column).
    datasets = {
        "zone": (lake.zone, "order_date", "revenue_clean", "NULL"),
        "quarantine": (lake.quarantine, "NULL", "NULL", "NULL"),
        "warehouse": (warehouse.sales, "order_date", "revenue_clean", "NULL"),
        "fact_sales": (warehouse.fact, "order_date", "revenue", "NULL"),
        "daily_sales_summary": (
            warehouse.daily_summary,
            "summary_date",
            "total_revenue",
            "unique_customers",
        ),
    }
    for mart, period_col, customers_col in (
        (REGION_MART, "month", "unique_customers"),
        (PRODUCT_MART, "NULL", "unique_buyers"),
        (COHORT_MART, "cohort_month", "active_customers"),
    ):
        datasets[mart.name] = (
            warehouse.mart(mart.name),
            period_col,
            mart.revenue_column,
            customers_col,
        )
    combined = union_all(
        table.read().selectExpr(
            f"'{name}' AS dataset",
            f"date({period_col}) AS period",
            f"double({revenue_col}) AS revenue",
            f"bigint({customers_col}) AS customers",
        )
        for name, (table, period_col, revenue_col, customers_col) in datasets.items()
    )
    return combined.groupBy("dataset", "period").agg(
        count("*").alias("row_count"),
        total("revenue").alias("revenue"),
        F.sum("customers").alias("customers"),
    )
