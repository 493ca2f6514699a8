"""Named queries that run the warehouse load jobs on a snapshot.

Each query runs the actual job on a copy of the data in an isolated workspace and returns what the
job wrote.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    row_number,
    when,
)

from tillroll import schemas
from tillroll.functions.dates import time_literal, utc_now
from tillroll.functions.money import line_revenue, total
from tillroll.operators.cleaning import cleaned_lines
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_sparse
from tillroll.operators.uploads import ARRIVAL_ORDER, with_upload_metadata
from tillroll.plans import loads, models, quarantine_review, setup
from tillroll.plans.cleaning import clean_file_uploads
from tillroll.plans.daily_run import DailyRun
from tillroll.plans.erasure import erase_inactive_customers
from tillroll.plans.facts import load_facts
from tillroll.plans.housekeeping import summarize_datasets_by_period
from tillroll.plans.upgrade import upgrade_sales
from tillroll.quality.audits import compute_daily_totals
from tillroll.runtime.actions import run_concurrently
from tillroll.runtime.scratch import pin
from tillroll.sources.lake import from_legacy_zone
from tillroll.sources.shared_sales import SharedSalesTable
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import (
    FACT_TABLE,
    SALES_TABLE,
    STAGING_VIEW,
    UploadedSalesTable,
)


def daily_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row count, revenue and failed test count after an end-to-end run.

    The run cleans the landed files, overwrites their dates in the warehouse, builds facts,
    summaries and marts, and tests them. Test failures mark the run as failed, but the metrics are
    still returned.
    """
    snapshot = Snapshot(spark, data_dir)
    landing, warehouse = run_concurrently(
        spark, snapshot.landed_files, snapshot.restored_warehouse
    )
    run = DailyRun(
        spark, landing.path, snapshot.workspace.path, catalog_prefix=warehouse.prefix
    )
    failure_counts = Counter(
        test["table_name"] for test in run.run().raise_errors().failed_tests
    )
    failure_counts["warehouse"] = failure_counts[models.SOURCE]

    datasets: dict[str, tuple[DataFrame, Column | str]] = {
        "quarantine": (run.lake.quarantine.read(), lit(None).cast("double")),
        "zone": (run.lake.zone.read(), "revenue_clean"),
        "warehouse": (warehouse.sales.read(), "revenue_clean"),
        "stg_sales": (spark.table(warehouse.name(STAGING_VIEW)), "revenue"),
    }
    for mart in models.MARTS:
        datasets[mart.name] = (warehouse.mart(mart.name).read(), mart.revenue_column)
    return union_all(
        df.select(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            total(revenue).alias("revenue"),
            lit(failure_counts[name]).alias("failed_tests"),
        )
        for name, (df, revenue) in datasets.items()
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's daily totals after a run is interrupted mid-load and restarted.

    The first attempt stops after the load writes its files but before it commits them. The second
    attempt shares only the run id and the persisted state with the first.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.restored_warehouse()
    raw_sales = snapshot.table("raw_sales")

    def create_run() -> DailyRun:
        target = snapshot.workspace.path
        return DailyRun(
            spark, raw_sales, target, run_id="nightly", catalog_prefix=warehouse.prefix
        )

    create_run().run(stop_after="prepare_load").raise_errors()
    report = create_run().run(stop_after="commit_load").raise_errors()
    return compute_daily_totals(warehouse.sales.read(), report.processed_at)


def resent_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each dataset by period after an initial run and again after files are re-uploaded.

    A corrected file replaces all of its previous rows, even on dates it no longer contains, so no
    sale is double-counted in any dataset from the zone to the marts.
    """
    snapshot = Snapshot(spark, data_dir)
    raw_sales = snapshot.table("raw_sales")
    warehouse = snapshot.empty_warehouse()
    upload_rank = row_number().over(
        Window.partitionBy("object_key").orderBy(*ARRIVAL_ORDER)
    )
    uploads = snapshot.table("uploads").withColumn("run_no", least(upload_rank, lit(2)))
    summaries = []
    for run_no in (1, 2):
        clean = partial(
            clean_file_uploads,
            raw_sales,
            uploads.filter(f"run_no = {run_no}").drop("run_no"),
        )
        run = DailyRun(
            spark, clean, snapshot.workspace.path, catalog_prefix=warehouse.prefix
        )
        run.run().raise_errors()
        summary = summarize_datasets_by_period(run.lake, warehouse).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        summaries.append(pin(summary))
    return union_all(summaries)


def warehouse_version_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess rows from older job versions and return all sales rows.

    Reports are then based on a single set of rules. Outdated rows that fail validation are removed
    from the table and returned with their ``quarantine_reason``.
    """
    warehouse = Snapshot(spark, data_dir).restored_warehouse()
    upgrade_sales(warehouse)
    return union_all([warehouse.sales.read(), warehouse.rejected_sales.read()]).drop(
        "processed_at"
    )


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 3, 1)
) -> DataFrame:
    """Anonymize inactive customers and return row counts and revenue by dataset and customer.

    A customer with no activity since ``cutoff`` in the zone, quarantine, sales table or fact table
    has their id erased from all four. All sales are preserved, and no file in the table copies
    retains the id.
    """
    with Snapshot(spark, data_dir).copies_without_history() as tables:
        erase_inactive_customers(tables, cutoff)
    lines = union_all(
        table.read()
        .withColumnRenamed("revenue_clean", "revenue")
        .select(lit(name).alias("dataset"), "customer_id", "revenue")
        for name, table in tables.items()
    )
    return lines.groupBy("dataset", "customer_id").agg(
        count("*").alias("row_count"), total("revenue").alias("revenue")
    )


def warehouse_date_range_sql(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2022, 9, 20),
    last_date: date = date(2022, 11, 10),
) -> DataFrame:
    """Query a date range from the sales table, staging view and fact table using SQL.

    Analysts filter on ``order_date`` without knowing the partition layout, and partition pruning
    still limits the scan to the matching months.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    setup.initialize_warehouse(
        warehouse, snapshot.table("warehouse_sales"), snapshot.table("fact_history")
    )
    warehouse.staging_view()
    queries = (
        f"SELECT '{source}' AS source, bigint({key}) AS sale_key,"
        f" {', '.join(schemas.ORDER_COLUMNS)}, {revenue} AS revenue FROM {warehouse.name(name)}"
        f" WHERE order_date BETWEEN DATE'{first_date}' AND DATE'{last_date}'"
        for source, name, key, revenue in (
            (SALES_TABLE, SALES_TABLE, "NULL", "revenue_clean"),
            ("stg_sales", STAGING_VIEW, "NULL", "revenue"),
            (FACT_TABLE, FACT_TABLE, "sale_key", "revenue"),
        )
    )
    return spark.sql(" UNION ALL ".join(queries))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load the existing data and return its column metadata.

    Types and required flags are read from the catalog. ``filled_rows`` is the non-null count from
    the tables, which shows that the initial load lost no values.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse()
    setup.initialize_warehouse(
        warehouse, snapshot.table("warehouse_sales"), snapshot.table("fact_history")
    )
    return setup.describe_tables(warehouse)


def warehouse_load_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table after overwriting it by date with the zone's rows.

    Order lines have no unique key, so whole dates are overwritten to make the load idempotent. Rows
    with a null date could never be overwritten, so they are reported and left in the zone.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse, zone = run_concurrently(
        spark, snapshot.restored_warehouse, snapshot.restored_zone
    )
    loads.overwrite_dates(warehouse.sales, from_legacy_zone(zone.read()))
    return warehouse.sales.read()


def warehouse_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected lines by order and product, and return the sales table.

    A few corrections must not overwrite an entire date. ``action`` marks each row as ``kept``,
    ``inserted``, or ``updated`` if it replaced existing rows.
    """
    snapshot = Snapshot(spark, data_dir)
    sales = snapshot.restored_warehouse().sales
    run_time = utc_now()
    raw_sales = with_upload_metadata(
        snapshot.table("raw_sales"), snapshot.table("uploads")
    )
    updated_keys = loads.upsert_lines(sales, cleaned_lines(raw_sales, run_time))

    flagged_df = join_sparse(
        sales.read().withColumns(loads.line_key_columns()),
        updated_keys.narrowed(lambda keys: keys.withColumn("was_stored", lit(True))),
        loads.LINE_KEY,
        "left",
    )
    action = (
        when(col("was_stored"), "updated")
        .when(col("processed_at") == time_literal(run_time), "inserted")
        .otherwise("kept")
    )
    return flagged_df.select(
        *schemas.ORDER_COLUMNS, "revenue_clean", action.alias("action")
    )


def warehouse_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales table and return each line with the number of times it was loaded.

    This repairs a table in which dates were appended twice, keeping the latest copy of each line.
    """
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.empty_warehouse().sales
    lines = loads.deduplicate_table(
        snapshot.table("warehouse_sales"), target, snapshot.workspace
    )
    return lines.select(*schemas.ORDER_COLUMNS, "processed_at", "copies")


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the quarantine and return the outcome for each distinct line.

    A corrected line is ``released`` into the warehouse unless it is ``already_loaded``. Any other
    ``outcome`` names the rule the line still fails, and it stays quarantined with that reason.
    """
    snapshot = Snapshot(spark, data_dir)
    quarantine, warehouse = run_concurrently(
        spark, snapshot.restored_quarantine, snapshot.restored_warehouse
    )
    lines = quarantine_review.reprocess(quarantine, warehouse.sales)
    revenue = when(col("outcome") == quarantine_review.RELEASED, line_revenue())
    return lines.select(*schemas.RAW_COLUMNS, "outcome", revenue.alias("revenue_clean"))


def concurrent_date_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads in four concurrent runs and return the published daily totals.

    Each run loads one quarter's uploads. Late-arriving rows and re-uploaded files make their dates
    overlap, but the result does not depend on completion order. The loads are published with the
    same commit step as a daily run, and the table is read by catalog name, as a dashboard would.
    """
    snapshot = Snapshot(spark, data_dir)
    raw_sales = snapshot.table("raw_sales")
    uploads = snapshot.table("uploads")
    table_name = snapshot.empty_warehouse().name(SALES_TABLE)
    sales = UploadedSalesTable(spark, snapshot.workspace.locate("sales"), table_name)
    shared_sales = SharedSalesTable(sales, snapshot.workspace.locate("loads"))

    def load_quarter(quarter: int) -> None:
        quarter_uploads = uploads.filter(F.quarter("uploaded_at") == quarter)
        shared_sales.load(
            cleaned_lines(with_upload_metadata(raw_sales, quarter_uploads))
        )

    restore = partial(sales.append, snapshot.table("warehouse_sales"))
    run_concurrently(
        spark, restore, *(partial(load_quarter, quarter) for quarter in (1, 2, 3, 4))
    )
    shared_sales.publish()
    return (
        spark.table(table_name)
        .groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            count("upload_id").alias("loaded_rows"),
            count_distinct("source_file").alias("source_files"),
            total("revenue_clean").alias("revenue"),
        )
    )


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table from all staged lines that have an order date.

    Source lines have no unique key, so each gets a surrogate ``sale_key``, starting at 1. Each
    month's rows are clustered by region and sorted by date to match how analysts filter them.
    """
    snapshot = Snapshot(spark, data_dir)
    fact = snapshot.empty_warehouse().fact
    load_facts(fact, snapshot.staged())
    return fact.read()


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite facts by date with the staged lines, using new surrogate keys; return the table.

    Downstream systems may reference a ``sale_key``, so facts on other dates keep their keys and the
    keys of replaced facts are never reused.
    """
    snapshot = Snapshot(spark, data_dir)
    fact = snapshot.empty_warehouse().fact
    fact.append(snapshot.table("fact_history"))
    report = load_facts(fact, snapshot.staged())
    return fact.read().withColumn("is_new", col("sale_key") >= report.first_key)
