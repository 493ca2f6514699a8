"""Warehouse initialization and loads into the sales and fact tables."""

from contextlib import suppress
from datetime import date, datetime
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.samples import PowerCut, list_data_files, create_df, sale, create_sales_df
from tillroll import schemas
from tillroll.operators.staging import stage_sales
from tillroll.plans import facts, warehouse_queries
from tillroll.plans.facts import FactLoadReport, load_facts
from tillroll.plans.loads import (
    LoadReport,
    overwrite_dates,
    deduplicate_table,
    upsert_lines,
)
from tillroll.plans.setup import initialize_warehouse
from tillroll.plans.upgrade import UpgradeReport, upgrade_sales
from tillroll.runtime.scratch import Scratch
from tillroll.sources.warehouse import FACT_TABLE, SALES_TABLE, STAGING_VIEW

FACT_COLUMNS = ", ".join(schemas.FACT.names[1:])


def test_load_infers_dates_from_batch_and_reports_null_dates(spark, warehouse):
    sales = warehouse.sales
    sales.append(
        create_sales_df(
            spark, [sale(day, order_id="old") for day in ("2019-05-01", None)]
        )
    )
    batch_df = create_sales_df(
        spark, [sale("2019-05-01"), sale("2019-05-01"), sale(None)]
    )
    for _ in range(2):
        assert overwrite_dates(sales, batch_df) == LoadReport([date(2019, 5, 1)], 2, 1)
    expected = [(1, "A-1"), (1, "A-1"), (None, "old")]
    assert_same_rows(sales.read().select("day", "order_id"), expected)


def test_dates_can_be_loaded_individually_in_any_order(spark, warehouse):
    days = ["2024-01-03", "2024-01-01", "2024-02-01", "2024-01-02", "2024-01-01"]
    for day in days:
        overwrite_dates(warehouse.sales, create_sales_df(spark, [sale(day)]))
    expected = [(date.fromisoformat(day),) for day in set(days)]
    assert_same_rows(warehouse.sales.read().select("order_date"), expected)


@pytest.mark.parametrize("moves", range(4))
def test_retry_completes_interrupted_load(spark, warehouse, cut_power, moves):
    sales = warehouse.sales
    sales.append(
        create_sales_df(
            spark, [sale(f"2024-01-0{day}", order_id="old") for day in (1, 2)]
        )
    )
    batch_df = create_sales_df(spark, [sale("2024-01-02", order_id="new")])
    cut_power(moves)
    with pytest.raises(PowerCut):
        overwrite_dates(sales, batch_df)
    overwrite_dates(sales, batch_df)
    assert_same_rows(sales.read().select("day", "order_id"), [(1, "old"), (2, "new")])


def test_upsert_moves_row_across_partitions_after_interruption(
    spark, warehouse, cut_power
):
    sales = warehouse.sales
    sales.append(
        create_sales_df(spark, [sale(product_name=" Kettle"), sale(product_name="Pan")])
    )
    versions = [sale("2024-03-01", upload_id=2), sale("2024-04-01", upload_id=1)]
    updates_df = create_sales_df(spark, versions).withColumn(
        "uploaded_at", col("processed_at")
    )
    cut_power(2)
    with pytest.raises(PowerCut):
        upsert_lines(sales, updates_df)
    upsert_lines(sales, updates_df)
    result_df = sales.read().select("product_name", F.month("order_date"))
    assert_same_rows(result_df, [("Pan", 1), ("Kettle", 3)])


def test_deduplication_keeps_latest_row_intact(spark, warehouse):
    sales = warehouse.sales
    latest_row = sale(
        processed_at=datetime(2025, 1, 1), revenue_clean=1.0, job_version=None
    )
    sales.append(create_sales_df(spark, [sale(), latest_row, sale(processed_at=None)]))
    for expected_copies in (3, 1):
        with Scratch(spark) as scratch:
            assert (
                deduplicate_table(sales.read(), sales, scratch).first().copies
                == expected_copies
            )
        assert_same_rows(sales.read(), create_df(spark, [latest_row], schemas.SALES))


def test_reinitialization_does_not_drop_or_duplicate_rows(spark, warehouse):
    seed_df = create_sales_df(spark, [sale(), sale()]).withColumn("sale_key", lit(7))
    initialize_warehouse(warehouse, seed_df, seed_df)
    overwrite_dates(warehouse.sales, create_sales_df(spark, [sale("2024-06-01")]))
    initialize_warehouse(warehouse, seed_df, seed_df)
    assert spark.table(warehouse.name(SALES_TABLE)).count() == 3
    assert spark.table(warehouse.name(FACT_TABLE)).count() == 2


def test_setup_reports_metadata_for_each_column(spark, data_dir):
    required_fact_columns = ("sale_key", "order_id", "order_date")
    tables = {
        "staging.sales_raw": (schemas.SALES, "warehouse_sales", ()),
        "analytics.fact_sales": (schemas.FACT, "fact_history", required_fact_columns),
        "analytics.daily_sales_summary": (schemas.DAILY_SUMMARY, None, ()),
    }
    expected = [
        (
            table,
            field.name,
            position,
            field.dataType.simpleString().replace("timestamp_ntz", "timestamp"),
            field.name in required_columns,
            (
                fetch_sql_rows(data_dir, f"SELECT count({field.name}) FROM {source}")[
                    0
                ][0]
                if source
                else 0
            ),
        )
        for table, (schema, source, required_columns) in tables.items()
        for position, field in enumerate(schema.fields, start=1)
    ]
    assert_same_rows(warehouse_queries.warehouse_setup(spark, data_dir), expected)


def test_initial_fact_load_assigns_contiguous_keys_to_all_dated_rows(spark, data_dir):
    fact_df = warehouse_queries.fact_sales_build(spark, data_dir)
    expected_sql = (
        f"SELECT {FACT_COLUMNS} FROM ($staged_warehouse) WHERE order_date IS NOT NULL"
    )
    assert fact_df.schema == schemas.FACT
    assert_same_rows(fact_df.drop("sale_key"), fetch_sql_rows(data_dir, expected_sql))
    rows = fact_df.collect()
    assert sorted(row.sale_key for row in rows) == list(range(1, len(rows) + 1))
    assert_same_rows(fact_df, rows)


def test_incremental_load_preserves_existing_keys_and_continues_from_max(
    spark, data_dir
):
    fact_df = warehouse_queries.fact_incremental_load(spark, data_dir)
    batch_sql = (
        f"SELECT {FACT_COLUMNS} FROM ($staged_warehouse) WHERE order_date IS NOT NULL"
    )
    retained_sql = f"FROM fact_history ANTI JOIN ({batch_sql}) USING (order_date)"
    assert_same_rows(
        fact_df.filter("is_new").drop("sale_key", "is_new"),
        fetch_sql_rows(data_dir, batch_sql),
    )
    assert_same_rows(
        fact_df.filter("NOT is_new").drop("is_new"),
        fetch_sql_rows(data_dir, retained_sql),
    )

    ((max_key,),) = fetch_sql_rows(
        data_dir, "SELECT coalesce(max(sale_key), 0) FROM fact_history"
    )
    key_offsets = sorted(
        row.sale_key - max_key for row in fact_df.filter("is_new").collect()
    )
    assert key_offsets == list(range(1, len(key_offsets) + 1))


@pytest.mark.parametrize("moves", [0, 2, 4, 5])
def test_replaced_facts_get_next_keys_after_interrupted_load(
    spark, warehouse, cut_power, moves
):
    def load_dates(*days):
        return load_facts(
            warehouse.fact, stage_sales(create_sales_df(spark, list(map(sale, days))))
        )

    assert load_dates("2024-01-01", "2024-01-02", "2024-01-02", None) == FactLoadReport(
        1, 3, 1
    )
    cut_power(moves)
    with pytest.raises(PowerCut):
        load_dates("2024-01-02")
    assert load_dates("2024-01-02") == FactLoadReport(
        first_key=4, loaded_rows=1, undated_rows=0
    )
    keys_by_day = dict(
        warehouse.fact.read().select(F.day("order_date"), "sale_key").collect()
    )
    assert (
        warehouse.fact.read().count() == 2
        and keys_by_day[1] <= 3
        and keys_by_day[2] == 4
    )
    assert warehouse.fact.greatest_key() == 4


@pytest.mark.parametrize("copies, stored_batches", [(3, 0), (9, 1)])
def test_fact_batch_is_materialized_only_if_date_region_group_exceeds_task_limit(
    spark, warehouse, monkeypatch, copies, stored_batches
):
    keep_calls, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda *args: keep_calls.append(args) or original_keep(*args)
    )
    monkeypatch.setattr(facts, "ROWS_PER_TASK", 7, raising=False)
    days = ["2024-01-09", "2024-02-01", "2024-01-02"]
    regions = ["North", "", None]
    rows = [sale(day, region=region) for day in days for region in regions] * copies
    staged_df = stage_sales(create_sales_df(spark, rows))
    assert load_facts(warehouse.fact, staged_df) == FactLoadReport(1, len(rows), 0)
    assert len(keep_calls) == stored_batches
    assert_same_rows(
        warehouse.fact.read().select("sale_key"), zip(range(1, len(rows) + 1))
    )
    assert_same_rows(
        warehouse.fact.read().drop("sale_key"), staged_df.select(schemas.FACT.names[1:])
    )


def test_new_batch_replaces_interrupted_fact_load_for_same_dates(
    spark, warehouse, cut_power
):
    def load_order(order_id):
        load_facts(
            warehouse.fact,
            stage_sales(create_sales_df(spark, [sale(order_id=order_id)])),
        )

    cut_power(1)
    with pytest.raises(PowerCut):
        load_order("first")
    load_order("second")
    assert_same_rows(
        warehouse.fact.read().select("sale_key", "order_id"), [(2, "second")]
    )


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, warehouse):
    staged_df = stage_sales(create_sales_df(spark, [sale()] * 2))
    load_facts(warehouse.fact, staged_df)
    load_facts(
        warehouse.fact,
        staged_df.filter("quantity > 9"),
        also_replace=[date(2024, 1, 8)],
    )
    assert warehouse.fact.read().count() == 0
    assert load_facts(warehouse.fact, staged_df).first_key == 3


def test_fact_partitions_are_clustered_by_region_and_sorted_by_date(spark, warehouse):
    regions = ["North", "", None, "a/b" * 200]
    days = ["01-09", "02-01", "01-02", "01-05"]
    rows = [sale(f"2024-{day}", region=region) for day in days for region in regions]
    load_facts(warehouse.fact, stage_sales(create_sales_df(spark, rows)))
    folder = Path(warehouse.fact.folder.path.removeprefix("file:"))
    january_rows, _ = (
        pq.ParquetFile(folder / file).read().to_pylist()
        for file in list_data_files(folder)
    )
    by_region = groupby(january_rows, lambda row: row["region"])
    assert [[row["order_date"].day for row in group] for _, group in by_region] == [
        [2, 5, 9]
    ] * 4


def test_loads_and_sql_date_filters_prune_other_month_partitions(spark, warehouse):
    sales_df = create_sales_df(
        spark, [sale("2024-01-08"), sale("2024-02-08"), sale(None)]
    )
    warehouse.sales.append(sales_df)
    load_facts(warehouse.fact, warehouse.staging_view())
    for table in (warehouse.sales, warehouse.fact):
        folder = Path(table.folder.path.removeprefix("file:"))
        for file in list_data_files(folder):
            if not file.startswith("order_month=202402"):
                (folder / file).write_text(
                    "made-up junk in place of another month's file"
                )

    reload_df = stage_sales(create_sales_df(spark, [sale("2024-02-08")]))
    assert load_facts(warehouse.fact, reload_df).first_key == 3
    for name in (SALES_TABLE, STAGING_VIEW, FACT_TABLE):
        for date_filter in (
            "BETWEEN '2024-02-01' AND '2024-03-10'",
            "IN (DATE'2024-02-08')",
        ):
            result_df = spark.sql(
                f"SELECT * FROM {warehouse.name(name)} WHERE order_date {date_filter}"
            )
            assert [row.order_date for row in result_df.collect()] == [date(2024, 2, 8)]


def test_interrupted_load_is_atomic_for_catalog_readers(spark, warehouse, cut_power):
    def create_monthly_sales(order_id, *months):
        return create_sales_df(
            spark, [sale(f"2024-0{month}-08", order_id=order_id) for month in months]
        )

    sales, observed_states = warehouse.sales, []
    sales.append(create_monthly_sales("old", 1, 2))
    step = partial(sales.commit, sales.prepare_all(create_monthly_sales("new", 2, 3)))
    while sales.folder.count("_applied") < 2:
        cut_power(1)
        with suppress(PowerCut):
            step()
        spark.catalog.refreshTable(f"{sales.catalog_name}_by_month")
        observed_states.append(
            [row.order_id for row in spark.table(sales.catalog_name).collect()]
        )
        step = sales.finish_interrupted
    assert [state for state, _ in groupby(observed_states)] == [
        ["old", "old"],
        ["new", "new"],
    ]


def test_upgrade_interrupted_between_writes_creates_no_duplicates(
    spark, warehouse, cut_power
):
    legacy_rows = [
        sale(job_version=None, region=" south"),
        sale(job_version="v0.9", quantity=0),
    ]
    warehouse.sales.append(
        create_sales_df(spark, [sale(region="as is", quantity=0), *legacy_rows])
    )
    cut_power(0, within="sales_raw")
    with pytest.raises(PowerCut):
        upgrade_sales(warehouse)
    assert upgrade_sales(warehouse) == UpgradeReport(1, 1, 1)
    assert upgrade_sales(warehouse) == UpgradeReport(2, 0, 0)
    assert_same_rows(warehouse.sales.read().select("region"), [("as is",), ("South",)])
    assert_same_rows(warehouse.rejected_sales.read().select("job_version"), [("v0.9",)])
