"""Atomicity, idempotency and crash recovery of table commits."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import PowerCut, list_data_files, sale, create_sales_df
from tillroll.errors import (
    ConstraintViolationError,
    TillrollError,
    IncompleteCommitError,
    WriteConflictError,
)
from tillroll.sources.lake import Zone
from tillroll.sources.warehouse import SalesTable, Warehouse


def read_order_ids(table):
    return sorted(row.order_id for row in table.read().collect())


def prepare_old_order_replacement(table, new_df):
    return table.remove_where(table.prepare(new_df), col("order_id") == "old")


def test_missing_table_reads_as_empty_without_being_created(lake, tmp_path):
    assert lake.zone.read().schema == lake.zone.schema
    assert lake.zone.read().count() == 0
    assert not list(tmp_path.iterdir())


def test_only_files_with_stale_rows_are_rewritten(spark, lake):
    zone = lake.zone
    zone.append(create_sales_df(spark, [sale("2024-01-01"), sale("2024-02-01")]))
    unaffected_files = list_data_files(zone.folder.path)
    mixed_rows = [sale("2024-01-02", order_id=order_id) for order_id in ("old", None)]
    zone.append(create_sales_df(spark, mixed_rows).coalesce(1))

    new_df = create_sales_df(spark, [sale("2024-01-02", order_id="new")])
    change = prepare_old_order_replacement(zone, new_df)
    assert (change.new_rows, change.kept_rows, len(change.superseded)) == (1, 1, 1)
    zone.commit(change)
    assert set(unaffected_files) < set(list_data_files(zone.folder.path))
    assert_same_rows(
        zone.read().select("order_id"), [("A-1",), ("A-1",), ("new",), (None,)]
    )


@pytest.mark.parametrize("moves", range(1, 7))
def test_commit_interrupted_at_any_file_is_recovered(spark, lake, cut_power, moves):
    days = ("2024-01-01", "2024-02-01")
    existing_rows = [
        sale(day, order_id=order_id) for day in days for order_id in ("kept", "old")
    ]
    lake.zone.append(create_sales_df(spark, existing_rows))
    new_df = create_sales_df(
        spark, [sale(day, order_id="new") for day in (*days, "2024-03-01")]
    )
    change = prepare_old_order_replacement(lake.zone, new_df)

    cut_power(moves)
    with pytest.raises(PowerCut):
        lake.zone.commit(change)
    reopened_zone = Zone(spark, lake.zone.folder.path)
    reopened_zone.finish_interrupted()
    assert read_order_ids(reopened_zone) == ["kept", "kept", "new", "new", "new"]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_overwrite_recovers_to_old_or_new_rows(
    spark, lake, cut_power, moves
):
    lake.zone.append(create_sales_df(spark, [sale(order_id="old")]))
    cut_power(moves)
    with pytest.raises(PowerCut):
        lake.zone.overwrite(lake.zone.read().withColumn("order_id", lit("new")))
    lake.zone.finish_interrupted()
    assert read_order_ids(lake.zone) == ["new" if moves else "old"]


def test_named_append_is_idempotent(spark, lake):
    for _ in range(2):
        lake.zone.append(create_sales_df(spark, [sale()]), name="batch-7")
    assert lake.zone.read().count() == 1


def test_commit_raises_conflict_after_concurrent_write(spark, lake):
    change = lake.zone.prepare(create_sales_df(spark, [sale(order_id="slow")]))
    lake.zone.append(create_sales_df(spark, [sale(order_id="fast")]))
    with pytest.raises(WriteConflictError):
        lake.zone.commit(change)
    assert read_order_ids(lake.zone) == ["fast"]


def test_not_null_violation_commits_no_rows(spark, warehouse):
    fact_df = create_sales_df(spark, [sale(), sale(None)]).withColumn(
        "sale_key", lit(1)
    )
    with pytest.raises(ConstraintViolationError, match="order_date"):
        warehouse.fact.append(fact_df)
    assert warehouse.fact.is_empty()


def test_paths_support_spaces_and_glob_characters(spark, tmp_path):
    sales = SalesTable(spark, str(tmp_path / "my shop [1] 5%+é" / "sales"))
    sales.append(create_sales_df(spark, [sale(order_id="old"), sale(order_id="kept")]))
    new_df = create_sales_df(spark, [sale(order_id="new")])
    sales.commit(prepare_old_order_replacement(sales, new_df))
    assert read_order_ids(sales) == ["kept", "new"]


def test_read_dates_prunes_partitions_and_pushes_down_filter(spark, warehouse):
    sales = warehouse.sales
    sales.append(create_sales_df(spark, [sale("2024-01-08"), sale("2024-02-08")]))
    day_df = sales.read_dates([date(2024, 1, 8)])
    assert [file.split("/")[-2] for file in day_df.inputFiles()] == [
        "order_month=202401"
    ]
    assert "EqualTo(order_date,2024-01-08)" in get_physical_plan(day_df)


def test_version_is_hidden_until_published_and_old_version_stays_readable(
    spark, warehouse
):
    table = warehouse.mart("numbers")
    first_version_df = table.replace(spark.range(1))
    staged_version = table.stage(spark.range(2))
    assert table.read().count() == spark.table(table.catalog_name).count() == 1
    table.publish(staged_version)
    assert table.read().count() == spark.table(table.catalog_name).count() == 2
    assert first_version_df.count() == 1


def test_register_restores_dropped_catalog_entry_from_storage(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(3))
    spark.sql(f"DROP TABLE {table.catalog_name}")
    warehouse.mart("numbers").register()
    assert spark.table(table.catalog_name).count() == 3


def test_reads_fail_while_commit_is_incomplete(spark, warehouse, cut_power):
    sales = warehouse.sales
    sales.append(create_sales_df(spark, [sale(order_id="old")]))
    cut_power(2)
    with pytest.raises(PowerCut):
        sales.overwrite(create_sales_df(spark, [sale(order_id="new")]))
    for read in (sales.read, sales.leftovers, warehouse.staging_view):
        with pytest.raises(IncompleteCommitError):
            read()
    with pytest.raises(IncompleteCommitError):
        sales.read_dates([date(2024, 1, 8)])


def test_commit_with_expired_staged_files_fails_without_data_loss(
    spark, lake, tmp_path
):
    lake.zone.append(create_sales_df(spark, [sale(order_id="old")]))
    change = lake.zone.prepare_all(create_sales_df(spark, [sale(order_id="new")]))
    shutil.rmtree(tmp_path / "lake/sales" / change.folder)
    with pytest.raises(WriteConflictError, match="expired"):
        lake.zone.commit(change)
    assert read_order_ids(lake.zone) == ["old"]


def test_rollback_restores_previous_version(spark, warehouse):
    table = warehouse.mart("numbers")
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
    table.roll_back()
    assert table.read().count() == spark.table(table.catalog_name).count() == 1
    with pytest.raises(TillrollError, match="no earlier version"):
        table.roll_back()
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_warehouses_cannot_share_catalog_prefix(spark, warehouse, tmp_path):
    prefix = f"{warehouse.prefix}second_"
    root = str(tmp_path / "my shop 5%+é")
    for _ in range(2):
        Warehouse(spark, root, prefix)
    with pytest.raises(TillrollError, match="another catalog prefix"):
        Warehouse(spark, root, warehouse.prefix)
