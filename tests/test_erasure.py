"""Tests for erasing inactive customers from every dataset."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    PowerCut,
    list_data_files,
    create_df,
    make_raw_line,
    sale,
    create_sales_df,
    write_snapshot,
)
from tillroll import schemas
from tillroll.plans.erasure import (
    ErasureReport,
    erase_inactive_customers,
    find_inactive_customers,
)
from tillroll.plans.warehouse_queries import inactive_customer_erasure

CUTOFF = date(2023, 3, 1)


@pytest.fixture
def tables(spark, lake, warehouse):
    """Seed two customers with pre-cutoff orders. Only a quarantined row shows one is still active."""
    old_rows = [
        sale("2023-02-28", customer_id=customer_id)
        for customer_id in ("gone", "gone", "back", None)
    ]
    warehouse.sales.append(
        create_sales_df(spark, [*old_rows, sale(None, customer_id="gone"), sale()])
    )
    fact_rows = [{**row, "sale_key": key} for key, row in enumerate(old_rows, 5)]
    warehouse.fact.append(create_df(spark, fact_rows, schemas.FACT))
    lake.quarantine.append(
        create_df(spark, [make_raw_line(customer_id="back")], schemas.QUARANTINE)
    )
    return {
        "quarantine": lake.quarantine,
        "sales": warehouse.sales,
        "facts": warehouse.fact,
    }


def assert_erased(tables):
    expected_facts = [(5, "ANONYMOUS"), (6, "ANONYMOUS"), (7, "back"), (8, None)]
    assert_same_rows(
        tables["facts"].read().select("sale_key", "customer_id"), expected_facts
    )
    expected_revenue = [
        ("ANONYMOUS", 54.0),
        ("back", 18.0),
        ("C-1", 18.0),
        (None, 18.0),
    ]
    assert_same_rows(
        tables["sales"].read().groupBy("customer_id").sum("revenue_clean"),
        expected_revenue,
    )


def test_only_valid_dates_on_or_after_cutoff_count_as_activity(spark):
    order_dates = {
        "on": "2023-03-01",
        "ON": "2023-02-28",
        "loose": "2024-1-8",
        "unreal": "2024-02-30",
    }
    order_dates |= {"undated": None, "ANONYMOUS": None, None: None}
    rows = [
        make_raw_line(customer_id=customer_id, order_date=day)
        for customer_id, day in order_dates.items()
    ]
    inactive_df = find_inactive_customers(
        [create_df(spark, rows, schemas.RAW_LINE)], CUTOFF
    )
    assert_same_rows(inactive_df, [("ON",), ("loose",), ("unreal",), ("undated",)])


def test_erasure_rewrites_only_affected_files_and_is_idempotent(tables):
    sales = tables["sales"]
    files_before = set(list_data_files(sales.folder.path))
    affected_files = (
        sales.located().filter("customer_id = 'gone'").select("_file").collect()
    )
    assert erase_inactive_customers(tables, CUTOFF) == {
        "quarantine": ErasureReport(0, 0),
        "sales": ErasureReport(1, 3),
        "facts": ErasureReport(1, 2),
    }
    assert_erased(tables)
    files_after = list_data_files(sales.folder.path)
    assert (
        files_before.difference(files_after)
        == {sales.folder.relative(uri) for (uri,) in affected_files}
        < files_before
    )
    assert set(erase_inactive_customers(tables, CUTOFF).values()) == {
        ErasureReport(0, 0)
    }
    assert list_data_files(sales.folder.path) == files_after


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_rerun_completes_interrupted_erasure(tables, cut_power, moves):
    cut_power(moves, within="sales_raw")
    with pytest.raises(PowerCut):
        erase_inactive_customers(tables, CUTOFF)
    erase_inactive_customers(tables, CUTOFF)
    assert_erased(tables)


def test_workspace_files_contain_no_erased_ids(spark, tmp_path):
    rows = [sale("2022-10-01", customer_id="gone", sale_key=1), sale(sale_key=2)]
    quarantined_rows = [make_raw_line(customer_id="gone", order_date="soon")]
    rows_by_table = dict.fromkeys(
        ["zone_sales", "warehouse_sales", "fact_history"], rows
    )
    snapshot_dir = write_snapshot(
        tmp_path, quarantine_backlog=quarantined_rows, **rows_by_table
    )
    file = Path(
        inactive_customer_erasure(spark, snapshot_dir)
        .inputFiles()[0]
        .removeprefix("file:")
    )
    workspace = next(
        parent for parent in file.parents if parent.name.startswith("tillroll-")
    )
    customer_ids = {
        customer_id
        for file in workspace.rglob("*.parquet")
        for customer_id in pq.ParquetFile(file)
        .read(["customer_id"])["customer_id"]
        .to_pylist()
    }
    assert customer_ids == {"ANONYMOUS", "C-1"}
