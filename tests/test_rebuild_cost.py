"""Tests that a rebuild scans the order lines only once for all customer tables."""

from tests.compare import assert_same_rows
from tests.samples import sale, create_sales_df
from tillroll.operators import marts
from tillroll.operators.staging import stage_sales
from tillroll.plans.models import COHORT_MART
from tillroll.plans.refresh import rebuild_warehouse
from tillroll.sources.versioned_table import VersionedTable


def test_cohorts_and_first_purchases_are_built_from_customer_months(
    spark, warehouse, monkeypatch
):
    input_files = {}
    original_stage = VersionedTable.stage

    def stage_spy(table, df, number=None):
        input_files[table.folder.path] = df.inputFiles()
        return original_stage(table, df, number)

    monkeypatch.setattr(VersionedTable, "stage", stage_spy)
    rows = [sale(), sale("2024-03-02"), sale(None), sale(None, customer_id="C-2")]
    warehouse.sales.append(create_sales_df(spark, [*rows, sale(customer_id=None)]))
    rebuild_warehouse(warehouse)
    for table, build in (
        (warehouse.first_purchase, marts.first_purchases),
        (warehouse.mart(COHORT_MART.name), marts.customer_cohorts),
    ):
        assert all(
            "/customer_months/" in file for file in input_files[table.folder.path]
        )
        assert_same_rows(table.read(), build(warehouse.staged()))
