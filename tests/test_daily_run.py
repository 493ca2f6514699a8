"""Tests for the daily run from landing files to validated marts, including crashes and restarts."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.samples import (
    PowerCut,
    make_csv_line,
    write_landing_file,
    sale,
    create_sales_df,
)
from tillroll.operators import marts
from tillroll.plans.daily_run import ALREADY_DONE, FAILED, NOT_RUN, SUCCEEDED, DailyRun
from tillroll.plans.loads import overwrite_dates
from tillroll.plans.models import MARTS
from tillroll.schemas import FACT
from tillroll.sources.landing import LandingArea
from tillroll.streaming.ingest import carry_arrivals


@pytest.fixture
def start(spark, tmp_path, warehouse):
    """Seed a landing file and two days of warehouse history, and return a DailyRun factory."""
    existing_rows = [sale(day, order_id="old") for day in ("2024-01-07", "2024-01-08")]
    warehouse.sales.append(create_sales_df(spark, existing_rows))
    lines = (
        make_csv_line(),
        make_csv_line(order_date="2024-02-01"),
        make_csv_line(quantity=0),
    )
    write_landing_file(tmp_path / "landing", "a.csv", *lines)

    landing_dir = str(tmp_path / "landing")
    target_dir = str(tmp_path)
    return partial(
        DailyRun, spark, landing_dir, target_dir, catalog_prefix=warehouse.prefix
    )


def get_step_statuses(report):
    return [step.status for step in report.steps.values()]


def assert_loaded_once(lake, warehouse, *extra_rows):
    expected = [(7, "old"), (8, "A-1"), (1, "A-1"), *extra_rows]
    assert_same_rows(warehouse.sales.read().select("day", "order_id"), expected)
    assert lake.quarantine.read().count() == 1


def test_daily_run_is_idempotent(start, lake, warehouse):
    for _ in range(2):
        report = start().run()
        assert get_step_statuses(report) == [SUCCEEDED] * 5 and not report.failed
        assert_loaded_once(lake, warehouse)
        assert lake.zone.read().count() == 2
        assert warehouse.mart("mart_sales_by_region").read().count() == 2


@pytest.mark.parametrize(
    "place, moves",
    [
        ("lake/sales", 1),
        ("runs/", 1),
        ("sales_raw", 0),
        ("sales_raw", 2),
        ("sales_raw", 3),
        ("runs/", 3),
    ],
)
def test_restart_completes_run_from_any_crash_point(
    start, lake, warehouse, cut_power, place, moves
):
    cut_power(moves, within=place)
    with pytest.raises(PowerCut):
        start("nightly").run("commit_load").raise_errors()
    assert not start("nightly").run("commit_load").failed
    assert_loaded_once(lake, warehouse)
    assert lake.zone.read().count() == 2


def test_restart_skips_completed_steps_without_rereading_source(start, lake, warehouse):
    assert (
        get_step_statuses(start("nightly").run("prepare_load"))
        == [SUCCEEDED] * 2 + [NOT_RUN] * 3
    )
    assert_same_rows(warehouse.sales.read().select("order_id"), [("old",), ("old",)])
    report = start("nightly", keys=["gone.csv"]).run()
    assert get_step_statuses(report) == [ALREADY_DONE] * 2 + [SUCCEEDED] * 3
    assert_loaded_once(lake, warehouse)


def test_restart_preserves_other_dates_from_intervening_load(
    spark, start, lake, warehouse
):
    start("nightly").run("prepare_load")
    intervening_rows = [
        sale(day, order_id="between") for day in ("2024-01-08", "2024-01-09")
    ]
    overwrite_dates(warehouse.sales, create_sales_df(spark, intervening_rows))
    start("nightly").run("commit_load").raise_errors()
    assert_loaded_once(lake, warehouse, (9, "between"))


def test_late_arriving_row_preserves_existing_rows_for_its_date(
    start, lake, warehouse, tmp_path
):
    start().run("commit_load")
    write_landing_file(tmp_path / "landing", "b.csv", make_csv_line(order_id="late"))
    start(keys=["b.csv"]).run("commit_load")
    assert_loaded_once(lake, warehouse, (8, "late"))


def test_date_correction_removes_stale_rows_after_abandoned_run(
    start, warehouse, tmp_path
):
    start().run().raise_errors()
    unaffected_facts = warehouse.fact.read().filter("order_id = 'old'").collect()
    write_landing_file(
        tmp_path / "landing", "a.csv", make_csv_line(order_date="2024-01-09")
    )
    start().run("clean").raise_errors()
    start().run().raise_errors()

    expected = [(date(2024, 1, 7),), (date(2024, 1, 9),)]
    for table in (warehouse.sales, warehouse.fact):
        assert_same_rows(table.read().select("order_date"), expected)
    assert_same_rows(warehouse.daily_summary.read().select("summary_date"), expected)
    assert_same_rows(
        warehouse.mart(MARTS[0].name).read().select("total_revenue"), [(36.0,)]
    )
    assert_same_rows(warehouse.fact.read().filter("order_id = 'old'"), unaffected_facts)


def test_marts_handle_extreme_unit_prices(start, warehouse, tmp_path):
    barcode_price_line = make_csv_line(
        unit_price=4006381333931, quantity=30_000, discount_pct=0, region="Far"
    )
    write_landing_file(
        tmp_path / "landing",
        "b.csv",
        barcode_price_line,
        make_csv_line(unit_price=10**19, region="Farther"),
    )
    assert not start().run().raise_errors().failed
    avg_order_values = dict(
        warehouse.mart(MARTS[0].name)
        .read()
        .select("region", "avg_order_value")
        .collect()
    )
    assert avg_order_values == pytest.approx(
        {"North": 18, "Far": 1.2019144e17, "Farther": 1.8e19}
    )


def test_streaming_ingest_resumes_after_crash_between_table_writes(
    spark, start, lake, warehouse, cut_power, tmp_path
):
    landing_area = LandingArea(spark, tmp_path / "landing")
    start_stream = partial(
        carry_arrivals, landing_area, str(tmp_path), warehouse.prefix
    )
    cut_power(0, within="daily_sales_summary")
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert_loaded_once(lake, warehouse)
    assert_same_rows(warehouse.fact.read().select("sale_key"), [(1,), (2,), (3,)])
    assert warehouse.daily_summary.read().count() == 3


def test_failed_step_skips_downstream_steps(start, warehouse):
    report = start(keys=["missing.csv"]).run()
    assert get_step_statuses(report) == [FAILED] + [NOT_RUN] * 4 and report.failed
    assert warehouse.sales.read().count() == 2


def test_failed_data_test_fails_run_without_raising(start, tmp_path):
    write_landing_file(tmp_path / "landing", "b.csv", make_csv_line(region=None))
    report = start().run().raise_errors()
    assert get_step_statuses(report) == [SUCCEEDED] * 4 + [FAILED]
    (failed_test,) = report.failed_tests
    assert (failed_test["table_name"], failed_test["column_name"]) == (
        "mart_sales_by_region",
        "region",
    )


def test_incremental_runs_match_full_refresh_and_preserve_unaffected_keys(
    start, warehouse, tmp_path
):
    assert not start(incremental=True).run().raise_errors().failed
    unaffected_facts = warehouse.fact.read().filter("order_id = 'old'").collect()
    late_lines = make_csv_line(order_date="2023-11-30"), make_csv_line(
        customer_id="C-2", region="south"
    )
    write_landing_file(tmp_path / "landing", "b.csv", *late_lines)
    assert not start(keys=["b.csv"], incremental=True).run().raise_errors().failed

    staging_df = warehouse.staging_view()
    for mart in MARTS:
        assert_same_rows(warehouse.mart(mart.name).read(), mart.build(staging_df))
    assert_same_rows(warehouse.daily_summary.read(), marts.daily_summary(staging_df))
    assert_same_rows(warehouse.first_purchase.read(), marts.first_purchases(staging_df))
    assert_same_rows(
        warehouse.fact.read().drop("sale_key"), staging_df.select(FACT.names[1:])
    )
    assert_same_rows(warehouse.fact.read().filter("order_id = 'old'"), unaffected_facts)


def test_loads_ancient_and_far_future_dates(start, warehouse, tmp_path):
    days = ["0001-01-01", "0224-03-01", "1582-10-10", "9999-12-31"]
    write_landing_file(
        tmp_path / "landing", "b.csv", *(make_csv_line(order_date=day) for day in days)
    )
    for _ in range(2):
        assert not start(keys=["b.csv"], incremental=True).run().raise_errors().failed
    expected = list(zip([*days, "2024-01-07", "2024-01-08"]))
    assert_same_rows(warehouse.fact.read().selectExpr("string(order_date)"), expected)
    assert_same_rows(
        warehouse.daily_summary.read().selectExpr("string(summary_date)"), expected
    )
