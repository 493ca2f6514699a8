"""Data quality and reporting commands. None of them modifies existing data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.analytics import (
    baskets,
    cube,
    customer_models,
    customers,
    recommendations,
    regression,
    reports,
    rolling,
    sketches,
)
from tillroll.cli.commands import (
    LANDING_ARG,
    OUTPUT_ARG,
    SHOW_ARG,
    TARGET_ARG,
    Argument,
    CommandContext,
    CommandRegistry,
)
from tillroll.named_queries import QUERIES
from tillroll.plans import zone_upkeep
from tillroll.plans.models import COHORT_MART, REGION_MART
from tillroll.quality import constraints, csv_checks, profile, reconciliation
from tillroll.quality.spellings import spelling_variants
from tillroll.quality.tie_out import tie_out_revenue
from tillroll.runtime.scratch import Scratch
from tillroll.sources.warehouse import ZONE_TABLE

commands = CommandRegistry()

# Each report function takes a DataFrame of staged order lines.
REPORTS = {
    "baskets": baskets.frequent_sets,
    "cube": cube.subtotals,
    "discounts": regression.units_by_discount,
    "forecast": regression.forecast_revenue,
    "growth": reports.growth_by_region,
    "order-values": sketches.order_value_quantiles,
    "orders": reports.whole_orders,
    "payments": reports.payment_mix,
    "profile": profile.profile_columns,
    "recommendations": recommendations.recommend,
    "repeat-purchases": customer_models.repeat_probabilities,
    "retention": customers.retention,
    "rolling": rolling.rolling_sales,
    "scores": customers.value_scores,
    "segments": customer_models.segment_customers,
    "spellings": spelling_variants,
    "top-products": reports.top_products,
    "volume": reconciliation.volume_anomalies,
}


def _run_checks(
    ctx: CommandContext, scratch: Scratch, checks: Mapping[str, DataFrame]
) -> bool:
    """Evaluate each check's DataFrame of violations, show any, and return whether all passed."""
    all_passed = True
    for name, violations_df in checks.items():
        materialized_df = scratch.keep(violations_df)
        if not constraints.report_check(name, materialized_df):
            ctx.present(materialized_df)
            all_passed = False
    return all_passed


@commands.declare("check-files", LANDING_ARG, SHOW_ARG)
def check_files(ctx: CommandContext) -> bool:
    """List landed files with schema drift in their header or column types."""
    with Scratch(ctx.spark) as scratch:
        lines = ctx.landing.numbered_lines(scratch)
        checks = {
            "headers": csv_checks.check_headers(lines).filter("status != 'ok'"),
            "column types": csv_checks.infer_types(lines).filter("NOT fits"),
        }
        return _run_checks(ctx, scratch, checks)


@commands.declare("check", TARGET_ARG, SHOW_ARG)
def check(ctx: CommandContext) -> bool:
    """Validate warehouse constraints and reconcile each table with its source."""
    warehouse = ctx.warehouse
    sales = warehouse.sales.read()
    load_status = reconciliation.reconcile_zone_with_warehouse(
        ctx.lake.zone.read(), sales
    )
    mismatch_counts = constraints.check_derived_columns(sales)
    checks = {
        "the zone is loaded": load_status.filter(
            "status IN ('zone_only', 'different')"
        ),
        "required fact columns": constraints.find_rows_missing_required(sales),
        "derived columns": mismatch_counts.filter(
            "wrong_calendar > 0 OR wrong_revenue > 0"
        ),
    }
    if not warehouse.fact.is_empty():
        facts = warehouse.fact.read()
        fact_status = reconciliation.reconcile_facts_with_staging(
            facts, warehouse.staging_view()
        )
        checks["the facts are current"] = fact_status.filter(
            "status IN ('staging_only', 'different')"
        )
        checks["unique sale keys"] = constraints.find_duplicate_sale_keys(facts)
    region_mart, cohort_mart = (
        warehouse.mart(mart.name).latest() for mart in (REGION_MART, COHORT_MART)
    )
    if region_mart and cohort_mart:
        monthly_totals = tie_out_revenue(sales, region_mart.rows, cohort_mart.rows)
        checks["the marts are current"] = monthly_totals.filter("NOT ties_out")
    with Scratch(ctx.spark) as scratch:
        return _run_checks(ctx, scratch, checks)


@commands.declare("verify", TARGET_ARG, SHOW_ARG)
def verify(ctx: CommandContext) -> None:
    """List the partitions and files in the processed zone and the quarantine."""
    zone = ctx.lake.zone
    quarantine = ctx.lake.quarantine
    ctx.present(zone_upkeep.get_folder_stats(zone, quarantine).sort("year", "month"))
    for table in (zone, quarantine):
        ctx.present(zone_upkeep.get_file_stats(table).sort("file"))


@commands.declare(
    "report",
    Argument("name", choices=REPORTS, metavar="name", help="one of: %(choices)s"),
    TARGET_ARG,
    SHOW_ARG,
    OUTPUT_ARG,
)
def report(ctx: CommandContext) -> None:
    """Compute a report or fit a model on the warehouse's staging view."""
    ctx.present(REPORTS[ctx.args.name](ctx.warehouse.staging_view()))


@commands.declare(
    "sql",
    TARGET_ARG,
    Argument("statement", help="a Spark SQL query"),
    SHOW_ARG,
    OUTPUT_ARG,
)
def sql(ctx: CommandContext) -> None:
    """Run SQL against the processed zone, the warehouse tables and the marts."""
    warehouse = ctx.warehouse
    warehouse.staging_view()
    warehouse.fact.require_settled()
    for table in (
        warehouse.fact,
        warehouse.rejected_sales,
        *warehouse.versioned_tables(),
    ):
        table.register()
    if not ctx.lake.zone.is_empty():
        zone_upkeep.register_zone(ctx.lake.zone, warehouse.name(ZONE_TABLE))
    ctx.present(ctx.spark.sql(ctx.args.statement))


@commands.declare(
    "query",
    Argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    ),
    Argument("snapshot", help="the folder with the snapshot's Parquet tables"),
    SHOW_ARG,
    OUTPUT_ARG,
)
def query(ctx: CommandContext) -> None:
    """Run a named query on a snapshot."""
    ctx.present(QUERIES[ctx.args.name](ctx.spark, ctx.args.snapshot))
