"""ETL commands that load order lines from files into the lake, the warehouse and the marts."""

from __future__ import annotations

from datetime import date
from functools import partial

from tillroll.cli.commands import (
    LANDING_ARG,
    TARGET_ARG,
    Argument,
    CommandContext,
    CommandRegistry,
)
from tillroll.errors import TillrollError
from tillroll.functions.dates import utc_now
from tillroll.operators.cleaning import cleaned_lines
from tillroll.operators.marts import daily_summary
from tillroll.operators.uploads import with_upload_metadata
from tillroll.plans import cleaning, loads, models, refresh, zone_upkeep
from tillroll.plans.daily_run import STEPS, DailyRun
from tillroll.plans.facts import load_facts
from tillroll.sources.inbox import read_inbox, read_uploads, read_inbox_stream
from tillroll.sources.landing import landing_key
from tillroll.sources.synthetic import generate_sales, inject_defects
from tillroll.streaming import aggregates, ingest

commands = CommandRegistry()

_KEYS_ARG = Argument(
    "--key", action="append", default=[], help="take only this file or folder"
)
_DAY_ARG = Argument(
    "--day", type=date.fromisoformat, help="yyyy-mm-dd; today by default"
)
_EVERY_ARG = Argument(
    "--every", help="keep running and look for files this often, like '1 minute'"
)
_INBOX_ARG = Argument(
    "inbox", help="the Parquet files of typed lines with their upload_id"
)
_UPLOADS_ARG = Argument(
    "uploads", help="the Parquet table of upload_id, object_key and uploaded_at"
)


@commands.declare(
    "generate",
    LANDING_ARG,
    _DAY_ARG,
    Argument(
        "--days", type=int, default=1, help="spread the lines over this many days"
    ),
    Argument("--lines", type=int, default=100, help="how many order lines to invent"),
    Argument("--seed", type=int, default=0, help="the same seed gives the same lines"),
)
def generate(ctx: CommandContext) -> None:
    """Write a file of synthetic sales with typical data quality issues to the landing area."""
    args = ctx.args
    day = args.day or utc_now().date()
    lines = inject_defects(
        generate_sales(ctx.spark, args.lines, day, args.days, args.seed), args.seed
    )
    print(ctx.landing.deliver(lines, landing_key(f"trial_{day}.csv", day)))


@commands.declare(
    "upload", Argument("file", help="a CSV file on this machine"), LANDING_ARG, _DAY_ARG
)
def upload(ctx: CommandContext) -> None:
    """Copy a CSV file into the landing folder for its arrival month."""
    key, size = ctx.landing.upload(ctx.args.file, ctx.args.day or utc_now().date())
    print(f"{key} ({size} bytes)")


@commands.declare(
    "run",
    LANDING_ARG,
    TARGET_ARG,
    _KEYS_ARG,
    Argument("--run-id", help="resume the run with this id, or start it"),
    Argument(
        "--stop-after", choices=STEPS, default=STEPS[-1], help="the last step to do"
    ),
    Argument(
        "--incremental",
        action="store_true",
        help="recompute only what the batch affects",
    ),
)
def run(ctx: CommandContext) -> bool:
    """Clean landed files, load the warehouse, build the marts and test them."""
    args = ctx.args
    daily_run = DailyRun(
        ctx.spark,
        args.landing,
        args.target,
        run_id=args.run_id,
        keys=args.key,
        catalog_prefix=args.catalog_prefix,
        incremental=args.incremental,
    )
    return not daily_run.run(args.stop_after).failed


@commands.declare("clean", LANDING_ARG, TARGET_ARG, _KEYS_ARG)
def clean(ctx: CommandContext) -> None:
    """Clean landed files into the processed zone and quarantine invalid rows."""
    cleaning.clean_files(ctx.spark, ctx.landing.path, ctx.lake.root, ctx.args.key)


@commands.declare(
    "watch",
    LANDING_ARG,
    TARGET_ARG,
    _EVERY_ARG,
    Argument(
        "--zone-only", action="store_true", help="clean the files, but do not load them"
    ),
)
def watch(ctx: CommandContext) -> None:
    """Ingest files that have landed since the last watch run and update the marts."""
    args = ctx.args
    if args.zone_only:
        query = ingest.ingest_files(ctx.landing, ctx.lake, args.every)
    else:
        query = ingest.carry_arrivals(
            ctx.landing, args.target, args.catalog_prefix, args.every
        )
    query.awaitTermination()


@commands.declare("backfill", _INBOX_ARG, _UPLOADS_ARG, TARGET_ARG)
def backfill(ctx: CommandContext) -> None:
    """Rebuild the processed zone and the quarantine from the latest upload of each file."""
    raw_df = read_inbox(ctx.spark, ctx.args.inbox)
    cleaning.rebuild_lake(raw_df, read_uploads(ctx.spark, ctx.args.uploads), ctx.lake)


@commands.declare(
    "load",
    TARGET_ARG,
    Argument(
        "--month",
        type=int,
        nargs=2,
        metavar=("YEAR", "MONTH"),
        help="load only this month",
    ),
    Argument(
        "--refresh", action="store_true", help="also update facts, summaries and marts"
    ),
)
def load(ctx: CommandContext) -> None:
    """Load the processed zone into the warehouse, overwriting each date in the batch."""
    zone, month = ctx.lake.zone, ctx.args.month
    batch_df = zone_upkeep.read_month(zone, *month) if month else zone.read()
    report = loads.overwrite_dates(ctx.warehouse.sales, batch_df)
    if ctx.args.refresh:
        refresh.refresh_warehouse(ctx.warehouse, report.dates)


@commands.declare("upsert", _INBOX_ARG, _UPLOADS_ARG, TARGET_ARG)
def upsert(ctx: CommandContext) -> None:
    """Upsert late-arriving and corrected lines into the warehouse, keyed by order and product."""
    raw_df = read_inbox(ctx.spark, ctx.args.inbox)
    enriched_df = with_upload_metadata(
        raw_df, read_uploads(ctx.spark, ctx.args.uploads)
    )
    loads.upsert_lines(ctx.warehouse.sales, cleaned_lines(enriched_df))


@commands.declare(
    "models",
    TARGET_ARG,
    Argument(
        "--audited",
        action="store_true",
        help="publish only the marts that pass their tests",
    ),
)
def build_models(ctx: CommandContext) -> bool:
    """Build the staging view and the marts, and test them."""
    warehouse = ctx.warehouse
    if ctx.args.audited:
        audit_results = models.audit_and_publish(warehouse, warehouse.staging_view())
        return all(result.published for result in audit_results)
    models.build_models(warehouse)
    return not models.report_tests(models.run_model_tests(warehouse))


@commands.declare("facts", TARGET_ARG)
def facts(ctx: CommandContext) -> None:
    """Load the fact table and rebuild the daily summary from the full staging view."""
    staged = ctx.warehouse.staged()
    print(load_facts(ctx.warehouse.fact, staged))
    models.store_daily_summary(ctx.warehouse.daily_summary, daily_summary(staged))


@commands.declare(
    "follow",
    Argument(
        "table", choices=("summary", "cohorts", "bad-rows", "sales", "distinct-lines")
    ),
    _INBOX_ARG,
    TARGET_ARG,
    Argument(
        "--uploads", help="the Parquet table of uploads, which bad-rows and sales need"
    ),
    _EVERY_ARG,
)
def follow(ctx: CommandContext) -> None:
    """Keep a table up to date by streaming typed order lines from a folder."""
    spark, args = ctx.spark, ctx.args
    if args.table in ("bad-rows", "sales") and not args.uploads:
        raise TillrollError(f"following {args.table} needs --uploads")
    raw_df = read_inbox_stream(spark, args.inbox)
    get_uploads = partial(read_uploads, spark, args.uploads)
    get_mart = ctx.warehouse.mart
    path = f"{args.target}/streams/{args.table}"
    match args.table:
        case "summary":
            table_name = ctx.warehouse.name("analytics.live_daily_summary")
            summary = aggregates.StreamingDailySummary(spark, path, table_name)
            start_query = partial(aggregates.maintain_daily_summary, raw_df, summary)
        case "cohorts":
            start_query = partial(
                aggregates.maintain_cohorts, raw_df, get_mart("live_cohorts")
            )
        case "bad-rows":
            start_query = partial(
                aggregates.monitor_bad_rows,
                raw_df,
                get_uploads,
                get_mart("live_bad_rows"),
            )
        case "sales":
            start_query = partial(
                ingest.load_uploads,
                raw_df,
                get_uploads,
                ingest.UploadedSalesTable(spark, path),
            )
        case _:
            start_query = partial(
                ingest.pass_on_once, raw_df, ingest.DeduplicatedLines(spark, path)
            )
    start_query(every=args.every).awaitTermination()
