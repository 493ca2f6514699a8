"""Table maintenance commands."""

from __future__ import annotations

from datetime import date

from tillroll.cli.commands import (
    LANDING_ARG,
    SHOW_ARG,
    TARGET_ARG,
    Argument,
    CommandContext,
    CommandRegistry,
)
from tillroll.plans import (
    compaction,
    housekeeping,
    loads,
    quarantine_review,
    recovery,
    timestamp_repair,
)
from tillroll.plans.erasure import erase_inactive_customers
from tillroll.plans.models import MARTS
from tillroll.plans.refresh import rebuild_warehouse
from tillroll.plans.upgrade import upgrade_sales
from tillroll.runtime.scratch import Scratch
from tillroll.runtime.storage import unique_name

commands = CommandRegistry()


@commands.declare("compact", TARGET_ARG, SHOW_ARG)
def compact(ctx: CommandContext) -> None:
    """Compact small files in the processed zone and the sales table."""
    for table in (ctx.lake.zone, ctx.warehouse.sales):
        ctx.present(compaction.compact(table))


@commands.declare("repair-timestamps", TARGET_ARG)
def repair_timestamps(ctx: CommandContext) -> None:
    """Rewrite processed zone files that contain nanosecond timestamps."""
    print(f"{len(timestamp_repair.repair_timestamps(ctx.lake.zone))} files repaired")


@commands.declare("dedupe", TARGET_ARG)
def dedupe(ctx: CommandContext) -> None:
    """Deduplicate the sales table, keeping the latest record for each order line."""
    sales = ctx.warehouse.sales
    sales.finish_interrupted()
    with Scratch(ctx.spark) as scratch:
        loads.deduplicate_table(sales.read(), sales, scratch)


@commands.declare(
    "export-quarantine", TARGET_ARG, Argument("export", help="the folder for the files")
)
def export_quarantine(ctx: CommandContext) -> None:
    """Export quarantined rows as CSV files for the data team to correct."""
    quarantine_review.export_csv(ctx.lake.quarantine.read(), ctx.args.export)


@commands.declare(
    "reprocess",
    TARGET_ARG,
    Argument("--mended", help="first take back the CSV files in this export folder"),
    Argument(
        "--into-zone",
        action="store_true",
        help="release into the zone, for the next load",
    ),
)
def reprocess(ctx: CommandContext) -> None:
    """Reprocess quarantined rows and load the corrected ones into the warehouse."""
    if ctx.args.mended:
        quarantine_review.import_csv(ctx.lake.quarantine, ctx.args.mended)
    target_table = ctx.lake.zone if ctx.args.into_zone else ctx.warehouse.sales
    quarantine_review.reprocess(ctx.lake.quarantine, target_table)


@commands.declare(
    "recover-files",
    LANDING_ARG,
    TARGET_ARG,
    Argument(
        "--key", action="append", default=[], help="take only this file or folder"
    ),
    Argument(
        "--rename", nargs=2, action="append", default=[], metavar=("FOUND", "DECLARED")
    ),
)
def recover_files(ctx: CommandContext) -> None:
    """Reprocess files rejected for an invalid header, matching their columns by name."""
    with Scratch(ctx.spark) as scratch:
        column_mapping = dict(ctx.args.rename)
        recovery.recover_files(
            ctx.landing, ctx.lake, column_mapping, scratch, ctx.args.key
        )


@commands.declare("upgrade", TARGET_ARG)
def upgrade(ctx: CommandContext) -> None:
    """Apply the current cleaning rules to warehouse rows written by older job versions."""
    print(upgrade_sales(ctx.warehouse))


@commands.declare(
    "erase",
    TARGET_ARG,
    Argument(
        "cutoff",
        type=date.fromisoformat,
        help="customers seen from this day on are kept",
    ),
)
def erase(ctx: CommandContext) -> None:
    """Anonymize customers inactive since the cutoff and list the folders to expire afterwards."""
    lake, warehouse = ctx.lake, ctx.warehouse
    tables = {
        "zone": lake.zone,
        "quarantine": lake.quarantine,
        "warehouse": warehouse.sales,
        "rejected_sales": warehouse.rejected_sales,
        "fact_sales": warehouse.fact,
    }
    for name, report in erase_inactive_customers(tables, ctx.args.cutoff).items():
        print(
            f"{name}: {report.erased_customers} customers, {report.changed_rows} rows"
        )
    rebuild_warehouse(warehouse, [], unique_name())
    for path in housekeeping.find_folders_to_purge(lake, warehouse):
        print(f"expire\t{path}")


@commands.declare(
    "roll-back", TARGET_ARG, Argument("mart", choices=[mart.name for mart in MARTS])
)
def roll_back(ctx: CommandContext) -> None:
    """Roll back a mart to its previous version."""
    ctx.warehouse.mart(ctx.args.mart).roll_back()


@commands.declare("recover", TARGET_ARG)
def recover(ctx: CommandContext) -> None:
    """Complete pending commits left by a crashed job. Use only when no job is running."""
    housekeeping.recover_pending_commits(ctx.lake, ctx.warehouse)


@commands.declare("unused", TARGET_ARG)
def unused(ctx: CommandContext) -> None:
    """List folders that no table references, with their size in bytes. Nothing is deleted."""
    for path, size in housekeeping.find_unused_folders(ctx.lake, ctx.warehouse).items():
        print(f"{size}\t{path}")
