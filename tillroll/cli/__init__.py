"""Command-line interface. A command exits with status 1 if any of its steps or checks fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.cli import jobs, reports, upkeep
from tillroll.cli.commands import CommandContext
from tillroll.errors import TillrollError
from tillroll.runtime.session import build_session

log = logging.getLogger("tillroll")


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", maxsplit=1)
    return key, value


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description="Sales analytics on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    parser.add_argument(
        "--catalog-prefix", default="", help="put before the schema names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (jobs, upkeep, reports):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        succeeded = args.function(
            CommandContext(spark or build_session(args.master, dict(args.conf)), args)
        )
    except TillrollError as error:
        log.error("%s", error)
        return 1
    return 1 if succeeded is False else 0
