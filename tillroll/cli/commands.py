"""Command registration, common arguments and the execution context shared by all commands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.daily_run import LAKE_FOLDER, WAREHOUSE_FOLDER
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingArea
from tillroll.sources.warehouse import Warehouse


class Argument:
    """A command-line argument and its options for ``ArgumentParser.add_argument``."""

    def __init__(self, name: str, **options: Any):
        self.name = name
        self.options = options


LANDING_ARG = Argument("landing", help="the folder where CSV files land")
TARGET_ARG = Argument(
    "target", help="the folder of the lake, the warehouse and the run records"
)
SHOW_ARG = Argument("--show", type=int, default=20, help="how many rows to print")
OUTPUT_ARG = Argument(
    "--output", help="write all rows to this new Parquet folder instead of printing"
)


@dataclass
class CommandContext:
    """The Spark session, parsed arguments and storage locations for one command invocation."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def landing(self) -> LandingArea:
        return LandingArea(self.spark, self.args.landing)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, f"{self.args.target}/{LAKE_FOLDER}")

    @cached_property
    def warehouse(self) -> Warehouse:
        root = f"{self.args.target}/{WAREHOUSE_FOLDER}"
        warehouse = Warehouse(self.spark, root, self.args.catalog_prefix)
        warehouse.create_tables()
        return warehouse

    def present(self, df: DataFrame) -> None:
        """Print the first rows, or write all rows to Parquet if ``--output`` is set."""
        if getattr(self.args, "output", None):
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.show, truncate=False)


# A command returns False to report a failure.
Command = Callable[[CommandContext], bool | None]


class CommandRegistry:
    """Registry of one module's commands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: dict[str, tuple[Command, tuple[Argument, ...]]] = {}

    def declare(self, name: str, *arguments: Argument) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._declared[name] = (handler, arguments)
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for name, (handler, arguments) in self._declared.items():
            help_text = handler.__doc__
            parser = subparsers.add_parser(name, help=help_text, description=help_text)
            parser.set_defaults(function=handler)
            for argument in arguments:
                parser.add_argument(argument.name, **argument.options)
