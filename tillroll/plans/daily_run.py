"""The daily run: clean a batch, load it into the warehouse, rebuild the marts and test them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import WriteConflictError
from tillroll.functions.dates import is_in_dates, utc_now
from tillroll.plans.cleaning import CleaningReport, clean_lines, clean_uploads
from tillroll.plans.models import run_model_tests, report_tests
from tillroll.plans.refresh import rebuild_warehouse, refresh_warehouse
from tillroll.runtime.storage import Folder, unique_name
from tillroll.sources.file_table import PendingChange
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingArea
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Subfolders of a run's target location.
LAKE_FOLDER = "lake"
WAREHOUSE_FOLDER = "warehouse"
RUNS_FOLDER = "runs"

STEPS = ("clean", "prepare_load", "commit_load", "build_models", "test_models")

SUCCEEDED = "succeeded"
ALREADY_DONE = "done earlier"
FAILED = "failed"
NOT_RUN = "not run"


@dataclass(frozen=True)
class StepResult:
    """The status of a step, with the details it recorded or the error it raised."""

    status: str
    details: dict[str, Any] | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class RunReport:
    """The result of each step, in order."""

    run_id: str
    processed_at: datetime
    steps: dict[str, StepResult]

    @property
    def failed(self) -> bool:
        return any(step.status == FAILED for step in self.steps.values())

    @property
    def failed_tests(self) -> list[dict[str, Any]]:
        """The failed not-null tests; empty if the run did not reach the test step."""
        return (self.steps["test_models"].details or {}).get("failed_tests", [])

    def raise_errors(self) -> RunReport:
        """Re-raise a step's exception, if any. Failed data tests are reported, not raised."""
        for step in self.steps.values():
            if step.error:
                raise step.error
        return self


class DailyRun:
    """A pipeline run that processes one batch from ``source`` into the marts under ``target``.

    ``source`` is a landing folder, optionally filtered by ``keys``; a DataFrame of typed lines
    with their ``upload_id``; or a function that cleans a batch into a lake. Each completed step
    writes a checkpoint under ``runs/<run_id>``. Restarting with the same id resumes from there,
    and every step is idempotent.

    A run loads every date that has changed in the zone, including changes from unfinished runs, and
    replaces the facts for those dates. Summaries and marts are rebuilt from the full sales table.
    An ``incremental`` run recomputes only what its dates affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | DataFrame | Callable[[Lake, datetime], CleaningReport],
        target: str,
        run_id: str | None = None,
        keys: Sequence[str] = (),
        catalog_prefix: str = "",
        incremental: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.keys = keys
        self.incremental = incremental
        self.run_id = run_id or unique_name()
        self.lake = Lake(spark, f"{target}/{LAKE_FOLDER}")
        self.warehouse = Warehouse(
            spark, f"{target}/{WAREHOUSE_FOLDER}", catalog_prefix
        )
        self.journal = Folder(spark, f"{target}/{RUNS_FOLDER}/{self.run_id}")
        if not self.journal.exists("start.json"):
            self.journal.write_json("start.json", utc_now().isoformat())
        self.processed_at = datetime.fromisoformat(self.journal.read_json("start.json"))

    def run(self, stop_after: str = STEPS[-1]) -> RunReport:
        """Run the pending steps through ``stop_after``, stopping at the first failure."""
        actions = (
            self._clean,
            self._prepare_load,
            self._commit_load,
            self._build,
            self._test,
        )
        steps = dict.fromkeys(STEPS, StepResult(NOT_RUN))
        for step, action in zip(STEPS[: STEPS.index(stop_after) + 1], actions):
            steps[step] = self._run_step(step, action)
            if steps[step].status == FAILED:
                break
        for step, result in steps.items():
            level = logging.ERROR if result.status == FAILED else logging.INFO
            log.log(level, "run %s, step %s: %s", self.run_id, step, result.status)
        return RunReport(self.run_id, self.processed_at, steps)

    def _run_step(self, step: str, action: Callable[[], dict[str, Any]]) -> StepResult:
        journal_file = f"{step}.json"
        if self.journal.exists(journal_file):
            return StepResult(ALREADY_DONE, self.journal.read_json(journal_file))
        try:
            details = action()
            result = StepResult(
                FAILED if details.get("failed_tests") else SUCCEEDED, details
            )
        except Exception as error:
            log.exception("step %s raised an error", step)
            result = StepResult(FAILED, {"error": str(error)}, error)
        if result.status == FAILED:
            journal_file = f"{step}-failed-{unique_name()}.json"
        self.journal.write_json(journal_file, result.details)
        return result

    def _clean(self) -> dict[str, Any]:
        if isinstance(self.source, DataFrame):
            report = clean_uploads(self.source, self.lake, self.processed_at)
        elif callable(self.source):
            report = self.source(self.lake, self.processed_at)
        else:
            landing = LandingArea(self.spark, self.source)
            lines = landing.read_lines(self.keys)
            report = clean_lines(lines, landing, self.lake, self.processed_at)
        pending_entries = self.lake.changed_dates.open_notes()
        return {
            **asdict(report),
            "dates": sorted(set().union(*pending_entries.values())),
            "notes": [*pending_entries],
        }

    def _dates(self) -> list[date]:
        return [
            date.fromisoformat(day)
            for day in self.journal.read_json("clean.json")["dates"]
        ]

    def _prepare_load(self) -> dict[str, Any]:
        """Stage the new warehouse files.

        Each date in the batch is fully reloaded from the zone, so that late-arriving lines do not
        overwrite rows from other files for the same date. Dates no longer present in the zone have
        their rows deleted.
        """
        self.lake.zone.finish_interrupted()
        sales, dates = self.warehouse.sales, self._dates()
        change = sales.prepare(self.lake.zone.read_dates(dates))
        is_stale = is_in_dates("order_date", dates)
        return asdict(sales.remove_where(change, is_stale, sales.folders_of(dates)))

    def _commit_load(self) -> dict[str, Any]:
        sales = self.warehouse.sales
        commit_name = f"run-{self.run_id}"
        try:
            loaded_rows = sales.commit(
                PendingChange(**self.journal.read_json("prepare_load.json")),
                commit_name,
            )
        except WriteConflictError as conflict:
            log.warning("preparing the load again: %s", conflict)
            loaded_rows = sales.commit(
                PendingChange(**self._prepare_load()), commit_name
            )
        return {"loaded_rows": loaded_rows}

    def _build(self) -> dict[str, Any]:
        update = refresh_warehouse if self.incremental else rebuild_warehouse
        update(self.warehouse, self._dates(), f"run-{self.run_id}")
        self.lake.changed_dates.close(self.journal.read_json("clean.json")["notes"])
        return {}

    def _test(self) -> dict[str, Any]:
        failed = report_tests(run_model_tests(self.warehouse))
        return {"failed_tests": [test.asDict() for test in failed]}
