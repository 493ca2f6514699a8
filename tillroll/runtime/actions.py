"""Helpers for observing metrics during Spark actions and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Observe dates as strings: Observation converts via Java's legacy calendar, which shifts some dates.
_DATE_TO_STRING_TYPES = {"date": "string", "array<date>": "array<string>"}


def _restore_dates(value: Any, kind: str) -> Any:
    if value is None or kind not in _DATE_TO_STRING_TYPES:
        return value
    return (
        date.fromisoformat(value)
        if kind == "date"
        else list(map(date.fromisoformat, value))
    )


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], list[Any]]]:
    """Compute aggregates during the next action on ``df``, avoiding a separate scan.

    Returns the observed DataFrame and a function that retrieves the metrics after the action.
    Observe counts and sums after the final shuffle: an earlier stage is double-counted if it is
    recomputed after an executor is lost.
    """
    observation = Observation()
    dtypes = [dtype for _, dtype in df.agg(*aggregates).dtypes]
    metrics = (
        aggregate.cast(_DATE_TO_STRING_TYPES.get(dtype, dtype)).alias(f"figure_{index}")
        for index, (aggregate, dtype) in enumerate(zip(aggregates, dtypes))
    )
    return df.observe(observation, *metrics), lambda: list(
        map(_restore_dates, observation.get.values(), dtypes)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Straggler tasks from one action overlap with work from the others. All actions finish before
    any exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
