"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# These settings tune performance and file sizes. They do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, preserving SQL settings made by the cluster."""
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks as threads in the driver."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's driver path to the workers' ``PYTHONPATH``, so it need not be installed.

    Executors without access to that path need ``--py-files`` or an installed copy.
    """
    worker_env = spark.sparkContext.environment
    paths = [
        *worker_env.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` that are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
