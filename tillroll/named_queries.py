"""Registry of named queries for the CLI and tests. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import queries as analytics
from tillroll.plans import lake_queries, mart_queries, warehouse_queries
from tillroll.quality import queries as quality
from tillroll.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        lake_queries,
        warehouse_queries,
        mart_queries,
        quality,
        analytics,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
