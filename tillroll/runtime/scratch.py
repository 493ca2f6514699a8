"""Intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.errors import TillrollError
from tillroll.runtime.actions import observe_metrics
from tillroll.runtime.session import is_local_mode
from tillroll.runtime.storage import Folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory configured for intermediate data.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise TillrollError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Return the checkpointed ``df``, followed by aggregate values computed in the same pass."""
    df, get_metrics = observe_metrics(df, *aggregates)
    return pin(df), *get_metrics()


class Workspace(Folder):
    """A working directory under the shared scratch root."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, f"{get_scratch_root(spark)}/tillroll-{name}")
        self._kept: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a large intermediate result as Parquet so later passes can prune columns."""
        name = f"kept-{unique_name()}"
        df.write.parquet(self.locate(name))
        materialized_df = self.spark.read.schema(df.schema).parquet(self.pattern(name))
        self._kept[materialized_df] = name
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by ``keep``. No-op for other DataFrames."""
        if df in self._kept:
            self.discard(self._kept.pop(df))

    def discard(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole workspace by default."""
        self._files.delete(self._entry(name), True)


class Scratch(Workspace):
    """A uniquely named temporary workspace that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, unique_name())

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
