"""Readers for the inbox, a Parquet directory of typed raw lines, each with its ``upload_id``.

A separate uploads table records the source file and timestamp of each upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.storage import Folder
from tillroll.schemas import UPLOADED_LINE, UPLOADS
from tillroll.sources.landing import FILE_STREAM_OPTIONS


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines currently in the inbox."""
    reader = spark.read.schema(UPLOADED_LINE)
    return reader.parquet(Folder(spark, path).pattern(), recursiveFileLookup=True)


def read_inbox_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from new inbox files as they arrive."""
    reader = spark.readStream.schema(UPLOADED_LINE).options(**FILE_STREAM_OPTIONS)
    return reader.parquet(Folder(spark, path).pattern())


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the uploads table."""
    return spark.read.schema(UPLOADS).parquet(Folder(spark, path).pattern())
