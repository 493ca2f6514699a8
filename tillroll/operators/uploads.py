"""Resolve which upload takes precedence when a file or order line is uploaded more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillroll.operators.joins import Lookup, build_lookup, join_lookup

# Uploads are ordered by these columns; the id only breaks timestamp ties.
ARRIVAL_ORDER = ("uploaded_at", "upload_id")

# Maximum upload ids to inline in an IN filter. This is an optimization and does not affect results.
_MAX_IDS_IN_FILTER = 10_000


def filter_by_uploads(raw_df: DataFrame, uploads: Lookup) -> DataFrame:
    """Return the rows that belong to ``uploads``, joined with the upload columns.

    Spark pushes later filters, such as validation, below a join. An explicit IN filter selects the
    uploads first and lets the scan skip row groups that contain none of them.
    """
    ids = (
        uploads.rows.select("upload_id")
        .dropna()
        .limit(_MAX_IDS_IN_FILTER + 1)
        .collect()
    )
    if 0 < len(ids) <= _MAX_IDS_IN_FILTER:
        raw_df = raw_df.filter(
            f"upload_id IN ({', '.join(f'{upload_id}L' for (upload_id,) in ids)})"
        )
    return join_lookup(raw_df, uploads, ["upload_id"])


def with_upload_metadata(raw_df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the rows that belong to ``uploads``, with ``source_file`` and ``uploaded_at``."""
    metadata = uploads.select(
        "upload_id", col("object_key").alias("source_file"), "uploaded_at"
    )
    return join_lookup(raw_df, build_lookup(metadata), ["upload_id"])


def get_latest_upload(
    df: DataFrame, per: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's latest upload (``uploaded_at``, ``upload_id``) and any ``aggregates``.

    Unlike a window function, an aggregation reduces a skewed group on the map side.
    """
    latest_df = df.groupBy(*per).agg(
        *aggregates, F.max(struct(*ARRIVAL_ORDER)).alias("arrival")
    )
    return latest_df.select("*", "arrival.*").drop("arrival")
