"""Deterministic stratified sampling of raw rows for manual review.

Rows within each validation outcome are ordered by a content hash, and short runs are sampled at
regular intervals. The sample is therefore independent of the storage layout, and heavily duplicated
rows, which sort together, are represented proportionally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, pmod, xxhash64

from tillroll.functions.integers import ceil_div, trunc_div
from tillroll.functions.rules import CLEAN, first_failed_rule
from tillroll.operators.sequencing import bucket_offsets, repeat_rows, with_position

# Maximum number of runs of consecutive rows sampled per outcome.
RUNS = 4_096
# Hash buckets used to count each outcome's rows. Only buckets that overlap a run are sorted.
_NUM_BUCKETS = 65_536


def _count_sampled_in_range(start: str, length: str, one_in: int) -> Column:
    """Count sampled positions in ``[start, start + length)`` for a stratum of size ``all_rows``."""
    sample_size = ceil_div(col("all_rows"), one_in)
    run_length = ceil_div(sample_size, RUNS)
    stride = run_length * one_in

    def count_sampled_before(position: Column) -> Column:
        rows_in_prior_runs = trunc_div(position, stride) * run_length
        return least(
            sample_size, rows_in_prior_runs + least(position % stride, run_length)
        )

    return count_sampled_before(col(start) + col(length)) - count_sampled_before(
        col(start)
    )


def sample_by_outcome(raw_df: DataFrame, one_in: int = 100) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` rows with each validation outcome."""
    row_hash = xxhash64(*raw_df.columns)
    hashed_df = raw_df.withColumns(
        {
            "outcome": coalesce(first_failed_rule(), lit(CLEAN)),
            "ticket": row_hash,
            "bucket": pmod(row_hash, lit(_NUM_BUCKETS)),
        }
    )
    buckets_df = bucket_offsets(hashed_df, ["bucket"], within=["outcome"])
    sampled_buckets_df = buckets_df.filter(
        _count_sampled_in_range("offset", "count", one_in) > 0
    )
    indexed_df = with_position(
        hashed_df, sampled_buckets_df, order_by=["ticket", *raw_df.columns]
    )
    return repeat_rows(
        indexed_df, _count_sampled_in_range("position", "copies", one_in)
    ).select("outcome", col("all_rows").alias("outcome_rows"), *raw_df.columns)
