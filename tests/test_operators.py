"""Tests for joins, row numbering and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat

from tests.compare import assert_same_rows, get_physical_plan
from tillroll.errors import TillrollError
from tillroll.operators import joins
from tillroll.operators.sequencing import (
    bucket_offsets,
    assign_sequential_ids,
    repeat_rows,
    with_position,
)
from tillroll.runtime.scratch import Scratch, get_scratch_root
from tillroll.runtime.session import session_settings


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch):
    df = spark.range(1000)
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(df, joins.build_lookup(lookup_df), ["id"])
    )

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    joined_df = joins.join_lookup(df, joins.build_lookup(lookup_df), ["id"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.count() == 10


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.sql("VALUES (1), (2), (NULL) AS t(key)")
    right_df = spark.sql("VALUES (2), (NULL) AS t(key)")
    assert_same_rows(
        joins.null_safe_join(left_df, right_df, ["key"], "left_anti"), [(1,)]
    )
    assert_same_rows(
        joins.null_safe_join(left_df, right_df, ["key"], "inner"), [(2,), (None,)]
    )


def test_sequential_ids_are_independent_of_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(30_000, numPartitions=3).write.option(
        "parquet.block.size", 8192
    ).parquet(path)
    numbered_rows = assign_sequential_ids(
        spark.read.parquet(path), "number", first=2**40
    ).collect()
    assert sorted(row.number for row in numbered_rows) == list(
        range(2**40, 2**40 + 30_000)
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        small_splits_df = assign_sequential_ids(
            spark.read.parquet(path), "number", first=2**40
        )
        assert_same_rows(small_splits_df, numbered_rows)


def test_positions_are_contiguous_across_buckets(spark):
    df = spark.range(100).selectExpr(
        "id", "id div 7 AS bucket", "nullif(id % 2, 0) AS side"
    )
    offsets = bucket_offsets(df, ["bucket"], within=["side"])
    numbered_df = with_position(df, offsets, order_by=["id"])
    expected = [(row_id, row_id // 2, 50) for row_id in range(100)]
    assert_same_rows(numbered_df.select("id", "position", "all_rows"), expected)


def test_rows_are_repeated_across_chunks(spark):
    df = spark.sql("VALUES (0L), (1L), (25001L) AS t(times)")
    expected = [
        (times, copy_index) for times in (1, 25_001) for copy_index in range(times)
    ]
    assert_same_rows(repeat_rows(df, col("times")), expected)


def test_scratch_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert spark.conf.get("spark.checkpoint.dir") in scratch.path
    assert not scratch.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillrollError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
