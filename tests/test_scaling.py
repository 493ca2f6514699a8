"""Tests for properties the jobs need at scale: column pruning and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    format_string,
    lit,
    md5,
    spark_partition_id,
    when,
)

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.samples import make_raw_line
from tillroll.named_queries import QUERIES
from tillroll.operators import joins, marts
from tillroll.plans.cleaning import clean_uploads
from tillroll.runtime.session import session_settings
from tillroll.sources.snapshot import Snapshot
from tillroll.statements import load_query_sql

VALIDATED_COLUMNS = "order_id unit_price quantity"


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins, so every join runs as if neither side fits in memory."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_scanned_columns(plan):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


@pytest.mark.parametrize(
    "build, columns",
    [
        (marts.sales_by_region, "order_date region category customer_id revenue_clean"),
        (
            marts.product_performance,
            "product_name category customer_id discount_pct revenue_clean",
        ),
        (marts.customer_cohorts, "order_date customer_id revenue_clean"),
        (marts.daily_summary, "order_date region category customer_id revenue_clean"),
        (marts.first_purchases, "order_date customer_id"),
    ],
)
def test_mart_plan_has_single_pruned_scan_and_no_join(
    spark, small_data, build, columns
):
    plan = get_physical_plan(build(Snapshot(spark, small_data).staged()))
    assert get_scanned_columns(plan) == {*VALIDATED_COLUMNS.split(), *columns.split()}
    assert "GreaterThan(unit_price,0.0)" in plan
    assert "Join" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [None, 7])
def test_shuffle_join_distributes_hot_key_across_partitions(
    spark, nothing_is_small, how, hot_key
):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=32).withColumn("key", join_key)
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 7) AS key", "id AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.join_lookup(
            skewed_df, joins.build_lookup(lookup_df), ["key"], how
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 30_000 / 4
    assert_same_rows(
        joined_df, joins.null_safe_join(skewed_df, lookup_df, ["key"], how)
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_sales_job",
        "concurrent_date_loads",
        "csv_schema_inference",
        "dq_unique_keys",
        "inactive_customer_erasure",
        "quarantine_reprocess",
        "reupload_diff",
        "stream_warehouse_load",
        "uploads_backfill",
        "warehouse_upsert_lines",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_data, nothing_is_small, name
):
    query = QUERIES[name]
    assert_matches_sql(query(spark, odd_data), load_query_sql(query), odd_data)


def test_duplicate_fact_rows_are_distributed_across_files(spark, warehouse):
    duplicates_df = spark.range(120_000, numPartitions=12).selectExpr(
        "7 AS sale_key", "'A-1' AS order_id", "DATE'2024-01-08' AS order_date"
    )
    warehouse.fact.append(duplicates_df)
    rows_per_file = [
        row["count"]
        for row in warehouse.fact.located().groupBy("_file").count().collect()
    ]
    assert sum(rows_per_file) == 120_000
    assert (
        max(rows_per_file)
        <= 120_000 / min(spark.sparkContext.defaultParallelism, 6) + 10_000
    )


def test_writing_unsorted_rows_avoids_small_files_and_splits_skewed_month(spark, lake):
    month = when(col("id") % 50 > 0, 1).otherwise(floor(col("id") / 50) % 12 + 1)
    overrides = {
        "order_id": md5(F.hex("id")),
        "order_date": format_string("2024-%02d-08", month),
    }
    columns = {name: lit(value) for name, value in make_raw_line(**overrides).items()}
    raw_df = spark.range(60_000, numPartitions=32).withColumns(columns).drop("id")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        assert clean_uploads(raw_df, lake).written_rows == 60_000
    files_per_month = dict(
        lake.zone.located().groupBy("month").agg(count_distinct("_file")).collect()
    )
    assert 1 < files_per_month.pop(1) < 32
    assert files_per_month == dict.fromkeys(range(2, 13), 1)
