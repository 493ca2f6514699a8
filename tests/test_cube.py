"""Tests for cube subtotals with exact distinct counts and bounded partition sizes."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping_id

from tests.compare import assert_same_rows, get_physical_plan
from tillroll.analytics import cube


def test_subtotals_scale_partitions_with_row_count_and_match_builtin_cube(
    spark, monkeypatch
):
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(cube, "LINES_PER_TASK", 50, raising=False)
    sales_df = spark.range(50 * num_partitions).selectExpr(
        "string(pmod(hash(id, 1), 200)) AS order_id",
        "string(pmod(hash(id, 2), 60)) AS customer_id",
        "make_date(2024, nullif(pmod(hash(id, 3), 4), 0), 1) AS order_date",
        "string(nullif(pmod(hash(id, 4), 3), 0)) AS region",
        "string(nullif(pmod(hash(id, 5), 3), 0)) AS category",
        "2 AS quantity",
        "0.25D AS revenue",
    )
    expected_df = sales_df.cube("order_date", "region", "category").agg(
        grouping_id().alias("rolled_up"),
        count_distinct("order_id"),
        count_distinct("customer_id"),
        F.sum("quantity"),
        F.sum("revenue"),
    )
    result_df = cube.subtotals(sales_df)
    assert (
        re.findall(
            r"hashpartitioning\(\w+_id#\d+, (\d+)\)", get_physical_plan(result_df)
        )
        == [str(num_partitions)] * 2
    )
    assert_same_rows(
        result_df, [(row[3], *row[:3], *row[4:]) for row in expected_df.collect()]
    )
