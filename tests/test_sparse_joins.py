"""Joins of wide rows to a lookup that is too large to broadcast, with a low match rate."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll.operators import joins


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_unmatched_rows_are_not_shuffled(spark, warehouse, monkeypatch, how):
    shuffled_counts = []
    original_join = joins._salted_join

    def spy_salted_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "_salted_join", spy_salted_join)
    left_df = spark.range(10_000).selectExpr(
        "nullif(id % 5000, 0) AS key", "DATE'2024-01-08' AS order_date"
    )
    lookup_df = spark.range(0, 5000, 50).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS value"
    )
    joined_df = warehouse.sales.join(
        left_df, joins.build_lookup(lookup_df), ["key"], how
    )
    assert sum(shuffled_counts) < 2000
    assert_same_rows(joined_df, joins.null_safe_join(left_df, lookup_df, ["key"], how))
