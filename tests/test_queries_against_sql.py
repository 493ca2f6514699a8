"""Tests that each named query with reference SQL returns exactly the same rows as that SQL."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tillroll.named_queries import QUERIES
from tillroll.runtime.actions import run_concurrently
from tillroll.statements import has_sql, load_query_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if has_sql(query)]
)
def test_query_matches_reference_sql(spark, medium_data, odd_data, empty_data, name):
    """Query the three snapshots concurrently, which also checks that runs are isolated."""

    def check_snapshot(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_query_sql(QUERIES[name]), data_dir
        )

    run_concurrently(
        spark,
        *(partial(check_snapshot, path) for path in (medium_data, odd_data, empty_data))
    )


@pytest.mark.parametrize(
    "name, sort_key",
    [
        ("revenue_by_region", lambda row: (row.revenue is None, -(row.revenue or 0))),
        ("monthly_trend", lambda row: (row.year or 9999, row.month or 99)),
        ("region_counts", lambda row: -row.row_count),
    ],
)
def test_reports_are_sorted_in_display_order(spark, odd_data, name, sort_key):
    keys = [sort_key(row) for row in QUERIES[name](spark, odd_data).collect()]
    assert keys == sorted(keys)
