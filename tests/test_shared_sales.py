"""Concurrent loads with overlapping dates."""

from datetime import date
from functools import partial
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, to_multiset
from tests.samples import PowerCut, sale, create_sales_df
from tillroll.runtime.actions import run_concurrently
from tillroll.sources.shared_sales import SharedSalesTable

DAYS = ("2024-01-31", "2024-02-01")


@pytest.fixture
def shared(spark, warehouse, tmp_path):
    warehouse.sales.append(
        create_sales_df(spark, [sale(day) for day in (*DAYS, "2023-01-01", None)])
    )
    return SharedSalesTable(warehouse.sales, str(tmp_path / "loads"))


def upload(spark, upload_id, file="a.csv"):
    """Create an upload DataFrame with ``upload_id`` rows for each date in ``DAYS``."""
    rows = [
        sale(day, upload_id=upload_id, source_file=file) for day in DAYS
    ] * upload_id
    return create_sales_df(spark, rows).withColumn("uploaded_at", col("processed_at"))


def count_rows_by_upload(df):
    return df.filter(col("order_date") >= date(2024, 1, 1)).groupBy("upload_id").count()


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_result_is_independent_of_commit_order(spark, shared, order):
    uploads = [upload(spark, 1), upload(spark, 2), upload(spark, 3, file="b.csv")]
    loads = [shared.prepare(upload_df) for upload_df in uploads]
    for index in order:
        shared.commit(loads[index])
    assert_same_rows(
        shared.read().groupBy("upload_id").count(), [(None, 2), (2, 4), (3, 6)]
    )


def test_load_is_visible_only_to_reads_started_after_commit(spark, shared):
    shared.load(upload(spark, 1))
    load = shared.prepare(upload(spark, 2))
    pre_commit_df = count_rows_by_upload(shared.read())
    shared.commit(load)
    assert_same_rows(pre_commit_df, [(1, 2)])
    assert_same_rows(count_rows_by_upload(shared.read()), [(2, 4)])


def test_concurrent_loads_of_same_upload_are_idempotent(spark, shared):
    run_concurrently(spark, *[partial(shared.load, upload(spark, 2))] * 2)
    assert_same_rows(count_rows_by_upload(shared.read()), [(2, 4)])


def test_concurrent_reader_never_sees_partial_load(spark, shared):
    def poll_counts():
        return [to_multiset(count_rows_by_upload(shared.read())) for _ in range(5)]

    loads = (
        partial(shared.load, upload(spark, upload_id)) for upload_id in range(1, 6)
    )
    snapshots, *_ = run_concurrently(spark, poll_counts, *loads)
    for snapshot in snapshots:
        ((upload_id, row_count),) = snapshot
        assert row_count == len(DAYS) * (upload_id or 1)
    assert_same_rows(count_rows_by_upload(shared.read()), [(5, 10)])


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_consolidation_preserves_rows(spark, shared, cut_power, moves):
    for upload_df in (
        upload(spark, 2),
        upload(spark, 3),
        upload(spark, 4, file="b.csv"),
    ):
        shared.load(upload_df)
    expected = shared.read().drop("load").collect()
    cut_power(moves)
    with pytest.raises(PowerCut):
        shared.consolidate()
    assert_same_rows(shared.read().drop("load"), expected)

    shared.consolidate()
    assert shared.read().select("load").dropna().distinct().count() == 1
    shared.load(upload(spark, 1))
    assert_same_rows(shared.read().drop("load"), expected)


@pytest.mark.parametrize("moves", [0, 2, 5])
def test_publish_is_atomic_for_catalog_readers(spark, shared, cut_power, moves):
    def read_daily_counts():
        sales_df = spark.table(shared.base.catalog_name).filter(
            "order_date >= '2024-01-01'"
        )
        return [
            row["count"] for row in sales_df.groupBy("order_date").count().collect()
        ]

    shared.load(upload(spark, 2))
    cut_power(moves)
    with pytest.raises(PowerCut):
        shared.publish()
    assert read_daily_counts() in ([1, 1], [2, 2])
    shared.publish()
    assert read_daily_counts() == [2, 2]


def test_publish_covers_newly_loaded_dates_and_ignores_older_uploads(spark, shared):
    shared.load(upload(spark, 2))
    assert shared.publish() == [date(2024, 1, 31), date(2024, 2, 1)]
    assert shared.publish() == []
    shared.load(
        upload(spark, 1).union(upload(spark, 3, file="b.csv")).filter("month = 2")
    )
    assert shared.publish() == [date(2024, 2, 1)]
    counts_df = shared.base.read().groupBy(col("order_date").cast("string")).count()
    assert_same_rows(
        counts_df, [(None, 1), ("2023-01-01", 1), (DAYS[0], 2), (DAYS[1], 5)]
    )
