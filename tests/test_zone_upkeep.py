"""Zone maintenance: merges, compaction, timestamp repair and file statistics."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.samples import (
    PowerCut,
    create_arrow_table,
    list_data_files,
    sale,
    create_sales_df,
)
from tillroll import schemas
from tillroll.errors import ConstraintViolationError
from tillroll.plans import lake_queries, zone_upkeep
from tillroll.plans.compaction import compact
from tillroll.plans.timestamp_repair import repair_timestamps
from tillroll.sources.lake import Zone

NANOS = 1710037800123456999
FLOORED_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "lake" / "sales"


def write_external_zone_file(folder, name, rows, nanos=None, **options):
    """Write a zone file with PyArrow to simulate a non-Spark writer."""
    table = create_arrow_table(rows, schemas.SALES)
    if nanos:
        column_index = table.schema.get_field_index("processed_at")
        table = table.set_column(
            column_index, "processed_at", pa.array(nanos, pa.timestamp("ns"))
        )
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / name, **options)


def test_batch_overwrites_its_dates_without_rewriting_other_partitions(
    spark, lake, folder
):
    days = ["2023-12-31", "2024-01-01", "2024-01-02", None]
    lake.zone.append(
        create_sales_df(spark, [sale(day, order_id="old") for day in days])
    )
    unaffected_files = [
        file for file in list_data_files(folder) if "year=2024" not in file
    ]
    for _ in range(2):
        zone_upkeep.replace_zone_dates(
            lake.zone, create_sales_df(spark, [sale("2024-01-02")] * 2)
        )
    expected = [(31, "old"), (1, "old"), (None, "old"), (2, "A-1"), (2, "A-1")]
    assert_same_rows(lake.zone.read().select("day", "order_id"), expected)
    assert set(unaffected_files) < set(list_data_files(folder))


def test_read_month_prunes_other_partitions(spark, lake, folder):
    write_external_zone_file(folder, "year=2024/month=1/a.parquet", [sale()])
    write_external_zone_file(folder, "year=2024/month=2/a.parquet", [sale()])
    (folder / "year=2024/month=2/a.parquet").write_text(
        "made-up junk that no reader can open"
    )
    assert zone_upkeep.read_month(lake.zone, 2024, 1).count() == 1
    assert zone_upkeep.read_month(lake.zone, 2024, 3).count() == 0


def test_register_zone_creates_external_table_and_discovers_partitions(
    spark, lake, warehouse, folder
):
    table_name = warehouse.name("staging.zone")
    for expected_count, day in enumerate(["2024-01-08", "2024-02-08", None], start=1):
        lake.zone.append(create_sales_df(spark, [sale(day)]))
        assert (
            zone_upkeep.register_zone(lake.zone, table_name).count() == expected_count
        )
    assert zone_upkeep.register_zone(lake.zone, table_name).count() == 3
    spark.sql(f"DROP TABLE {table_name}")
    assert len(list_data_files(folder)) == 3


def test_compaction_merges_zero_padded_partitions_and_drops_only_duplicated_dates(
    spark, lake, folder
):
    write_external_zone_file(
        folder, "year=2024/month=1/a.parquet", [sale("2024-01-01")] * 2
    )
    write_external_zone_file(
        folder, "year=2024/month=1/b.parquet", [sale("2024-01-02")]
    )
    padded_partition_rows = [sale("2024-01-02"), sale("2024-01-03"), sale(None)]
    write_external_zone_file(
        folder, "year=2024/month=01/c.parquet", padded_partition_rows
    )

    assert_same_rows(compact(lake.zone), [(2024, 1, 3, 6, 1, 5, 1)])
    (file,) = list_data_files(folder)
    assert file.startswith("year=2024/month=1/")
    assert_same_rows(compact(lake.zone), [(2024, 1, 1, 5, 0, 5, 1)])


def test_compaction_evenly_splits_skewed_date_with_identical_rows(spark, lake, folder):
    for file_index in range(10):
        write_external_zone_file(
            folder, f"year=2024/month=1/{file_index}.parquet", [sale()] * 400
        )
    assert compact(lake.zone, rows_per_file=1000).first().file_count == 4
    assert all(
        800 < pq.read_metadata(folder / file).num_rows < 1200
        for file in list_data_files(folder)
    )


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, lake, folder, monkeypatch
):
    write_external_zone_file(folder, "year=2024/month=01/a.parquet", [sale()] * 2)
    original_prepare = Zone.prepare
    monkeypatch.setattr(
        Zone,
        "prepare",
        lambda zone, rows, **kwargs: original_prepare(zone, rows.limit(1), **kwargs),
    )
    with pytest.raises(ConstraintViolationError):
        compact(lake.zone)
    assert list_data_files(folder) == ["year=2024/month=01/a.parquet"]


def test_sales_table_compaction_skips_already_compact_partitions(spark, warehouse):
    sales = warehouse.sales
    for day in ("2024-01-08", "2024-02-01", "2024-02-02", None, None):
        sales.append(create_sales_df(spark, [sale(day)]))
    original_rows = sales.read().collect()
    january_file = list_data_files(sales.folder.path)[0]

    report_df = compact(sales).select("order_month", "source_files", "file_count")
    assert_same_rows(report_df, [(202401, 1, 1), (202402, 2, 1), (None, 2, 1)])
    assert_same_rows(sales.read(), original_rows)
    assert list_data_files(sales.folder.path)[0] == january_file


def test_compaction_report(spark, data_dir):
    report_df = lake_queries.zone_compaction(spark, data_dir)
    expected_sql = """
        SELECT year, month, count(DISTINCT file_key), count(*), count(*) FILTER (doubled),
               count(*) FILTER (doubled IS NOT TRUE)
        FROM (
            SELECT *, file_key LIKE '%/month=0%' AND order_date IN (
                SELECT order_date FROM zone_sales WHERE file_key NOT LIKE '%/month=0%'
            ) AS doubled
            FROM zone_sales
        )
        GROUP BY ALL
    """
    assert_same_rows(
        report_df.drop("file_count"), fetch_sql_rows(data_dir, expected_sql)
    )
    for row in report_df.collect():
        assert min(1, row.row_count) <= row.file_count <= row.source_files


def test_folder_stats_count_data_files_and_bytes(spark, lake, folder):
    assert zone_upkeep.get_folder_stats(lake.zone, lake.quarantine).count() == 0
    lake.zone.append(
        create_sales_df(spark, [sale("2024-01-03"), sale("2024-01-09")]).coalesce(1)
    )
    write_external_zone_file(folder, "year=2024/month=1/no_rows.parquet", [])
    write_external_zone_file(folder, "year=2024/month=2/no_rows.parquet", [])

    (stats,) = zone_upkeep.get_folder_stats(lake.zone, lake.quarantine).collect()
    file_sizes = [
        (folder / file).stat().st_size
        for file in list_data_files(folder)
        if "month=1" in file
    ]
    assert (stats.row_count, stats.first_date.day, stats.last_date.day) == (2, 3, 9)
    assert (stats.file_count, stats.total_bytes) == (2, sum(file_sizes))
    assert zone_upkeep.get_file_stats(lake.zone).count() == 3


def test_folder_stats_report(spark, data_dir):
    stats_df = lake_queries.zone_verify(spark, data_dir)
    expected_sql = """
        SELECT 'sales', year, month, count(*), min(order_date), max(order_date)
        FROM zone_sales GROUP BY year, month
        UNION ALL
        SELECT 'quarantine', NULL, NULL, count(*), NULL, NULL
        FROM quarantine_backlog HAVING count(*) > 0
    """
    assert_same_rows(
        stats_df.drop("file_count", "total_bytes"),
        fetch_sql_rows(data_dir, expected_sql),
    )
    assert all(row.file_count > 0 and row.total_bytes > 0 for row in stats_df.collect())


def test_repair_floors_timestamps_to_microseconds_and_skips_valid_files(
    spark, lake, folder
):
    write_external_zone_file(
        folder, "year=2024/month=1/nanos.parquet", [sale()] * 3, nanos=[NANOS, -1, None]
    )
    write_external_zone_file(folder, "year=2024/month=1/micros.parquet", [sale()])
    int96_options = {"use_deprecated_int96_timestamps": True}
    write_external_zone_file(
        folder, "year=2024/month=2/old.parquet", [sale()], [NANOS], **int96_options
    )
    report = repair_timestamps(lake.zone)
    assert report == {
        "year=2024/month=1/nanos.parquet": 3,
        "year=2024/month=2/old.parquet": 1,
    }

    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    expected = [
        (1, FLOORED_TIMESTAMP),
        (1, just_before_epoch),
        (1, None),
        (1, FLOORED_TIMESTAMP),
        (2, FLOORED_TIMESTAMP),
    ]
    assert_same_rows(lake.zone.read().select("month", "processed_at"), expected)
    files = list_data_files(folder)
    assert "year=2024/month=1/micros.parquet" in files
    timestamp_types = {
        pq.read_schema(folder / file).field("processed_at").type for file in files
    }
    assert timestamp_types == {pa.timestamp("us")}
    assert repair_timestamps(lake.zone) == {} and list_data_files(folder) == files


@pytest.mark.parametrize("moves", [0, 2, 4])
def test_interrupted_repair_preserves_rows(spark, lake, folder, cut_power, moves):
    for month in (1, 2):
        write_external_zone_file(
            folder, f"year=2024/month={month}/a.parquet", [sale()], nanos=[NANOS]
        )
    cut_power(moves)
    with pytest.raises(PowerCut):
        repair_timestamps(lake.zone)
    repair_timestamps(lake.zone)
    assert_same_rows(
        lake.zone.read().select("month", "processed_at"),
        [(1, FLOORED_TIMESTAMP), (2, FLOORED_TIMESTAMP)],
    )


def test_repair_raises_instead_of_dropping_unknown_columns(spark, lake, folder):
    (folder / "year=2024/month=1").mkdir(parents=True)
    table = pa.table(
        {"processed_at": pa.array([NANOS], pa.timestamp("ns")), "note": ["keep me"]}
    )
    pq.write_table(table, folder / "year=2024/month=1/a.parquet")
    with pytest.raises(ConstraintViolationError, match="note"):
        repair_timestamps(lake.zone)
