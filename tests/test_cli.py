"""End-to-end tests for the command-line interface."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    PowerCut,
    create_arrow_table,
    make_csv_line,
    list_data_files,
    write_landing_file,
    make_raw_line,
)
from tillroll import schemas
from tillroll.cli import build_parser, main
from tillroll.runtime.storage import unique_name


@pytest.fixture
def prefix():
    return f"test_{unique_name()}_"


@pytest.fixture
def tillroll(spark, prefix):
    return lambda *args: main(["--catalog-prefix", prefix, *map(str, args)], spark)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def shop(tmp_path):
    return tmp_path / "shop"


@pytest.fixture
def typed_lines(tmp_path):
    """Write an inbox with a row and its correction, plus their uploads table, and return both paths."""
    inbox_dir = tmp_path / "inbox"
    uploads_path = tmp_path / "uploads.parquet"
    raw_rows = [make_raw_line(), make_raw_line(upload_id=2, quantity=5)]
    upload_rows = [
        {"upload_id": day, "object_key": "a.csv", "uploaded_at": datetime(2024, 2, day)}
        for day in (1, 2)
    ]
    inbox_dir.mkdir()
    pq.write_table(
        create_arrow_table(raw_rows, schemas.UPLOADED_LINE), inbox_dir / "lines.parquet"
    )
    pq.write_table(create_arrow_table(upload_rows, schemas.UPLOADS), uploads_path)
    return inbox_dir, uploads_path


def test_pipeline_from_generated_files_to_mart_queries(
    spark, tillroll, prefix, landing, shop, capsys
):
    export_dir = shop.parent / "export"
    output_dir = shop.parent / "counts"
    assert (
        tillroll(
            "generate", landing, "--lines", 600, "--day", "2024-06-20", "--days", 20
        )
        == 0
    )
    assert tillroll("check-files", landing) == 0
    assert tillroll("run", landing, shop) == 0
    assert tillroll("watch", landing, shop) == 0
    for (
        command
    ) in "compact repair-timestamps load dedupe reprocess facts check verify".split():
        assert tillroll(command, shop) == 0
    assert tillroll("load", shop, "--month", 2024, 7) == 0
    assert tillroll("models", shop, "--audited") == 0
    assert tillroll("export-quarantine", shop, export_dir) == 0
    assert "year=2024/month=7/" in capsys.readouterr().out
    assert tillroll("report", "growth", shop) == 0
    assert "ratio_to_last_month" in capsys.readouterr().out

    counts_sql = f"""
        SELECT count(*) AS lines FROM {prefix}staging.zone_sales
        UNION ALL SELECT count(*) FROM {prefix}analytics.fact_sales
        UNION ALL SELECT sum(total_orders) FROM {prefix}analytics.mart_sales_by_region
        UNION ALL SELECT sum(total_orders) FROM {prefix}analytics.daily_sales_summary
    """
    assert tillroll("sql", shop, counts_sql, "--output", output_dir) == 0
    quarantined_count = spark.read.csv(str(export_dir), header=True).count()
    assert quarantined_count > 0
    assert_same_rows(
        spark.read.parquet(str(output_dir)), [(600 - quarantined_count,)] * 4
    )


def test_failed_checks_return_nonzero_exit_code(
    tillroll, tmp_path, landing, shop, capsys
):
    write_landing_file(
        tmp_path, "day.csv", make_csv_line(region=None), make_csv_line(quantity="1.5")
    )
    assert tillroll("upload", tmp_path / "day.csv", landing, "--day", "2024-01-09") == 0
    assert list_data_files(landing) == ["sales/year=2024/month=01/day.csv"]
    assert tillroll("check-files", landing) == 1
    assert "quantity" in capsys.readouterr().out
    assert tillroll("clean", landing, shop) == 0
    assert tillroll("check", shop) == 1
    assert "zone_only" in capsys.readouterr().out
    assert tillroll("run", landing, shop) == 1
    assert tillroll("roll-back", shop, "mart_sales_by_region") == 1
    assert tillroll("models", shop) == 1
    assert tillroll("roll-back", shop, "mart_sales_by_region") == 0


def test_model_build_is_blocked_after_crash_until_table_is_recovered(
    tillroll, landing, shop, cut_power
):
    write_landing_file(landing, "a.csv", make_csv_line())
    assert tillroll("run", landing, shop, "--stop-after", "commit_load") == 0
    cut_power(2, within="sales_raw")
    with pytest.raises(PowerCut):
        tillroll("load", shop)
    assert tillroll("models", shop) == 1
    assert tillroll("recover", shop) == 0
    assert tillroll("check", shop) == 0


def test_deleting_unused_directories_leaves_tables_valid(
    tillroll, landing, shop, capsys
):
    for quantity in (1, 2, 3):
        write_landing_file(landing, "a.csv", make_csv_line(quantity=quantity))
        assert tillroll("run", landing, shop) == 0
    assert tillroll("unused", shop) == 0
    unused_dirs = [
        line.partition("\tfile:")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert sum("mart_sales_by_region" in directory for directory in unused_dirs) == 1
    for directory in unused_dirs:
        assert directory.startswith(f"{shop}/")
        shutil.rmtree(directory)
    assert tillroll("check", shop) == 0


def test_backfills_and_upserts_typed_rows(spark, tillroll, prefix, typed_lines, shop):
    assert tillroll("backfill", *typed_lines, shop) == 0
    assert tillroll("upsert", *typed_lines, shop) == 0
    assert_same_rows(
        spark.read.parquet(f"{shop}/lake/sales").select("quantity"), [(5,)]
    )
    assert_same_rows(
        spark.table(f"{prefix}staging.sales_raw").select("quantity"), [(5,)]
    )


def test_follow_streams_inbox_into_tables(spark, tillroll, prefix, typed_lines, shop):
    inbox_dir, uploads_path = typed_lines
    assert tillroll("follow", "sales", inbox_dir, shop) == 1
    for table in ("summary", "cohorts", "bad-rows", "sales", "distinct-lines"):
        assert (
            tillroll("follow", table, inbox_dir, shop, "--uploads", uploads_path) == 0
        )
    assert (
        spark.table(f"{prefix}analytics.live_daily_summary").first().total_revenue
        == 63.0
    )
    assert spark.table(f"{prefix}analytics.live_cohorts").first().active_customers == 1
    assert spark.table(f"{prefix}analytics.live_bad_rows").count() == 8
    assert spark.read.parquet(f"{shop}/streams/sales").count() == 1
    assert spark.read.parquet(f"{shop}/streams/distinct-lines").count() == 2


def test_named_query_prints_results(tillroll, small_data, capsys):
    assert tillroll("query", "raw_audit", small_data) == 0
    assert "total_rows" in capsys.readouterr().out


def test_spark_conf_is_split_on_first_equals_sign():
    args = build_parser().parse_args(
        ["--conf", "a=1", "--conf", "b=-Dc=2", "verify", "shop"]
    )
    assert dict(args.conf) == {"a": "1", "b": "-Dc=2"}


def test_erased_id_remains_only_in_directories_listed_for_expiry(
    tillroll, landing, shop, capsys
):
    write_landing_file(
        landing,
        "a.csv",
        make_csv_line(),
        make_csv_line(customer_id="gone", order_date="2021-05-01"),
    )
    assert tillroll("run", landing, shop) == 0
    assert tillroll("erase", shop, "2023-03-01") == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert "fact_sales: 1 customers, 1 rows" in output_lines
    dirs_to_expire = tuple(
        line.removeprefix("expire\tfile:")
        for line in output_lines
        if "expire\t" in line
    )
    retained_files = (
        file
        for file in shop.rglob("*.parquet")
        if not str(file).startswith(dirs_to_expire)
    )
    rows = [
        row
        for file in retained_files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row["customer_id"] for row in rows if "customer_id" in row} == {
        "ANONYMOUS",
        "C-1",
    }
