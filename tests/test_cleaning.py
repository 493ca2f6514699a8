"""Tests for the cleaning job on CSV files and typed uploads. The malformed CSV data is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    make_csv_line,
    list_data_files,
    write_landing_file,
    create_raw_df,
    make_raw_line,
)
from tillroll.plans.cleaning import CleaningReport, clean_files, clean_uploads
from tillroll.plans.recovery import recover_files
from tillroll.runtime.scratch import Scratch
from tillroll.runtime.session import session_settings
from tillroll.sources.landing import LandingArea
from tillroll.sources.sales_csv import EXPECTED_HEADER


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_routes_each_row_to_zone_or_quarantine(spark, landing, lake, caplog):
    malformed_line = make_csv_line(quantity="2.0")
    write_landing_file(
        landing,
        "day/a.csv",
        make_csv_line(),
        "",
        make_csv_line(unit_price=-1),
        malformed_line,
        EXPECTED_HEADER,
    )
    write_landing_file(landing, "day/b.csv", make_csv_line(), header="order_id,total")

    assert clean_files(spark, landing, lake.root) == CleaningReport(
        4, 3, 1, refused_files=1
    )
    assert_same_rows(
        lake.zone.read().select("source_file", "revenue_clean"), [("day/a.csv", 18.0)]
    )
    assert_same_rows(
        lake.quarantine.read().select(
            "quarantine_reason", "unit_price", "corrupt_record"
        ),
        [
            ("negative_unit_price", -1.0, None),
            ("malformed_record", None, malformed_line),
            ("malformed_record", None, EXPECTED_HEADER),
        ],
    )
    assert "refused day/b.csv, whose header is: order_id,total" in caplog.text


def test_quarantines_malformed_csv_lines(spark, landing, lake):
    prices = ("NaN", "Infinity", "1e3", " 1", "0x1p3", "9" * 400)
    lines = [
        "   ",
        '"never closed,' + make_csv_line(),
        "," * 30_000,
        '"a"b' + make_csv_line(),
    ]
    lines += [make_csv_line(quantity=2**31), "too,\uffff,short"]
    lines += [make_csv_line(unit_price=price) for price in prices]
    write_landing_file(landing, "a.csv", *lines, make_csv_line())
    assert clean_files(spark, landing, lake.root).written_rows == 1
    assert_same_rows(
        lake.quarantine.read().select("corrupt_record"), [(line,) for line in lines]
    )


def test_preserves_special_characters_in_fields(spark, landing, lake):
    names = ["Ke\uffffttle", 'a,"\uffff', "two,\rlines"]
    write_landing_file(
        landing,
        "a.csv",
        *(make_csv_line(product_name=name, category=None) for name in names),
    )
    clean_files(spark, landing, lake.root)
    zone_df = lake.zone.read().select("product_name", "category")
    assert_same_rows(zone_df, [(name, None) for name in names])


def test_rejects_headerless_file_and_logs_first_line(spark, landing, lake, caplog):
    write_landing_file(
        landing, "a.csv", make_csv_line(), header=make_csv_line(order_id="Z-9")
    )
    assert clean_files(spark, landing, lake.root) == CleaningReport(
        0, 0, 0, refused_files=1
    )
    assert f"whose header is: {make_csv_line(order_id='Z-9')}" in caplog.text


def test_new_upload_does_not_read_existing_files(spark, lake, tmp_path):
    clean_uploads(create_raw_df(spark, [make_raw_line()]), lake)
    (file,) = list_data_files(lake.zone.folder.path)
    (tmp_path / "lake/sales" / file).write_text(
        "made-up junk in place of the stored file"
    )
    assert (
        clean_uploads(
            create_raw_df(spark, [make_raw_line(upload_id=2)]), lake
        ).written_rows
        == 1
    )


def test_rejected_file_recovery_is_idempotent(spark, landing, lake, caplog):
    write_landing_file(landing, "a.csv", make_csv_line())
    lines = ["x,3,B-1,2024-01-09,2.5", "x,0,B-2,2024-01-09,2.5", "x,3,B-3"]
    write_landing_file(
        landing, "b.csv", *lines, header="note,QTY,order_id,order_date,unit_price"
    )
    clean_files(spark, landing, lake.root)
    for _ in range(2):
        with Scratch(spark) as scratch:
            recover_files(
                LandingArea(spark, landing), lake, {"qty": "quantity"}, scratch
            )
    zone_df = lake.zone.read().select("source_file", "order_id", "quantity")
    assert_same_rows(zone_df, [("a.csv", "A-1", 2), ("b.csv", "B-1", 3)])
    reasons_df = lake.quarantine.read().select("quarantine_reason")
    assert_same_rows(
        reasons_df, [("zero_or_negative_quantity",), ("malformed_record",)]
    )
    assert (
        "b.csv: renamed [qty], absent [customer_id," in caplog.text
        and "[note]" in caplog.text
    )


def test_handles_crlf_line_endings_and_bom(spark, landing, lake):
    landing.mkdir()
    (landing / "a.csv").write_bytes(
        f"\ufeff{EXPECTED_HEADER}\r\n{make_csv_line()}\r\n".encode()
    )
    clean_files(spark, landing, lake.root)
    assert_same_rows(lake.zone.read().select("payment_mode"), [("Card",)])


def test_file_split_across_partitions_has_one_header(spark, landing, lake):
    body = [make_csv_line(), EXPECTED_HEADER] * 200
    write_landing_file(
        landing, "good.csv", *body, header="\n" * 3000 + EXPECTED_HEADER.upper()
    )
    write_landing_file(landing, "bad.csv", *body, header="something,else")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert clean_files(spark, landing, lake.root) == CleaningReport(
            400, 200, 200, 1
        )
    assert_same_rows(
        lake.quarantine.read().select("corrupt_record"), [(EXPECTED_HEADER,)] * 200
    )


def test_zone_has_unpadded_month_partitions_and_one_microsecond_timestamp(
    spark, lake, tmp_path
):
    rows = [
        make_raw_line(order_date="2024-01-31"),
        make_raw_line(order_date="2023-11-01"),
    ]
    clean_uploads(create_raw_df(spark, rows), lake)
    files = list_data_files(lake.zone.folder.path)
    partition_dirs = [file.rpartition("/")[0] for file in files]
    assert partition_dirs == ["year=2023/month=11", "year=2024/month=1"]
    parquet_schema = pq.read_schema(tmp_path / "lake/sales" / files[0])
    assert parquet_schema.field("processed_at").type == pa.timestamp("us")
    assert lake.zone.read().select("processed_at").dropna().distinct().count() == 1


def test_valid_input_writes_no_quarantine_files(spark, lake):
    assert clean_uploads(
        create_raw_df(spark, [make_raw_line()]), lake
    ) == CleaningReport(1, 0, 1)
    assert list_data_files(lake.quarantine.folder.path) == []


def test_reprocessed_upload_overwrites_only_its_own_rows(spark, lake):
    def make_upload_rows(upload_id):
        return [
            make_raw_line(upload_id=upload_id, quantity=quantity)
            for quantity in (1, 1, 0, 0)
        ]

    clean_uploads(create_raw_df(spark, make_upload_rows(1) + make_upload_rows(2)), lake)
    clean_uploads(create_raw_df(spark, make_upload_rows(1)), lake)
    for table in (lake.zone, lake.quarantine):
        assert_same_rows(table.read().groupBy("upload_id").count(), [(1, 2), (2, 2)])

    clean_uploads(
        create_raw_df(spark, [make_raw_line(upload_id=1, order_date="2020-05-05")]),
        lake,
    )
    assert_same_rows(lake.quarantine.read().select("upload_id"), [(2,), (2,)])
    expected = [(1, 2020), (2, 2024), (2, 2024)]
    assert_same_rows(lake.zone.read().select("upload_id", "year"), expected)


def test_reprocessed_file_overwrites_its_previous_results(spark, landing, lake):
    def get_row_counts():
        dfs = lake.zone.read(), lake.quarantine.read(), lake.files.refused()
        return [df.count() for df in dfs]

    write_landing_file(landing, "a.csv", make_csv_line(), make_csv_line(quantity=0))
    write_landing_file(landing, "b.csv", make_csv_line(), header="wrong")
    clean_files(spark, landing, lake.root)
    clean_files(spark, landing, lake.root)
    assert get_row_counts() == [1, 1, 1]

    write_landing_file(landing, "b.csv", make_csv_line())
    clean_files(spark, landing, lake.root, keys=["b.csv"])
    assert get_row_counts() == [2, 1, 0]


def test_upload_is_partitioned_by_arrival_date(spark, landing, lake, tmp_path):
    landing_area = LandingArea(spark, landing)
    for order_id in ("first", "second"):
        write_landing_file(tmp_path, "export.csv", make_csv_line(order_id=order_id))
        key, size = landing_area.upload(tmp_path / "export.csv", date(2024, 5, 3))
    assert key == "sales/year=2024/month=05/export.csv"
    assert size == (tmp_path / "export.csv").stat().st_size
    clean_files(spark, landing, lake.root)
    assert_same_rows(
        lake.zone.read().select("source_file", "order_id"), [(key, "second")]
    )
