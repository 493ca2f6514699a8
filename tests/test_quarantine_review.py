"""Exporting and reprocessing the quarantine. The awkward text is made up for the tests."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    PowerCut,
    list_data_files,
    create_df,
    create_raw_df,
    make_raw_line,
)
from tillroll import schemas
from tillroll.plans.quarantine_review import export_csv, import_csv, reprocess

CSV_FRAGMENTS = [*'",\\\n\r \t#\0é﻿a', '""', "\r\n", "\\N", "null"]


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
        )

    text_columns = ("order_id", "order_date", "product_name", "payment_mode")
    lines = [
        make_raw_line(**{name: generate_text() for name in text_columns})
        for _ in range(3000)
    ]
    lines += [
        {},
        make_raw_line(
            region="long " * 20_000, revenue=123456789012.34, unit_price=-0.01
        ),
    ]
    lines.append({name: name for name in text_columns})
    df = create_df(spark, lines, schemas.RAW_LINE)
    assert_same_rows(export_csv(df, tmp_path).read(), df)


def test_export_overwrites_previous_export_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("not ours")
    export_csv(create_raw_df(spark, [make_raw_line()] * 3), tmp_path)
    assert (
        export_csv(create_raw_df(spark, [make_raw_line()]), tmp_path).read().count()
        == 1
    )
    assert (
        (tmp_path / list_data_files(tmp_path)[-1])
        .read_text()
        .startswith("order_id,order_date,")
    )
    assert export_csv(create_raw_df(spark, []), tmp_path).read().count() == 0
    assert list_data_files(tmp_path) == ["notes.csv"]


@pytest.fixture
def backlog(spark, lake):
    corrected = make_raw_line(region=" south ", quarantine_reason="null_order_id")
    invalid = make_raw_line(
        order_id="A-2", quantity=0, quarantine_reason="null_order_id"
    )
    malformed = [
        {"corrupt_record": text, "quarantine_reason": "malformed_record"}
        for text in "xy"
    ]
    lake.quarantine.append(
        create_df(spark, [corrected, invalid] * 2 + malformed, schemas.QUARANTINE)
    )
    return lake.quarantine


def assert_backlog_resolved(backlog, sales):
    assert_same_rows(sales.read().select("region", "job_version"), [("South", "v1.0")])
    assert_same_rows(
        backlog.read().select("quarantine_reason", "corrupt_record", "upload_id"),
        [
            ("zero_or_negative_quantity", None, 1),
            ("malformed_record", "x", None),
            ("malformed_record", "y", None),
        ],
    )


def test_reprocess_releases_corrected_rows_once_and_reclassifies_invalid_rows(
    backlog, warehouse
):
    for released_count in (1, 0):
        assert (
            reprocess(backlog, warehouse.sales).filter("outcome = 'released'").count()
            == released_count
        )
        assert_backlog_resolved(backlog, warehouse.sales)


@pytest.mark.parametrize(
    "table, moves", [("sales_raw", 1), ("quarantine", 0), ("quarantine", 2)]
)
def test_reprocess_recovers_from_crash_without_data_loss_or_duplicates(
    backlog, warehouse, cut_power, table, moves
):
    cut_power(moves, within=f"/{table}")
    with pytest.raises(PowerCut):
        reprocess(backlog, warehouse.sales)
    reprocess(backlog, warehouse.sales)
    assert_backlog_resolved(backlog, warehouse.sales)


def edit_export(export_dir, old, new):
    for name in list_data_files(export_dir):
        (export_dir / name).write_text(
            (export_dir / name).read_text().replace(old, new)
        )


def test_rows_corrected_in_export_are_loaded_into_zone(spark, backlog, lake, tmp_path):
    export_csv(backlog.read(), tmp_path / "export")
    backlog.append(create_raw_df(spark, [make_raw_line(order_id=None, upload_id=2)]))
    edit_export(tmp_path / "export", ",North,0,", ",North,12,")

    assert import_csv(backlog, tmp_path / "export") == 6
    reprocess(backlog, lake.zone)
    assert_same_rows(
        lake.zone.read().select("order_id", "quantity"), [("A-1", 2), ("A-2", 12)]
    )
    quarantined_df = backlog.read().select("corrupt_record", "upload_id")
    assert_same_rows(quarantined_df, [("x", None), ("y", None), (None, 2)])


@pytest.mark.parametrize(
    "old, new", [(",North,0,", ",North,two,"), ("quantity,", "units,")]
)
def test_import_rejects_csv_with_schema_mismatch(backlog, tmp_path, old, new):
    original_rows = backlog.read().collect()
    export_csv(backlog.read(), tmp_path / "export")
    edit_export(tmp_path / "export", old, new)
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        import_csv(backlog, tmp_path / "export")
    assert_same_rows(backlog.read(), original_rows)
