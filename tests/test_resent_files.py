"""Tests for cleaning a subset of uploads."""

from datetime import datetime

from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import create_df, create_raw_df, make_raw_line
from tillroll.plans import cleaning
from tillroll.schemas import UPLOADS


def test_upload_id_filter_is_pushed_down_to_scan(spark, lake, tmp_path, monkeypatch):
    plans = []
    original_store_batch = cleaning.store_batch

    def store_batch_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_store_batch(df, *args)

    monkeypatch.setattr(cleaning, "store_batch", store_batch_spy)
    path = str(tmp_path / "raw")
    create_raw_df(
        spark, [make_raw_line(upload_id=n, order_id=f"A-{n}") for n in (1, 2)]
    ).write.parquet(path)
    upload = {
        "upload_id": 2,
        "object_key": "a.csv",
        "uploaded_at": datetime(2024, 1, 9),
    }
    cleaning.clean_file_uploads(
        spark.read.parquet(path), create_df(spark, [upload], UPLOADS), lake
    )
    assert "EqualTo(upload_id,2)" in plans[0]
    assert_same_rows(lake.zone.read().select("order_id"), [("A-2",)])
