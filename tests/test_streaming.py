"""Streaming jobs under restarts, batch replays and late-arriving data."""

from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows
from tests.samples import (
    PowerCut,
    create_arrow_table,
    make_csv_line,
    list_data_files,
    create_df,
    write_landing_file,
    make_raw_line,
)
from tillroll import schemas
from tillroll.runtime.session import session_settings
from tillroll.sources.landing import LandingArea
from tillroll.sources.snapshot import TABLES
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import aggregates, ingest, runner


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes raw lines to a new file and returns a stream of all files."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def add_input_file(*lines):
        table = create_arrow_table(list(lines), TABLES["raw_sales"])
        pq.write_table(table, input_dir / f"{next(file_ids)}.parquet")
        return spark.readStream.schema(TABLES["raw_sales"]).parquet(str(input_dir))

    return add_input_file


@pytest.fixture
def run_twice(monkeypatch):
    """Provide a runner that fails a stream after a batch write, then restarts it to replay the batch."""

    def start_failing_stream(stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise PowerCut

        return runner.start_stream(stream_df, write_then_fail, *args)

    def run_with_replay(job, *args):
        with monkeypatch.context() as patch:
            for module in (ingest, aggregates):
                patch.setattr(module, "start_stream", start_failing_stream)
            with pytest.raises(StreamingQueryException, match="PowerCut"):
                job(*args).awaitTermination()
        job(*args).awaitTermination()

    return run_with_replay


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def summary(spark, tmp_path):
    return aggregates.StreamingDailySummary(spark, str(tmp_path / "summary"))


@pytest.fixture
def read_uploads(spark):
    uploads = [(1, "a.csv", 1), (2, "a.csv", 3), (3, "b.csv", 3)]
    rows = [
        {
            "upload_id": upload_id,
            "object_key": key,
            "uploaded_at": datetime(2024, 2, day),
        }
        for upload_id, key, day in uploads
    ]
    return lambda: create_df(spark, rows, schemas.UPLOADS)


def test_each_landing_file_is_ingested_exactly_once(spark, tmp_path, lake, run_twice):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "a.csv", make_csv_line(), make_csv_line(quantity=0))
    write_landing_file(landing_dir, "refused.csv", make_csv_line(), header="a,b")
    run_twice(ingest.ingest_files, LandingArea(spark, landing_dir), lake)
    initial_rows = lake.zone.read().collect()

    write_landing_file(landing_dir, "later/b.csv", make_csv_line())
    run_twice(ingest.ingest_files, LandingArea(spark, landing_dir), lake)
    assert_same_rows(
        lake.zone.read().select("source_file"), [("a.csv",), ("later/b.csv",)]
    )
    assert_same_rows(lake.zone.read().filter("source_file = 'a.csv'"), initial_rows)
    assert lake.quarantine.read().count() == lake.files.refused().count() == 1


def test_multipart_file_can_span_micro_batches(spark, tmp_path, lake):
    for part in ("1.csv", "2.csv"):
        write_landing_file(
            tmp_path / "landing", f"file_key=day%2Fbig.csv/{part}", make_csv_line()
        )
    landing = LandingArea(spark, tmp_path / "landing")
    ingest.ingest_files(landing, lake, max_files_per_batch=1).awaitTermination()
    assert_same_rows(lake.zone.read().select("source_file"), [("day/big.csv",)] * 2)


def test_deduplication_drops_late_arriving_duplicates(
    spark, tmp_path, arrive, run_twice
):
    sink = ingest.DeduplicatedLines(spark, str(tmp_path / "lines"))
    line = make_raw_line(region=None)
    run_twice(ingest.pass_on_once, arrive(line, line), sink)
    run_twice(
        ingest.pass_on_once,
        arrive({**line, "upload_id": 9}, make_raw_line(region="")),
        sink,
    )
    ingest.pass_on_once(arrive(line), sink).awaitTermination()
    assert_same_rows(sink.read().select("region"), [(None,), ("",)])


def test_reupload_overwrites_only_its_own_dates(
    spark, tmp_path, arrive, read_uploads, run_twice
):
    sales = ingest.UploadedSalesTable(spark, str(tmp_path / "sales"))
    batches = [
        [
            make_raw_line(),
            make_raw_line(order_date="2024-01-09"),
            make_raw_line(upload_id=3),
        ],
        [make_raw_line(upload_id=2), make_raw_line(upload_id=99)],
        [make_raw_line(upload_id=2), make_raw_line(upload_id=1)],
    ]
    for batch in batches:
        run_twice(ingest.load_uploads, arrive(*batch), read_uploads, sales)
    expected = [("a.csv", 8, 2), ("a.csv", 8, 2), ("a.csv", 9, 1), ("b.csv", 8, 3)]
    assert_same_rows(sales.read().select("source_file", "day", "upload_id"), expected)


def test_daily_summary_counts_distinct_orders_across_batches(
    arrive, summary, run_twice
):
    measures = schemas.DAILY_SUMMARY.names[3:]
    run_twice(
        aggregates.maintain_daily_summary,
        arrive(make_raw_line(discount_pct=None)),
        summary,
    )
    assert_same_rows(summary.read().select(measures), [(1, None, None, 1)])
    stream_df = arrive(
        make_raw_line(), make_raw_line(order_id="A-2", customer_id=None, quantity=1)
    )
    run_twice(aggregates.maintain_daily_summary, stream_df, summary)
    assert_same_rows(summary.read().select(measures), [(2, 27.0, 13.5, 2)])


def test_late_order_reassigns_customer_to_earlier_cohort(arrive, table, run_twice):
    def read_cohort_matrix():
        return table.read().select(
            "cohort_month", "months_since_first", "cohort_revenue"
        )

    march = date(2024, 3, 1)
    january = date(2024, 1, 1)
    null_revenue_line = make_raw_line(
        order_date="2024-03-01", customer_id="C-2", discount_pct=None
    )
    stream_df = arrive(
        make_raw_line(order_date="2024-03-05"),
        make_raw_line(order_date="2024-04-05"),
        null_revenue_line,
    )
    run_twice(aggregates.maintain_cohorts, stream_df, table)
    assert_same_rows(read_cohort_matrix(), [(march, 0, 18.0), (march, 1, 18.0)])

    run_twice(
        aggregates.maintain_cohorts,
        arrive(make_raw_line(order_date="2024-01-31")),
        table,
    )
    assert_same_rows(
        read_cohort_matrix(),
        [(march, 0, None), *((january, age, 18.0) for age in (0, 2, 3))],
    )


def test_micro_batch_skips_files_of_other_months_and_customers(
    arrive, summary, table, tmp_path
):
    def process_line(line):
        stream_df = arrive(line)
        aggregates.maintain_daily_summary(stream_df, summary).awaitTermination()
        aggregates.maintain_cohorts(stream_df, table).awaitTermination()

    process_line(make_raw_line())
    for folder in (tmp_path / "summary", tmp_path / "table/activity"):
        (folder / list_data_files(folder)[0]).write_text(
            "made-up junk in place of the first batch"
        )
    process_line(make_raw_line(order_date="2024-02-01", customer_id="C-2"))
    assert (
        summary.read(summary.folders_of([date(2024, 2, 1)])).first().total_revenue
        == 18.0
    )
    assert table.read().count() == 2


def test_each_row_is_counted_in_seven_sliding_windows(
    arrive, table, read_uploads, run_twice
):
    run_twice(
        aggregates.monitor_bad_rows,
        arrive(make_raw_line(upload_id=2)),
        read_uploads,
        table,
    )
    run_twice(
        aggregates.monitor_bad_rows,
        arrive(make_raw_line(quantity=0)),
        read_uploads,
        table,
    )
    windows = table.read().sort("window_start").collect()
    assert windows[0].window_start == date(2024, 1, 26)
    assert [window.bad_share for window in windows] == [1.0] * 2 + [0.5] * 5 + [0.0] * 2


def test_rows_are_counted_after_their_upload_is_registered(arrive, table, read_uploads):
    def read_uploads_except_first():
        return read_uploads().filter("upload_id != 1")

    aggregates.monitor_bad_rows(
        arrive(make_raw_line()), read_uploads_except_first, table
    ).awaitTermination()
    assert table.read().count() == 0
    aggregates.monitor_bad_rows(
        arrive(make_raw_line()), read_uploads, table
    ).awaitTermination()
    assert_same_rows(table.read().select("row_count"), [(2,)] * 7)


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, arrive, summary
):
    original_conf = spark.conf.getAll
    query = aggregates.maintain_daily_summary(
        arrive(make_raw_line()), summary, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrive(make_raw_line(order_id="A-2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert summary.read().first().total_orders == 2
    assert spark.conf.getAll == original_conf


def test_state_partitions_are_capped_at_core_count_in_local_mode(
    spark, arrive, summary
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        aggregates.maintain_daily_summary(
            arrive(make_raw_line()), summary
        ).awaitTermination()
    partitions = summary.folder.names(f"{runner.CHECKPOINT_DIR}/state/0")
    assert len(partitions) == spark.sparkContext.defaultParallelism
