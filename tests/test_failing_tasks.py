"""Tests for retries of tasks that fail after emitting their rows, as when an executor is lost."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_same_rows
from tillroll.operators.cleaning import cleaned_lines, get_rejected_lines
from tillroll.operators.days import simulate_load, filter_dated_lines
from tillroll.plans.cleaning import CleaningReport, clean_uploads
from tillroll.plans.facts import load_facts
from tillroll.plans.loads import LoadReport, overwrite_dates
from tillroll.quality.sampling import sample_by_outcome
from tillroll.schemas import FACT, ORDER_COLUMNS, RAW_COLUMNS
from tillroll.sources.lake import from_legacy_zone
from tillroll.sources.snapshot import Snapshot


def inject_task_failures(df):
    """Return the same rows, with each task failing at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure that is made up for the test")

    return df.repartition(3).mapInArrow(fail_once, df.schema)


@pytest.fixture
def snapshot(spark, odd_data):
    return Snapshot(spark, odd_data)


def test_cleaning_writes_and_counts_each_row_exactly_once(snapshot, lake):
    raw_df = snapshot.table("raw_sales")
    valid_df = cleaned_lines(raw_df)
    rejected_df = get_rejected_lines(raw_df)
    assert clean_uploads(inject_task_failures(raw_df), lake) == CleaningReport(
        raw_df.count(), rejected_df.count(), valid_df.count()
    )
    assert_same_rows(
        lake.zone.read().select(*ORDER_COLUMNS), valid_df.select(*ORDER_COLUMNS)
    )
    assert_same_rows(
        lake.quarantine.read().select(*RAW_COLUMNS), rejected_df.select(*RAW_COLUMNS)
    )


def test_load_matches_simulated_result(snapshot, warehouse):
    existing_df = snapshot.table("warehouse_sales")
    batch_df = from_legacy_zone(snapshot.table("zone_sales"))
    expected_df, days = simulate_load(existing_df, batch_df)
    loaded_count = filter_dated_lines(batch_df).count()

    warehouse.sales.append(inject_task_failures(existing_df))
    report = overwrite_dates(warehouse.sales, inject_task_failures(batch_df))
    assert report == LoadReport(days, loaded_count, batch_df.count() - loaded_count)
    assert_same_rows(warehouse.sales.read(), expected_df)


def test_fact_surrogate_keys_are_contiguous_and_unique(snapshot, warehouse):
    expected_df = filter_dated_lines(snapshot.staged()).select(FACT.names[1:])
    load_facts(warehouse.fact, inject_task_failures(snapshot.staged()))
    facts_df = warehouse.fact.read()
    assert_same_rows(facts_df.drop("sale_key"), expected_df)
    assert_same_rows(
        facts_df.select("sale_key"), zip(range(1, expected_df.count() + 1))
    )


def test_sampling_is_deterministic_across_task_retries(snapshot):
    raw_df = snapshot.table("raw_sales")
    assert_same_rows(
        sample_by_outcome(inject_task_failures(raw_df)), sample_by_outcome(raw_df)
    )
