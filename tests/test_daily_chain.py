"""Tests that pipeline range runs match daily runs and resume from any step without data loss or duplicates."""

from contextlib import suppress
from itertools import count

import pytest

from stallbook import DateRange, Warehouse
from stallbook.jobs.anomalies import detect_revenue_drops
from stallbook.jobs.daily import load_feed, run_daily_pipeline
from stallbook.jobs.ingest import ingest_orders
from stallbook.jobs.kpis import run_kpi_day
from stallbook.jobs.loading import build_warehouse
from stallbook.jobs.progress import JobStopped, stop_after
from stallbook.schemas import (
    ANOMALY_LOG,
    DIM_SELLER,
    FACT_ORDERS,
    RAW_ORDERS,
    WAREHOUSE_TABLES,
)
from stallbook.sources.files import StateFile
from tests.building import day, make_delivery, make_feed_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark):
    return make_feed_df(
        spark,
        make_delivery(0, on=0, amount=100, order_id="corrected"),
        make_delivery(0, on=0, amount=100, seller="S2", order_id="moved"),
        make_delivery(0, on=2, amount=5, order_id="early"),
        make_delivery(1, on=1, amount=60),
        make_delivery(1, on=1, amount=60, seller="S2"),
        make_delivery(1, on=0, amount=100, seller="S3", order_id="moved"),
        make_delivery(2, on=2, amount=500, order_id="refused"),
        make_delivery(2, on=2, amount=500, seller=None),
        make_delivery(3, on=0, amount=10, order_id="corrected"),
        make_delivery(3, on=3, amount=10),
        make_delivery(3, on=3, amount=10, seller="S3"),
    )


@pytest.fixture(scope="module")
def job_by_job(spark, feed, tmp_path_factory):
    """Return the expected rows per table, built by running the four jobs individually for each day."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("job_by_job")))
    for run_date in map(day, range(4)):
        ingest_orders(warehouse, feed, DateRange.of(run_date))
        build_warehouse(warehouse, DateRange.of(run_date))
        run_kpi_day(warehouse, warehouse.read(FACT_ORDERS), run_date)
        detect_revenue_drops(
            warehouse, warehouse.read(FACT_ORDERS), DateRange.of(run_date)
        )
    tables = {spec.name: warehouse.read(spec).collect() for spec in WAREHOUSE_TABLES}
    assert len(tables[ANOMALY_LOG.name]) == 4
    return tables


def assert_same_tables(warehouse, expected_tables):
    for spec in WAREHOUSE_TABLES:
        assert_same_rows(warehouse.read(spec), expected_tables[spec.name])


def test_range_run_matches_individual_daily_jobs_and_second_run_is_noop(
    warehouse, feed, job_by_job
):
    run_daily_pipeline(warehouse, feed)
    steps = []
    run_daily_pipeline(warehouse, feed, after_step=steps.append)
    assert steps == []
    assert_same_tables(warehouse, job_by_job)


def test_next_run_completes_interrupted_run_first(warehouse, feed, job_by_job):
    with pytest.raises(JobStopped):
        run_daily_pipeline(
            warehouse,
            feed,
            DateRange(day(0), day(1)),
            after_step=stop_after("dimensions"),
        )
    run_daily_pipeline(warehouse, feed, DateRange(day(2), day(3)))
    assert_same_tables(warehouse, job_by_job)


def test_every_step_recovers_from_failure_between_write_and_checkpoint(
    warehouse, feed, job_by_job, monkeypatch
):
    original_save = StateFile.save
    failed_steps = set()

    def save_on_second_attempt(state_file, content):
        if (steps := content.get("steps_done")) and steps[-1] not in failed_steps:
            failed_steps.add(steps[-1])
            raise ConnectionError
        original_save(state_file, content)

    monkeypatch.setattr(StateFile, "save", save_on_second_attempt)
    for n_failures in count():
        with suppress(ConnectionError):
            run_daily_pipeline(warehouse, feed)
            break
    assert n_failures == len(failed_steps) >= 4
    assert_same_tables(warehouse, job_by_job)


def test_rejected_day_can_be_rerun_after_correction(spark, warehouse):
    run_daily_pipeline(warehouse, make_feed_df(spark, make_delivery(0, 0, seller=None)))
    run_daily_pipeline(warehouse, make_feed_df(spark, make_delivery(0, 0)), rerun=True)
    assert warehouse.read(FACT_ORDERS).count() == 1


def test_interrupted_feed_load_resumes_at_facts_step(warehouse, feed, job_by_job):
    with pytest.raises(JobStopped):
        load_feed(warehouse, feed, after_step=stop_after("dimensions"))
    assert (
        warehouse.read(DIM_SELLER).count(),
        warehouse.read(FACT_ORDERS).count(),
    ) == (3, 0)

    steps = []
    load_feed(warehouse, feed, after_step=steps.append)
    assert steps == ["facts"]
    assert_same_rows(warehouse.read(FACT_ORDERS), job_by_job[FACT_ORDERS.name])


@pytest.mark.parametrize(
    ("landed_first", "last_day"),
    [
        pytest.param("false", 0, id="a day is run before its batch lands"),
        pytest.param(f"batch_dt <> '{day(1)}'", 3, id="and later days are run too"),
        pytest.param(
            "order_id <> 'moved'",
            1,
            id="batches are run before they have landed in full",
        ),
    ],
)
def test_next_run_loads_late_arriving_data(
    warehouse, feed, job_by_job, landed_first, last_day
):
    run_daily_pipeline(
        warehouse, feed.filter(landed_first), DateRange(day(0), day(last_day))
    )
    run_daily_pipeline(warehouse, feed)
    assert_same_tables(warehouse, job_by_job)


def test_feed_load_ingests_late_batches_and_retains_days_removed_from_feed(
    warehouse, feed, job_by_job
):
    for available_df in (feed.limit(0), feed, feed.limit(0)):
        load_feed(warehouse, available_df, DateRange(day(0), day(3)))
    for spec in (FACT_ORDERS, RAW_ORDERS):
        assert_same_rows(warehouse.read(spec), job_by_job[spec.name])
