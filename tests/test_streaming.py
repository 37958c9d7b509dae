"""Test that streaming results are unaffected by out-of-order rows and replayed micro-batches."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stallbook.jobs.screening import QUARANTINE
from stallbook.plans import streams
from stallbook.plans.catalog import all_plans, sql_of
from stallbook.schemas import SELLER_KPIS
from stallbook.streaming import figures, landing, runner
from tests.building import day, make_delivery, make_envelope, fact, make_feed_df
from tests.comparing import assert_matches_sql, assert_same_rows

STREAM_PLANS = [
    plan for plan in all_plans().values() if plan.__module__ == streams.__name__
]


@pytest.mark.parametrize("plan", STREAM_PLANS)
def test_stream_tolerates_out_of_order_rows_and_crash_after_write(
    spark, awkward_dir, monkeypatch, plan
):
    original_start, errors = runner.start, []

    def split_randomly(df, arrival_number):
        bucketed_df = df.withColumn("part", F.floor(F.rand(seed=7) * 3))
        return [
            bucketed_df.filter(F.col("part") == part).drop("part") for part in range(3)
        ]

    def start_with_one_crash(warehouse, name, stream_df, handler):
        def process_batch_then_crash(warehouse, batch_df, batch_id):
            handler(warehouse, batch_df, batch_id)
            if batch_id == 1:
                raise ConnectionError("planned crash")

        try:
            original_start(
                warehouse, name, stream_df, process_batch_then_crash
            ).awaitTermination()
        except StreamingQueryException as error:
            errors.append(error)
        return original_start(warehouse, name, stream_df, handler)

    monkeypatch.setattr(streams, "split_by_arrival", split_randomly)
    monkeypatch.setattr(runner, "start", start_with_one_crash)
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, sql_of(plan))
    assert ["planned crash" in str(error) for error in errors] == [True]


def test_alert_is_raised_updated_and_retracted_as_late_orders_arrive(spark, warehouse):
    batches = [
        ([make_delivery(0, on=0, amount=100), make_delivery(0, on=1, amount=10)], []),
        ([make_delivery(1, on=1, amount=10)], [(day(1), 0.8)]),
        ([make_delivery(9, on=0, amount=100)], [(day(1), 0.9)]),
        ([make_delivery(9, on=1, amount=170)], []),
    ]
    for batch_id, (rows, expected_alerts) in enumerate(batches):
        figures.maintain_alerts(warehouse, make_feed_df(spark, *rows), batch_id)
        assert_same_rows(
            warehouse.read(figures.ACTIVE_ALERTS).select("dt", "value"), expected_alerts
        )


def test_correction_removes_order_from_previous_seller_kpis(spark, warehouse):
    figures.maintain_kpis(
        warehouse,
        make_feed_df(
            spark, make_delivery(0, 0, 90, order_id="A"), make_delivery(1, 1, 10)
        ),
        0,
    )
    figures.maintain_kpis(
        warehouse, make_feed_df(spark, make_delivery(2, 0, 80, "S2", order_id="A")), 1
    )
    assert_same_rows(
        warehouse.read(SELLER_KPIS),
        [("S2", day(0), 80, 80.0, False), ("S1", day(1), 10, 10.0, False)],
    )


def test_single_merge_updates_kpis_and_alerts_and_quarantines_null_keys(
    spark, warehouse
):
    batch_df = make_feed_df(
        spark,
        make_delivery(0, 0, 90),
        make_delivery(1, 1, 9),
        make_delivery(1, 1, 7, order_id=None),
    )
    figures.maintain_kpis_and_alerts(warehouse, batch_df, 0)
    assert_same_rows(
        warehouse.read(SELLER_KPIS).select("dt", "drop_flag"),
        [(day(0), False), (day(1), True)],
    )
    assert_same_rows(
        warehouse.read(figures.ACTIVE_ALERTS).select("dt", "value"), [(day(1), 0.9)]
    )
    assert_same_rows(warehouse.read(QUARANTINE).select("total_amount"), [(7,)])


def test_files_are_ingested_exactly_once_regardless_of_mtime(
    spark, warehouse, tmp_path
):
    partition_dir = Path(tmp_path, "inbox", f"dt={day(0)}")
    partition_dir.mkdir(parents=True)
    body = make_envelope(0, 0, fact(0), fact(0))["body"].replace(
        '"orders"', '"orders": null, "orders"'
    )
    # The last file's JSON is intentionally truncated.
    for filename, content in {
        "a.json": body,
        "b.json": body,
        "c.json": body[:-5],
    }.items():
        (partition_dir / filename).write_text(content)
        if filename == "b.json":
            os.utime(partition_dir / filename, (1, 1))
        stream_df = runner.single_file_stream(spark, str(partition_dir.parent))
        runner.start(
            warehouse, "files", stream_df, landing.unpack_files
        ).awaitTermination()
    assert_same_rows(landing.summarize_arrivals(warehouse), [(day(0), 3, 1, 4, 2)])
