"""Tests for how many times loads scan their data, and that skipping scans does not change results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stallbook.jobs.merges import upsert
from stallbook.jobs.screening import QUARANTINE, check_facts
from stallbook.operators.quality import QualityError
from stallbook.schemas import FACT_ORDERS
from stallbook.streaming.figures import (
    ACTIVE_ALERTS,
    maintain_alerts,
    maintain_kpis_and_alerts,
)
from stallbook.streaming.loading import merge_facts
from tests.building import day, make_delivery, fact, make_facts_df, make_feed_df
from tests.comparing import assert_same_rows

N_ROWS = 2_000


def read_stored_facts(warehouse):
    return warehouse.read(FACT_ORDERS).select("order_id", "dt", "total_amount")


def test_upsert_scans_target_once_to_match_and_once_to_rewrite(
    spark, warehouse, as_if_large, rows_read
):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, *(fact(0, order_id=str(n)) for n in range(N_ROWS)))
    )
    update_df = make_feed_df(spark, make_delivery(1, 0, order_id="7"))
    assert (
        rows_read(lambda: upsert(warehouse.table(FACT_ORDERS), update_df)) // N_ROWS
        == 2
    )


@pytest.mark.parametrize("crowd_is_stored", [True, False])
def test_upsert_splits_only_skewed_partitions(
    spark, warehouse, as_if_large, crowd_is_stored
):
    skewed_rows = [make_delivery(3, 3) for _ in range(N_ROWS)]
    other_rows = [make_delivery(n % 20, n % 20) for n in range(200)]
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, *other_rows, *(skewed_rows if crowd_is_stored else []))
    )
    upsert(
        warehouse.table(FACT_ORDERS),
        make_feed_df(spark, *other_rows, *([] if crowd_is_stored else skewed_rows)),
    )

    rows_per_file = [
        row["count"]
        for row in warehouse.read(FACT_ORDERS)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    n_tasks = min(spark.sparkContext.defaultParallelism, 8)
    assert sum(rows_per_file) == len(skewed_rows) + len(other_rows)
    assert (
        max(rows_per_file) < 1.3 * sum(rows_per_file) / n_tasks
        and len(rows_per_file) < 20 + n_tasks
    )


def test_large_upsert_preserves_null_keys_duplicate_keys_and_extreme_dates(
    spark, warehouse, as_if_large
):
    existing_rows = [fact(0, 1, order_id=key) for key in ("A", "A", "B", "B", None, "")]
    warehouse.table(FACT_ORDERS).replace(make_facts_df(spark, *existing_rows))
    extreme_date_rows = [
        make_delivery(2, 0, 3, order_id="A", dt=dt)
        for dt in (date(1600, 1, 1), date.max)
    ]
    update_row = make_delivery(2, 0, None, None, order_id="A")
    stale_row = make_delivery(1, 0, 9, order_id="A")
    expected = [("A", day(0), None)] * 2 + [
        ("A", row["dt"], 3) for row in extreme_date_rows
    ]
    expected += [(key, day(0), 1) for key in ("B", "B", None, "")]
    for rows in (
        [update_row, update_row, *extreme_date_rows],
        extreme_date_rows,
        [stale_row],
        [],
    ):
        upsert(warehouse.table(FACT_ORDERS), make_feed_df(spark, *rows))
        assert_same_rows(read_stored_facts(warehouse), expected)


def test_large_upsert_inserts_into_partition_with_only_null_ids(
    spark, warehouse, as_if_large
):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, 1, order_id=None))
    )
    upsert(
        warehouse.table(FACT_ORDERS),
        make_feed_df(spark, make_delivery(1, 0, 2, order_id="A")),
    )
    assert_same_rows(
        read_stored_facts(warehouse), [(None, day(0), 1), ("A", day(0), 2)]
    )


def test_quality_check_scans_valid_facts_once(spark, warehouse, rows_read):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, *(fact(n % 3) for n in range(N_ROWS)))
    )
    assert rows_read(lambda: check_facts(warehouse)) == N_ROWS


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        ([fact(0, order_id=None)], "null in the key, such as .*'order_id': None"),
        ([fact(0, dt=None)], "null in the key, such as .*'dt': None"),
        ([fact(0, order_id="A")], "1 keys are held by several rows, such as .*'A'"),
        ([fact(0, order_id="A"), fact(1, order_id=None)], "null in the key"),
    ],
)
def test_quality_check_reports_first_violation(spark, warehouse, faulty, message):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, order_id="A"), fact(0, order_id=""), *faulty)
    )
    with pytest.raises(QualityError, match=message):
        check_facts(warehouse)


def test_quality_check_detects_missing_column_when_keys_are_valid(
    spark, warehouse, tmp_path
):
    make_facts_df(spark, fact(0)).drop("status").write.parquet(
        path := str(tmp_path / "facts")
    )
    warehouse.table(FACT_ORDERS).adopt(path)
    with pytest.raises(QualityError, match="columns are missing: status"):
        check_facts(warehouse)


@pytest.mark.parametrize(
    "handler", [merge_facts, maintain_alerts, maintain_kpis_and_alerts]
)
@pytest.mark.parametrize(("n_keyless", "n_passes"), [(0, 2), (1, 3)])
def test_micro_batch_is_scanned_once_each_for_summary_merge_and_optional_quarantine(
    spark, warehouse, tmp_path, rows_read, handler, n_keyless, n_passes
):
    rows = [
        make_delivery(0, 0, order_id=key) for key in ["A"] * N_ROWS + [None] * n_keyless
    ]
    make_feed_df(spark, *rows).coalesce(1).write.parquet(
        path := str(tmp_path / "increment")
    )
    assert (
        rows_read(lambda: handler(warehouse, spark.read.parquet(path), 0)) // N_ROWS
        == n_passes
    )
    assert (
        warehouse.table(QUARANTINE).exists
        and warehouse.read(QUARANTINE).count() == n_keyless
    )


def test_handles_empty_duplicate_and_null_key_micro_batches(spark, warehouse):
    initial_rows = [make_delivery(0, 0, 100), make_delivery(0, 1, 10)]
    null_key_rows = [make_delivery(1, 5, order_id=None), make_delivery(1, 1, dt=None)]
    micro_batches = [
        ([], [], 0),
        (initial_rows * 2, [], 0),
        # A batch starts alert monitoring for its batch date even if every row has a null key.
        (null_key_rows * 2, [(day(1), 0.9)], 2),
        (null_key_rows, [(day(1), 0.9)], 2),
        (
            [
                make_delivery(1, 1, 10, batch_dt=None),
                make_delivery(1, 1, dt=None, batch_dt=None),
            ],
            [(day(1), 0.8)],
            3,
        ),
    ]
    for batch_id, (rows, expected_alerts, n_quarantined) in enumerate(micro_batches):
        maintain_alerts(warehouse, make_feed_df(spark, *rows), batch_id)
        assert_same_rows(
            warehouse.read(ACTIVE_ALERTS).select("dt", "value"), expected_alerts
        )
        assert warehouse.read(QUARANTINE).count() == n_quarantined
    assert merge_facts(
        warehouse,
        make_feed_df(spark, *null_key_rows, *reversed(initial_rows)),
        len(micro_batches),
    ) == [day(0), day(1)]
