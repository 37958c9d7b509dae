"""Tests for ingesting the order feed into the data lake and the raw table."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallbook import ALL_DAYS, DateRange
from stallbook.days import collect_distinct_days
from stallbook.jobs.ingest import ingest_orders, land_envelopes
from stallbook.operators.envelopes import (
    renumber_by_arrival,
    accepted_orders,
    unpack_envelopes,
)
from stallbook.plans.common import read
from stallbook.plans.lake import BRONZE_ENVELOPE_WRITE_SQL
from stallbook.schemas import ORDER_FEED, ORDER_FIELDS, RAW_ORDERS
from stallbook.sources.lake import MissingDayError
from tests.building import day, make_delivery, make_feed_df
from tests.comparing import assert_matches_sql, assert_same_rows


def read_stored_orders(warehouse):
    files_df = warehouse.lake.read_files(warehouse.lake.landed_days(ALL_DAYS))
    return renumber_by_arrival(
        accepted_orders(unpack_envelopes(files_df, tuple(ORDER_FIELDS)))
    )


def read_envelope_files(warehouse, dir_pattern):
    return [
        json.loads(path.read_text("utf-8"))
        for path in Path(warehouse.root).glob(f"bronze/{dir_pattern}/*.json")
    ]


def test_feed_round_trips_through_lake(spark, warehouse, awkward_dir):
    feed_df = read(spark, awkward_dir, ORDER_FEED)
    for _ in range(2):
        ingest_orders(warehouse, feed_df)
    assert_same_rows(
        warehouse.lake.read_batches(warehouse.lake.landed_days(ALL_DAYS)), feed_df
    )
    assert warehouse.read(RAW_ORDERS).count() == feed_df.count()


def test_ingests_only_run_date_batch_and_partitions_by_batch_date(spark, warehouse):
    ingest_orders(
        warehouse,
        make_feed_df(spark, make_delivery(1, on=0), make_delivery(2, on=1)),
        DateRange.of(day(1)),
    )
    (row,) = warehouse.read(RAW_ORDERS).collect()
    assert (row.dt, json.loads(row.payload)["dt"]) == (day(1), str(day(0)))
    assert [path.name for path in Path(warehouse.root).glob("bronze/orders/dt=*")] == [
        f"dt={day(1)}"
    ]


def test_rerun_without_orders_leaves_partition_empty_but_not_missing(spark, warehouse):
    ingest_orders(
        warehouse, make_feed_df(spark, make_delivery(1, on=1), make_delivery(2, on=2))
    )
    ingest_orders(warehouse, make_feed_df(spark), DateRange.of(day(1)))
    assert [row.dt for row in warehouse.read(RAW_ORDERS).collect()] == [day(2)]
    assert warehouse.lake.read_batches([day(1)]).isEmpty()
    assert warehouse.lake.landed_days(DateRange(day(1), day(2))) == [day(1), day(2)]
    with pytest.raises(MissingDayError, match=str(day(3))):
        warehouse.lake.landed_days(DateRange(day(1), day(3)))


def test_envelope_is_single_json_file_with_explicit_nulls(spark, warehouse):
    land_envelopes(
        warehouse,
        make_feed_df(
            spark,
            make_delivery(1, 0, "0.10", seller_name="É😀\n"),
            make_delivery(1, 0, None),
        ),
    )
    (envelope,) = read_envelope_files(warehouse, f"orders/dt={day(1)}")
    assert list(envelope) == ["date", "orders"]
    assert envelope["date"] == str(day(1))
    assert [list(order) for order in envelope["orders"]] == [list(ORDER_FIELDS)] * 2
    assert [
        (order["seller_name"], order["total_amount"]) for order in envelope["orders"]
    ] == [
        ("É😀\n", 0.1),
        (None, None),
    ]


def test_rewriting_partition_supersedes_its_envelopes(spark, warehouse):
    land_envelopes(
        warehouse, make_feed_df(spark, make_delivery(1, 1, 1), make_delivery(2, 2, 2))
    )
    land_envelopes(warehouse, make_feed_df(spark, make_delivery(1, 1, 3)))
    assert_same_rows(
        read_stored_orders(warehouse).select("batch_dt", "total_amount"),
        [(day(1), 3), (day(2), 2)],
    )
    (current,), (superseded,) = (
        read_envelope_files(warehouse, f"{prefix}/dt={day(1)}")
        for prefix in ("orders", "superseded/*")
    )
    assert (
        current["orders"][0]["total_amount"],
        superseded["orders"][0]["total_amount"],
    ) == (3, 1)


def test_arrival_order_is_preserved_across_files_in_partition(
    spark, warehouse, awkward_dir, as_if_large
):
    feed_df = read(spark, awkward_dir, ORDER_FEED)
    warehouse.lake.write_envelopes(
        feed_df, collect_distinct_days(feed_df, "batch_dt"), orders_per_envelope=4
    )
    assert (
        max(
            len(envelope["orders"])
            for envelope in read_envelope_files(warehouse, "orders/*")
        )
        == 4
    )
    assert_matches_sql(
        read_stored_orders(warehouse), awkward_dir, BRONZE_ENVELOPE_WRITE_SQL
    )


def test_spark_part_files_are_ordered_numerically_and_other_files_by_name(warehouse):
    filenames = [
        "a.json",
        "b.json",
        "part-00000-1f.c101.json",
        "part-00000-1f.c1000.json",
        "part-100000-1f.c000.json",
    ]
    partition_dir = Path(warehouse.lake.path, f"dt={day(0)}")
    partition_dir.mkdir(parents=True)
    for filename in filenames:
        (partition_dir / filename).write_text(
            json.dumps({"orders": [{"order_id": filename}]})
        )
    assert_same_rows(
        read_stored_orders(warehouse).select("pos", "order_id"), enumerate(filenames)
    )


def test_failed_write_leaves_partition_unchanged(spark, warehouse):
    feed_df = make_feed_df(spark, make_delivery(1, 1))
    warehouse.lake.write_batches(feed_df, [day(1)])
    failing_df = feed_df.withColumn(
        "status", F.raise_error(F.lit("planned failure")).cast("string")
    )
    with pytest.raises(Exception, match="planned failure"):
        warehouse.lake.write_batches(failing_df, [day(1)])
    assert_same_rows(warehouse.lake.read_batches([day(1)]), feed_df)


def test_envelopes_with_long_strings_are_split_by_file_size(spark, warehouse):
    feed_df = make_feed_df(
        spark,
        *(make_delivery(1, 1, amount, seller_name="é" * 5000) for amount in range(20)),
    )
    warehouse.lake.write_envelopes(feed_df, [day(1)], envelope_bytes=30_000)
    assert (
        max(path.stat().st_size for path in Path(warehouse.lake.path).glob("*/*.json"))
        < 30_000 + 10_500
    )
    assert_same_rows(
        read_stored_orders(warehouse).select("pos", "total_amount"),
        enumerate(range(20)),
    )
