"""Tests for dimension and fact loads: upsert precedence, rejected input and idempotency."""

from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from stallbook import DateRange
from stallbook.jobs import loading, merges
from stallbook.jobs.ingest import ingest_orders, land_envelopes, land_files
from stallbook.jobs.loading import (
    BATCH_LEDGER,
    add_members,
    build_warehouse,
    commit_batches,
    upsert_listing,
    upsert_facts,
)
from stallbook.jobs.screening import (
    QUARANTINE,
    REJECTED_BATCHES,
    REJECTED_FILES,
    check_facts,
    quarantine_null_keys,
)
from stallbook.jobs.setup import extend_calendar, run_initial_load
from stallbook.operators.dimensions import PRICED_PRODUCT
from stallbook.operators.quality import QualityError
from stallbook.plans.common import read
from stallbook.schemas import (
    BRONZE_OBJECTS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    PRODUCT_FEED,
    WAREHOUSE_TABLES,
)
from stallbook.sources.files import StateFile
from stallbook.sources.inputs import Inputs
from tests.building import (
    day,
    make_delivery,
    make_envelope,
    fact,
    make_facts_df,
    make_feed_df,
    make_df,
    write_inputs,
)
from tests.comparing import assert_same_rows


def read_stored_facts(warehouse):
    return warehouse.read(FACT_ORDERS).select("order_id", "dt", "total_amount")


def test_upsert_keeps_entire_latest_record_per_order_id_and_date(spark, warehouse):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, 1, order_id="A"), fact(5, 2, order_id="B"))
    )
    unaffected_folders = warehouse.table(FACT_ORDERS).folders([day(5)])
    feed_df = make_feed_df(
        spark,
        make_delivery(2, 0, 3, order_id="A"),
        make_delivery(2, 0, None, order_id="A"),
        make_delivery(1, 0, 4, order_id="A"),
        make_delivery(1, 1, 5, order_id="A"),
    )
    for _ in range(2):
        assert upsert_facts(warehouse, feed_df) == [day(0), day(1)]
        assert_same_rows(
            read_stored_facts(warehouse),
            [("A", day(0), None), ("A", day(1), 5), ("B", day(5), 2)],
        )
    assert warehouse.table(FACT_ORDERS).folders([day(5)]) == unaffected_folders


def test_rejected_batch_is_reported_until_valid_redelivery(spark, warehouse):
    valid_row = make_delivery(1, 1, 1, order_id="A")
    commit_batches(
        warehouse,
        make_feed_df(
            spark,
            valid_row,
            make_delivery(1, 1, seller=None),
            make_delivery(2, 2, 2, order_id="B"),
        ),
    )
    assert_same_rows(read_stored_facts(warehouse), [("B", day(2), 2)])
    assert_same_rows(
        warehouse.read(REJECTED_BATCHES).select("batch_dt", "n_rows", "n_bad"),
        [(day(1), 2, 1)],
    )

    commit_batches(warehouse, make_feed_df(spark, valid_row))
    assert warehouse.read(REJECTED_BATCHES).isEmpty()
    assert_same_rows(
        warehouse.read(BATCH_LEDGER),
        [(day(1), 1, 0, True, 1, 0, 2), (day(2), 1, 0, True, 1, 0, 1)],
    )


def test_null_key_rows_are_quarantined_once_with_all_columns(spark, warehouse):
    null_key_row = make_delivery(1, 1, 7, order_id=None, dt=None)
    for _ in range(2):
        quarantine_null_keys(
            warehouse,
            make_feed_df(spark, null_key_row, null_key_row, make_delivery(1, 1)),
        )
    assert_same_rows(
        warehouse.read(QUARANTINE),
        [(*make_feed_df(spark, null_key_row).first(), "null order_id,dt")],
    )


def test_build_keeps_earliest_dimension_rows_and_latest_facts(spark, warehouse):
    warehouse.table(DIM_SELLER).replace(
        make_df(spark, DIM_SELLER, [("S0", "Stored", "FR", day(0))])
    )
    files = [
        make_envelope(1, 2, fact(1, 3, order_id="A", seller_name="Third")),
        make_envelope(
            7,
            1,
            fact(1, 1, order_id="A", seller_name="First", customer_city=None),
            fact(1, 2, order_id="A"),
        ),
        make_envelope(8, 1, fact(1, 4, "S0", order_id="B", seller_name="Renamed")),
        make_envelope(9, 1, fact(1, 5, "S9"), fact(1, order_id=None)),
    ]
    land_files(warehouse, make_df(spark, BRONZE_OBJECTS, files))
    for _ in range(2):
        build_warehouse(warehouse, DateRange(day(1), day(2)))
        assert_same_rows(
            read_stored_facts(warehouse), [("A", day(1), 3), ("B", day(1), 4)]
        )
        assert_same_rows(
            warehouse.read(DIM_SELLER),
            [("S0", "Stored", "FR", day(0)), ("S1", "First", "unknown", None)],
        )
        assert_same_rows(warehouse.read(DIM_CUSTOMER), [("C1", "unknown", None, None)])
        assert_same_rows(warehouse.read(DIM_PRODUCT), [("P1", "unknown", "unknown", 0)])
        assert [row.object_id for row in warehouse.read(REJECTED_FILES).collect()] == [
            9
        ]


def test_build_reads_all_lake_formats_in_batch_order(spark, warehouse):
    partition_dir = Path(warehouse.lake.path) / f"dt={day(1)}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.json").write_text(
        make_envelope(0, 1, fact(0, 1, order_id="A"), fact(0, 1, order_id="B"))["body"]
    )
    (partition_dir / "b.json").write_text(
        make_envelope(0, 1, fact(0, 2, order_id="A"))["body"].replace(", ", ",\n")
    )
    (partition_dir / "c.json").write_text('{"orders": null}')
    batches = [
        make_delivery(2, 0, 3, order_id="B"),
        make_delivery(2, 0, 3, order_id="C"),
        make_delivery(4, 0, seller=None),
    ]
    ingest_orders(warehouse, make_feed_df(spark, *batches))
    land_envelopes(warehouse, make_feed_df(spark, make_delivery(3, 0, 4, order_id="C")))

    build_warehouse(warehouse)
    assert_same_rows(
        read_stored_facts(warehouse),
        [("A", day(0), 2), ("B", day(0), 3), ("C", day(0), 4)],
    )
    assert [row.reason for row in warehouse.read(REJECTED_FILES).collect()] == [
        "orders_not_list"
    ]
    assert [row.batch_dt for row in warehouse.read(REJECTED_BATCHES).collect()] == [
        day(4)
    ]


def test_build_loads_nothing_when_fact_table_fails_quality_check(spark, warehouse):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, order_id="A"), fact(0, order_id="A"))
    )
    land_files(
        warehouse, make_df(spark, BRONZE_OBJECTS, [make_envelope(1, 1, fact(1))])
    )
    with pytest.raises(QualityError, match="several rows"):
        build_warehouse(warehouse)
    assert warehouse.read(FACT_ORDERS).count() == 2
    assert warehouse.read(DIM_SELLER).isEmpty()


def test_build_writes_no_facts_when_dimension_write_fails(
    spark, warehouse, monkeypatch
):
    def fail_insert(table, df):
        raise ConnectionError

    warehouse.table(FACT_ORDERS).replace(make_facts_df(spark, fact(1, 1, order_id="A")))
    land_files(
        warehouse,
        make_df(
            spark,
            BRONZE_OBJECTS,
            [make_envelope(1, 1, fact(1, 2, order_id="A"), fact(1, 3))],
        ),
    )
    monkeypatch.setattr(loading, "insert_absent", fail_insert)
    with pytest.raises(ConnectionError):
        build_warehouse(warehouse)
    assert_same_rows(read_stored_facts(warehouse), [("A", day(1), 1)])


def test_quality_check_rescans_only_changed_partitions(spark, warehouse, days_read):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, order_id="A"), fact(1, order_id="A"))
    )
    check_facts(warehouse)
    warehouse.table(FACT_ORDERS).append(make_facts_df(spark, fact(1, order_id="A")))
    days_read.clear()
    for _ in range(2):
        with pytest.raises(QualityError, match="several rows"):
            check_facts(warehouse)
    assert days_read[FACT_ORDERS.name] == {day(1)}


def test_new_products_can_use_first_order_price(spark, warehouse):
    feed_df = make_feed_df(
        spark,
        make_delivery(1, 1, base_price=Decimal("9.90")),
        make_delivery(1, 1, base_price=Decimal(5)),
    )
    add_members(warehouse, feed_df, [PRICED_PRODUCT])
    assert warehouse.read(DIM_PRODUCT).first().base_price == Decimal("9.90")


def test_upsert_listing_is_idempotent(spark, warehouse, awkward_dir):
    warehouse.table(DIM_PRODUCT).replace(read(spark, awkward_dir, DIM_PRODUCT))
    first_df, second_df = (
        upsert_listing(warehouse, read(spark, awkward_dir, PRODUCT_FEED), DIM_PRODUCT)
        for _ in range(2)
    )
    assert {row.outcome for row in second_df.collect()} == {"kept"}
    assert_same_rows(warehouse.read(DIM_PRODUCT), first_df.drop("outcome"))


def test_extend_calendar_leaves_no_gaps_or_duplicates(spark, warehouse):
    for day_offsets in ([0, 2], [1], [6]):
        extend_calendar(warehouse, make_facts_df(spark, *map(fact, day_offsets)))
    assert_same_rows(
        warehouse.read(DIM_DATE), [(day(n), 2026, 3, (n + 1) % 7) for n in range(7)]
    )


def test_initial_load_creates_all_tables_and_is_idempotent(spark, warehouse, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path, {"fact_orders": [fact(0)]}))
    for _ in range(2):
        run_initial_load(warehouse, inputs)
    assert all(warehouse.table(spec).exists for spec in WAREHOUSE_TABLES)
    assert warehouse.read(FACT_ORDERS).count() == 1


def test_initial_load_writes_nothing_on_key_violation(spark, warehouse, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path, {"fact_orders": [fact(0)], "dim_seller": [("S1",), ("S1",)]}
        ),
    )
    with pytest.raises(QualityError, match="dim_seller"):
        run_initial_load(warehouse, inputs)
    assert not warehouse.table(FACT_ORDERS).exists


def test_replaying_old_batch_does_not_overwrite_newer_record(spark, warehouse):
    old_row = make_delivery(0, 0, 10, order_id="A")
    new_row = make_delivery(1, 0, 99, order_id="A")
    for batches in ([old_row, new_row], [old_row]):
        upsert_facts(warehouse, make_feed_df(spark, *batches))
    land_files(
        warehouse,
        make_df(spark, BRONZE_OBJECTS, [make_envelope(1, 0, fact(0, 5, order_id="A"))]),
    )
    build_warehouse(warehouse)
    assert_same_rows(read_stored_facts(warehouse), [("A", day(0), 99)])


def test_insert_only_upsert_appends_until_partition_needs_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_RUNS_PER_DAY", 2)
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, 1), fact(1, 2, order_id="A"), fact(1, 3))
    )
    before = warehouse.table(FACT_ORDERS)
    upsert_facts(
        warehouse,
        make_feed_df(
            spark,
            make_delivery(2, 0, 4),
            make_delivery(2, 1, 5, order_id="A"),
            make_delivery(2, 2, 6),
        ),
    )
    after = warehouse.table(FACT_ORDERS)
    assert after.revision == before.revision + 1
    assert set(before.folders()) & set(after.folders()) == set(before.folders([day(0)]))

    upsert_facts(warehouse, make_feed_df(spark, make_delivery(3, 0, 7)))
    assert len(warehouse.table(FACT_ORDERS).folders([day(0)])) == 1
    assert sorted(
        row.total_amount for row in read_stored_facts(warehouse).collect()
    ) == [1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("n_writes_before_failing", range(1, 7))
def test_retry_completes_commit_that_failed_after_any_write(
    spark, warehouse, monkeypatch, n_writes_before_failing
):
    feed_df = make_feed_df(spark, make_delivery(0, 0), make_delivery(1, 1))
    original_save = StateFile.save
    write_counter = count(1)

    def save_and_fail(state_file, content):
        original_save(state_file, content)
        if next(write_counter) == n_writes_before_failing:
            raise ConnectionError

    monkeypatch.setattr(StateFile, "save", save_and_fail)
    with pytest.raises(ConnectionError):
        commit_batches(warehouse, feed_df)
    assert warehouse.read(BATCH_LEDGER).count() <= warehouse.read(FACT_ORDERS).count()
    commit_batches(warehouse, feed_df)
    assert warehouse.read(FACT_ORDERS).count() == 2
    assert_same_rows(
        warehouse.read(BATCH_LEDGER),
        [(day(0), 1, 0, True, 1, 0, 1), (day(1), 1, 0, True, 1, 0, 2)],
    )
