"""Warehouse load job: populate the dimension and fact tables from the lake or the feed.

Dimensions keep the first-seen record; facts keep the latest. Dimensions are written before facts,
so an interruption never leaves a fact referencing a missing seller, customer or product.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import ALL_DAYS, DateRange, collect_distinct_days
from stallbook.jobs.merges import insert_absent, prepare_upsert, upsert
from stallbook.jobs.screening import validate_batches, validate_files, check_facts
from stallbook.operators import merge
from stallbook.operators.deliveries import batch_ledger, batch_quality_stats
from stallbook.operators.dimensions import (
    DIMENSIONS,
    Dimension,
    first_seen_members,
    merge_dimension_feed,
)
from stallbook.operators.envelopes import (
    FILE_IDENTITY,
    load_rejection_reason,
    missing_id,
)
from stallbook.operators.payloads import FIELD_TYPES
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    CUSTOMER_FIELDS,
    FACT_ORDERS,
    ORDER_KEY,
    UNKNOWN,
    TableSpec,
)
from stallbook.session import checkpoint, run_concurrently, materialize_as_parquet
from stallbook.sources.warehouse import Warehouse

FILE_ARRIVAL = (*FILE_IDENTITY, "pos")
# If a day has both envelope files and a typed batch, the files sort first.
LAKE_ARRIVAL = ("batch_dt", "feed_seq", "object_id", "file_name", "pos")

BATCH_LEDGER = TableSpec(
    "batch_ledger",
    {
        "batch_dt": "date",
        "n_rows": "bigint",
        "n_bad": "bigint",
        "committed": "boolean",
        "n_inserted": "bigint",
        "n_matched": "bigint",
        "facts_after": "bigint",
    },
    key=("batch_dt",),
    extras={"last_seq": "bigint"},
)
PENDING_LEDGER = replace(BATCH_LEDGER, name="pending_batch_ledger")


def build_warehouse(
    warehouse: Warehouse,
    period: DateRange = ALL_DAYS,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> list[date]:
    """Load the lake partitions for `period` into the dimension and fact tables. Returns the order dates loaded.

    A file or typed batch with any invalid order is rejected entirely and recorded; the rest are loaded.

    Raises:
        MissingDayError: a day in a bounded period has not landed.
        QualityError: the facts fail the data quality checks. If the pre-load check fails, nothing is loaded.
    """
    days = warehouse.lake.landed_days(period)
    orders, _ = run_concurrently(
        warehouse.spark,
        lambda: _read_accepted_orders(warehouse, days),
        lambda: check_facts(warehouse),
    )
    fact_upsert, _ = run_concurrently(
        warehouse.spark,
        lambda: prepare_upsert(warehouse.table(FACT_ORDERS), orders, LAKE_ARRIVAL),
        lambda: add_members(warehouse, orders, dimensions, LAKE_ARRIVAL),
    )
    fact_upsert.write()
    check_facts(warehouse)
    return fact_upsert.days


def add_members(
    warehouse: Warehouse,
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    arrival_columns: Sequence[str] = ARRIVAL_COLUMNS,
) -> None:
    """Insert dimension members for new IDs in validated orders. Existing members are never updated."""

    def insert_members(dimension: Dimension) -> None:
        insert_absent(
            warehouse.table(dimension.spec),
            first_seen_members(orders, dimension, arrival_columns),
        )

    run_concurrently(
        warehouse.spark,
        *(partial(insert_members, dimension) for dimension in dimensions)
    )


def add_members_from_feed(
    warehouse: Warehouse, feed: DataFrame, dimension: Dimension
) -> None:
    """Load one dimension from the feed, rejecting only batches with a null in that dimension's ID column."""
    valid_orders = validate_batches(
        warehouse, feed, dimension.spec.name, [dimension.id_column]
    )
    add_members(warehouse, valid_orders, [dimension])


def add_members_from_files(
    warehouse: Warehouse, dimension: Dimension, period: DateRange = ALL_DAYS
) -> None:
    """Load one dimension from lake files, rejecting only files that are malformed or missing its ID."""
    orders = validate_files(
        warehouse,
        warehouse.lake.landed_days(period),
        dimension.spec.name,
        [dimension.id_column, *dimension.from_order.values()],
        refusal=missing_id(dimension.id_column),
        with_defaults=True,
    )
    add_members(warehouse, orders, [dimension], FILE_ARRIVAL)


def upsert_listing(
    warehouse: Warehouse, dimension_feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert a seller or product feed into its dimension. Returns the merged rows with their `outcome`."""
    table = warehouse.table(spec)
    merged = checkpoint(merge_dimension_feed(table.read(), dimension_feed, spec))
    table.replace(merged)
    return merged


def upsert_facts(warehouse: Warehouse, feed: DataFrame) -> list[date]:
    """Upsert the feed into the fact table only, rejecting batches with a null key. Returns the order dates loaded."""
    return upsert(
        warehouse.table(FACT_ORDERS),
        validate_batches(warehouse, feed, FACT_ORDERS.name, ORDER_KEY),
    )


def commit_batches(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert each batch into the fact table atomically and record its results in the ledger.

    Inserts can only be counted before the merge, so the updated ledger is staged as pending and committed once the
    facts have changed. If this run is interrupted, the next run commits it. A batch that is redelivered unchanged
    keeps its existing entry.
    """
    fact_table, ledger, pending_ledger = map(
        warehouse.table, (FACT_ORDERS, BATCH_LEDGER, PENDING_LEDGER)
    )
    state = warehouse.notes(BATCH_LEDGER.name)

    def commit_ledger() -> None:
        ledger.replace(pending_ledger.read())
        state.save({})

    if state.content.get("pending_since", fact_table.revision) < fact_table.revision:
        commit_ledger()
    valid_orders = validate_batches(warehouse, feed, BATCH_LEDGER.name)
    entries = batch_ledger(
        batch_quality_stats(feed),
        valid_orders,
        fact_table.read(collect_distinct_days(valid_orders)),
        fact_table.read().count(),
    )
    new_entries = entries.join(
        ledger.read(), ["batch_dt", "n_rows", "n_bad", "last_seq"], "left_anti"
    )
    pending_ledger.replace(
        merge.upsert(ledger.read(), new_entries, BATCH_LEDGER.key, BATCH_LEDGER.key)
    )
    state.save({"pending_since": fact_table.revision})
    upsert(fact_table, valid_orders)
    commit_ledger()


def _read_accepted_orders(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read the valid orders for `days` from the lake's envelope files and typed batches."""
    lake = warehouse.lake
    load_name = "warehouse_build"
    file_orders = validate_files(
        warehouse,
        days,
        load_name,
        tuple(FIELD_TYPES),
        load_rejection_reason(),
        with_defaults=True,
    )
    batch_orders = lake.read_batches(days)
    if lake.has_batches(days):
        batch_orders = validate_batches(
            warehouse, materialize_as_parquet(batch_orders), load_name
        )
    return merge.union_by_name(
        [
            file_orders,
            batch_orders.withColumns(dict.fromkeys(CUSTOMER_FIELDS, F.lit(UNKNOWN))),
        ]
    )
