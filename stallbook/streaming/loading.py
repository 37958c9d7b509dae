"""Micro-batch handlers that update the fact table and register new sellers, customers and products."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import collect_distinct_days
from stallbook.functions.keys import any_null
from stallbook.jobs.merges import ScanBounds, compute_scan_bounds, upsert
from stallbook.jobs.screening import QUARANTINE, quarantine_null_keys
from stallbook.operators.deliveries import filter_keyed_rows
from stallbook.operators.dimensions import DIMENSIONS, Dimension
from stallbook.operators.merge import first_per_key, union_by_name
from stallbook.schemas import FACT_ORDERS, ORDER_KEY, TableSpec
from stallbook.session import checkpoint, run_concurrently
from stallbook.sources.warehouse import Warehouse

FIRST_ARRIVAL_COLUMNS = ("first_batch", "first_seq")
NEW_MEMBERS = TableSpec(
    "new_members",
    {
        "dimension": "string",
        "entity_id": "string",
        "name": "string",
        "first_batch": "date",
        "first_seq": "bigint",
    },
    key=("dimension", "entity_id"),
    day_column="first_batch",
)


class IncrementSummary(NamedTuple):
    """A micro-batch's scan bounds, the order dates of its rows with non-null keys, and whether any key is null."""

    extent: ScanBounds
    order_days: list[date]
    has_keyless: bool


def summarize_increment(increment: DataFrame) -> IncrementSummary:
    """Collect the statistics for the merge in a single pass, since each micro-batch scan decodes every column."""
    has_null_key = any_null(ORDER_KEY)
    bounds = compute_scan_bounds(
        increment,
        figures=[
            F.collect_set(F.when(~has_null_key, F.col("dt"))),
            F.count_if(has_null_key),
        ],
    )
    order_days, n_null_keys = bounds.figures
    return IncrementSummary(bounds, sorted(order_days), n_null_keys > 0)


def merge_facts(
    warehouse: Warehouse,
    increment: DataFrame,
    number: int,
    summary: IncrementSummary | None = None,
) -> list[date]:
    """Upsert deliveries into the fact table, keeping the latest arrival per key. Return the affected order dates.

    Deliveries with null keys are quarantined. Pass the micro-batch's `summary` if it has already been computed.
    """
    bounds, order_days, has_null_keys = summary or summarize_increment(increment)

    def write_quarantine() -> None:
        if has_null_keys:
            quarantine_null_keys(warehouse, increment, bounds)
        else:
            warehouse.table(QUARANTINE).create()

    affected_days, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert(
            warehouse.table(FACT_ORDERS), filter_keyed_rows(increment), days=order_days
        ),
        write_quarantine,
    )
    return affected_days


def register_members(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Record the first delivery of each ID missing from its dimension, replacing it if an earlier one is read later."""
    table = warehouse.table(NEW_MEMBERS)
    join_keys = list(NEW_MEMBERS.key)
    candidates_df = union_by_name(
        _find_new_members(warehouse, increment, dimension) for dimension in DIMENSIONS
    )
    existing_df = table.read().select(
        *join_keys, F.struct(*FIRST_ARRIVAL_COLUMNS).alias("noted")
    )
    is_new_or_earlier = F.col("noted").isNull() | (
        F.struct(*FIRST_ARRIVAL_COLUMNS) < F.col("noted")
    )
    updates_df = checkpoint(
        candidates_df.join(existing_df, join_keys, "left").filter(is_new_or_earlier)
    )

    days = collect_distinct_days(
        updates_df.select(
            F.explode(F.array("first_batch", "noted.first_batch")).alias("dt")
        )
    )
    table.replace_days(
        table.read(days)
        .join(updates_df, join_keys, "left_anti")
        .unionByName(updates_df.drop("noted")),
        days,
    )


def _find_new_members(
    warehouse: Warehouse, increment: DataFrame, dimension: Dimension
) -> DataFrame:
    name_field = dimension.from_order.get("name")
    candidates_df = increment.filter(F.col(dimension.id_column).isNotNull()).select(
        F.col(dimension.id_column).alias("entity_id"),
        (F.col(name_field) if name_field else F.lit(None).cast("string")).alias("name"),
        F.col("batch_dt").alias("first_batch"),
        F.col("feed_seq").alias("first_seq"),
    )
    members_df = warehouse.read(dimension.spec).select(
        F.col(dimension.id_column).alias("entity_id")
    )
    unmatched_df = first_per_key(
        candidates_df, ["entity_id"], FIRST_ARRIVAL_COLUMNS
    ).join(members_df, "entity_id", "left_anti")
    return unmatched_df.withColumn("dimension", F.lit(dimension.name))
