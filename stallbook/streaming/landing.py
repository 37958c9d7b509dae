"""Micro-batch handlers that ingest deliveries into the raw or per-route tables and unpack lake files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import total
from stallbook.jobs.merges import compute_scan_bounds, insert_absent
from stallbook.jobs.screening import REJECTED_FILES
from stallbook.operators.deliveries import ROUTES, route
from stallbook.operators.envelopes import (
    FILE_IDENTITY,
    file_outcomes,
    accepted_orders,
    rejected_files,
    unpack_envelopes,
)
from stallbook.operators.merge import union_by_name
from stallbook.operators.payloads import to_raw_rows
from stallbook.schemas import ORDER_FEED, ORDER_FIELDS, RAW_ORDERS, TableSpec
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse

ROUTE_TABLES = {
    name: TableSpec(
        f"{name}_deliveries",
        ORDER_FEED.columns,
        key=("feed_seq",),
        day_column="batch_dt",
    )
    for name in ROUTES
}
ARRIVED_FILES = TableSpec(
    "arrived_files",
    {**FILE_IDENTITY, "refused": "boolean", "n_orders": "bigint"},
    key=tuple(FILE_IDENTITY),
    day_column="batch_dt",
)
ARRIVED_ORDERS = TableSpec(
    "arrived_orders",
    {**FILE_IDENTITY, "pos": "int", **ORDER_FIELDS},
    key=(*FILE_IDENTITY, "pos"),
    day_column="batch_dt",
)


def store_raw(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Append deliveries to the raw table, deduplicating within and across micro-batches with no time limit."""
    insert_absent(
        warehouse.table(RAW_ORDERS),
        to_raw_rows(increment.distinct()),
        compute_scan_bounds(increment),
        key=["feed_seq"],
    )


def route_deliveries(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Deduplicate deliveries and append each one, with all its columns, to its route's table."""
    bounds = compute_scan_bounds(increment)

    def write_route(name: str) -> None:
        insert_absent(
            warehouse.table(ROUTE_TABLES[name]),
            increment.filter(route() == name).distinct(),
            bounds,
        )

    run_concurrently(warehouse.spark, *(partial(write_route, name) for name in ROUTES))


def summarize_routes(warehouse: Warehouse) -> DataFrame:
    """Aggregate deliveries by route and order date. Dates in the 'late' route are closed and need reprocessing."""
    routed_df = union_by_name(
        warehouse.read(spec).withColumn("route", F.lit(name))
        for name, spec in ROUTE_TABLES.items()
    )
    return routed_df.groupBy("route", "dt").agg(
        F.count("*").alias("n_deliveries"),
        total("total_amount").alias("amount"),
        F.max("batch_dt").alias("last_batch"),
    )


def unpack_files(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Append orders from incoming envelope files, quarantine malformed files and record each file's outcome."""
    unpacked = unpack_envelopes(increment, tuple(ORDER_FIELDS))
    inserts = [
        (ARRIVED_ORDERS, accepted_orders(unpacked)),
        (
            REJECTED_FILES,
            rejected_files(unpacked).withColumn(
                "refused_by", F.lit(ARRIVED_FILES.name)
            ),
        ),
        (ARRIVED_FILES, file_outcomes(unpacked)),
    ]
    bounds = compute_scan_bounds(unpacked.elements, "object_id")
    run_concurrently(
        warehouse.spark,
        *(
            partial(insert_absent, warehouse.table(spec), df, bounds)
            for spec, df in inserts
        ),
    )


def summarize_arrivals(warehouse: Warehouse) -> DataFrame:
    """Count received files, rejected files, order array elements and distinct order IDs per batch date."""
    file_counts_df = (
        warehouse.read(ARRIVED_FILES)
        .groupBy("batch_dt")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("refused").alias("n_refused"),
            F.sum("n_orders").alias("n_orders"),
        )
    )
    id_counts_df = (
        warehouse.read(ARRIVED_ORDERS)
        .groupBy("batch_dt")
        .agg(F.count_distinct("order_id").alias("n_order_ids"))
    )
    return file_counts_df.join(id_counts_df, "batch_dt", "left").fillna(
        0, "n_order_ids"
    )
