"""Ingestion job: load the order feed into the lake and the raw table without validation or filtering."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from stallbook.days import ALL_DAYS, DateRange, is_in_days, collect_distinct_days
from stallbook.operators.deliveries import batch_quality_stats, filter_batches
from stallbook.operators.payloads import to_raw_rows
from stallbook.schemas import RAW_ORDERS
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse


def get_run_days(batches: DataFrame, period: DateRange) -> list[date]:
    """Return every day of a bounded period, or only the days with a batch if the period is open-ended."""
    return (
        period.days()
        if period.is_closed
        else collect_distinct_days(filter_batches(batches, period), "batch_dt")
    )


def get_batch_markers(feed: DataFrame, period: DateRange) -> dict[date, str | None]:
    """Map each run day to a marker of its batch's row count and last sequence number, or None if it has no batch."""
    batch_stats = (
        batch_quality_stats(filter_batches(feed, period))
        .select("batch_dt", "n_rows", "last_seq")
        .collect()
    )
    markers = {
        day: f"{n_rows} rows up to {last_seq}" for day, n_rows, last_seq in batch_stats
    }
    return dict.fromkeys(period.days() if period.is_closed else ()) | markers


def filter_batches_by_day(batches: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows whose batch date is in `days`."""
    return batches.filter(is_in_days("batch_dt", days))


def ingest_orders(
    warehouse: Warehouse, feed: DataFrame, period: DateRange = ALL_DAYS
) -> None:
    """Overwrite each run day's lake and raw table partitions with its batch. Days without a batch are cleared."""
    ingest_days(warehouse, feed, get_run_days(feed, period))


def ingest_days(warehouse: Warehouse, feed: DataFrame, days: Collection[date]) -> None:
    """Ingest the batches for an explicit collection of days. See `ingest_orders`."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.lake.write_batches(filter_batches_by_day(feed, days), days),
        lambda: replace_raw_days(warehouse, feed, days),
    )


def replace_raw_days(
    warehouse: Warehouse, feed: DataFrame, days: Collection[date]
) -> None:
    """Overwrite the raw table partitions for `days`, storing each batch row as a JSON payload."""
    warehouse.table(RAW_ORDERS).replace_days(
        to_raw_rows(filter_batches_by_day(feed, days)), days
    )


def land_envelopes(
    warehouse: Warehouse, feed: DataFrame, period: DateRange = ALL_DAYS
) -> list[date]:
    """Write the feed into the lake as envelope files. Returns the days written."""
    days = get_run_days(feed, period)
    warehouse.lake.write_envelopes(filter_batches(feed, period), days)
    return days


def land_files(
    warehouse: Warehouse, files: DataFrame, period: DateRange = ALL_DAYS
) -> list[date]:
    """Write envelope file contents to the lake's date partitions. Returns the days written."""
    days = get_run_days(files, period)
    warehouse.lake.write_bundles(filter_batches(files, period), days)
    return days
