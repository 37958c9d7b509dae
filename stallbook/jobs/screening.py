"""Validate input before loading and record rejected batches, files and rows."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.days import is_in_days
from stallbook.jobs.merges import (
    ScanBounds,
    compute_scan_bounds,
    insert_absent,
    replace_where,
)
from stallbook.jobs.progress import changed_days
from stallbook.operators.deliveries import batch_quality_stats, keyless
from stallbook.operators.envelopes import (
    FILE_COLUMNS,
    FILE_IDENTITY,
    accepted_orders,
    rejected_files,
    unpack_envelopes,
)
from stallbook.operators.quality import check_from_spec
from stallbook.schemas import FACT_ORDERS, ORDER_FEED, WAREHOUSE_KEYS, TableSpec
from stallbook.session import checkpoint, run_concurrently
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Validation rules differ by load, so rejections are tracked per load, with the load name in `refused_by`.
REJECTED_BATCHES = TableSpec(
    "refused_batches",
    {
        "batch_dt": "date",
        "refused_by": "string",
        "reason": "string",
        "n_rows": "bigint",
        "n_bad": "bigint",
    },
    key=("batch_dt", "refused_by"),
    day_column="batch_dt",
)
REJECTED_FILES = TableSpec(
    "refused_files",
    {**FILE_COLUMNS, "refused_by": "string", "reason": "string"},
    key=(*FILE_IDENTITY, "refused_by"),
    day_column="batch_dt",
)
QUARANTINE = TableSpec(
    "quarantined_deliveries",
    {**ORDER_FEED.columns, "reason": "string"},
    key=("feed_seq",),
    day_column="batch_dt",
)


def validate_batches(
    warehouse: Warehouse,
    feed: DataFrame,
    load_name: str,
    required_columns: Sequence[str] = WAREHOUSE_KEYS,
) -> DataFrame:
    """Filter out batches with a null in any of `required_columns` and record them as rejected."""
    batch_stats = checkpoint(batch_quality_stats(feed, required_columns))
    invalid_counts = dict(batch_stats.select("batch_dt", "n_bad").collect())
    rejected_days = sorted(day for day, n_bad in invalid_counts.items() if n_bad)

    reason = f"null in {' or '.join(required_columns)}"
    for day in rejected_days:
        log.warning(
            "%s refuses the batch of %s: %d rows with a %s",
            load_name,
            day,
            invalid_counts[day],
            reason,
        )
    rejections = batch_stats.filter(F.col("n_bad") > 0).withColumn(
        "reason", F.lit(reason)
    )
    _record_rejections(
        warehouse, REJECTED_BATCHES, rejections, load_name, invalid_counts.keys()
    )
    return feed.filter(~is_in_days("batch_dt", rejected_days))


def validate_files(
    warehouse: Warehouse,
    days: Collection[date],
    load_name: str,
    field_names: Sequence[str],
    refusal: Column | None = None,
    with_defaults: bool = False,
) -> DataFrame:
    """Parse the lake files for `days` with `unpack_envelopes`, record rejected files and return the valid orders."""
    unpacked = unpack_envelopes(
        warehouse.lake.read_files(days), field_names, refusal, with_defaults
    )
    orders, n_rejected, _ = run_concurrently(
        warehouse.spark,
        lambda: accepted_orders(unpacked),
        unpacked.refused.count,
        lambda: _record_rejections(
            warehouse, REJECTED_FILES, rejected_files(unpacked), load_name, days
        ),
    )
    if n_rejected:
        log.warning(
            "%s refuses %d files; table %s has the reasons",
            load_name,
            n_rejected,
            REJECTED_FILES.name,
        )
    return orders


def check_facts(warehouse: Warehouse) -> None:
    """Enforce data quality checks on the whole fact table.

    The key includes the date, so partitions can be validated independently. Those that pass are skipped until changed.
    """
    fact_table = warehouse.table(FACT_ORDERS)
    with changed_days(warehouse, fact_table, "fact_checks") as unchecked_days:
        if unchecked_days:
            check_from_spec(FACT_ORDERS).enforce(
                fact_table.read_as_found(unchecked_days), stop_early=False
            )


def quarantine_null_keys(
    warehouse: Warehouse, feed: DataFrame, scan_bounds: ScanBounds | None = None
) -> None:
    """Idempotently quarantine individual rows with a null order ID or date. Pass the feed's `scan_bounds` if known."""
    insert_absent(
        warehouse.table(QUARANTINE),
        keyless(feed),
        scan_bounds or compute_scan_bounds(feed),
    )


def _record_rejections(
    warehouse: Warehouse,
    spec: TableSpec,
    rejections: DataFrame,
    load_name: str,
    days: Collection[date],
) -> None:
    tagged_rejections = rejections.withColumn("refused_by", F.lit(load_name))
    replace_where(
        warehouse.table(spec), tagged_rejections, F.col("refused_by") == load_name, days
    )
