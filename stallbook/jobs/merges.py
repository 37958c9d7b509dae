"""Idempotent table writes that touch only the affected date partitions."""

from collections import Counter
from collections.abc import Callable, Container, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.days import observe_day_counts, collect_distinct_days
from stallbook.operators import merge
from stallbook.schemas import ARRIVAL_COLUMNS
from stallbook.session import materialize_as_parquet
from stallbook.sources.tables import Table

# Compact a partition after this many appends, so small files do not slow down reads.
MAX_RUNS_PER_DAY = 16


class ScanBounds(NamedTuple):
    """The batch dates and sequence number range to scan for existing duplicates of incoming rows."""

    days: list[date]
    in_range: Column
    figures: Sequence = ()


class PreparedUpsert(NamedTuple):
    """An upsert with its keys already matched: the input's partition dates and the deferred write."""

    days: list[date]
    write: Callable[[], None]


def compute_scan_bounds(
    incoming: DataFrame,
    sequence_column: str = "feed_seq",
    figures: Sequence[Column] = (),
) -> ScanBounds:
    """Compute scan bounds for incoming records or files. For in-order input, the range prunes nearly all stored files.

    Args:
        figures: additional aggregates to compute in the same pass, returned in `ScanBounds.figures`.
    """
    bounds = F.min(sequence_column), F.max(sequence_column)
    days, min_seq, max_seq, *agg_values = incoming.agg(
        F.collect_set("batch_dt"), *bounds, *figures
    ).first()
    return ScanBounds(
        sorted(days), F.col(sequence_column).between(min_seq, max_seq), agg_values
    )


def insert_absent(
    table: Table,
    rows: DataFrame,
    extent: ScanBounds | None = None,
    key: Sequence[str] = (),
) -> None:
    """Append rows whose key is not in the table, without rewriting existing files.

    Args:
        extent: scan bounds covering all existing rows that could have matching keys, if known.
        key: join key columns. Defaults to the table's key.
    """
    existing = (
        table.read()
        if extent is None
        else table.read(extent.days).filter(extent.in_range)
    )
    table.append(rows.join(existing, list(key or table.spec.key), "left_anti"))


def upsert(
    table: Table,
    rows: DataFrame,
    order: Sequence[str] = ARRIVAL_COLUMNS,
    days: list[date] | None = None,
) -> list[date]:
    """Upsert the latest row per key, unless the existing row arrived later. Returns the partition dates of `rows`.

    The result does not depend on how the input is batched, ordered or replayed. Keys are matched first, so
    insert-only partitions can be appended to and only partitions with updates need rewriting.

    Args:
        days: all partition dates of `rows` in ascending order, if known. Avoids an extra scan of the input.
    """
    prepared = prepare_upsert(table, rows, order, days)
    prepared.write()
    return prepared.days


def prepare_upsert(
    table: Table,
    rows: DataFrame,
    order: Sequence[str] = ARRIVAL_COLUMNS,
    days: list[date] | None = None,
) -> PreparedUpsert:
    """Run the read-only phase of `upsert`, which can overlap with writes that must finish before it commits."""
    spec = table.spec
    if days is None:
        days = collect_distinct_days(rows, spec.day_column)
    if not days:
        return PreparedUpsert(days, lambda: None)
    latest = merge.last_per_key(
        rows.select(*dict.fromkeys([*spec.stored_columns, *order])), spec.key, order
    )
    if table.versions().keys().isdisjoint(days):
        return PreparedUpsert(days, lambda: table.append(latest))

    existing, get_existing_counts = observe_day_counts(
        table.read(days), spec.day_column
    )
    non_stale = merge.filter_non_stale_rows(
        existing, spec.conform(latest), spec.key, ARRIVAL_COLUMNS
    )
    non_stale, get_change_counts = observe_day_counts(non_stale, spec.day_column)
    changes = materialize_as_parquet(non_stale)
    days_to_rewrite = {
        *collect_distinct_days(changes.filter("replaces"), spec.day_column),
        *table.scattered(days, MAX_RUNS_PER_DAY),
    }
    day_counts = get_change_counts() + Counter(
        {
            day: n_rows
            for day, n_rows in get_existing_counts().items()
            if day in days_to_rewrite
        }
    )
    merge_key = list(dict.fromkeys([spec.day_column, *spec.key]))
    merged = merge.apply_changes(
        table.read(days_to_rewrite), changes.drop("replaces"), merge_key, day_counts
    )
    return PreparedUpsert(days, lambda: table.amend(merged, days_to_rewrite))


def replace_where(
    table: Table,
    rows: DataFrame,
    condition: Column,
    days: Container[date] | None = None,
) -> None:
    """Replace existing rows matching `condition` with `rows`, within `days` or across the whole table."""
    retained = table.read(days).filter(~condition.eqNullSafe(True))
    merged = retained.unionByName(table.spec.conform(rows))
    if days is None:
        table.replace(merged)
    else:
        table.replace_days(merged, days)
