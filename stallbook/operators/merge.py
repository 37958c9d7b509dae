"""Deduplication and upserts by key, with first-write-wins or last-write-wins semantics.

Deduplication uses an aggregation rather than a window, so each task reduces a key to one row before the
shuffle, regardless of how many duplicates it has.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.grouping import TASK_ID, repartition_by_day
from stallbook.session import fits_broadcast


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `sort_cols`. Its nulls are not filled from other rows."""
    return _select_row_per_key(df, key_cols, sort_cols, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, unmodified, ordered by `sort_cols` with nulls first."""
    return _select_row_per_key(df, key_cols, sort_cols, F.max_by)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest source row per key into `target_df` and return the result."""
    latest_df = last_per_key(
        source_df.select(*dict.fromkeys([*target_df.columns, *sort_cols])),
        key_cols,
        sort_cols,
    )
    return target_df.join(latest_df, list(key_cols), "left_anti").unionByName(
        latest_df.select(*target_df.columns)
    )


def filter_non_stale_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Drop source rows older than their target row, and add `replaces` to flag those that match an existing key.

    Only the target's key and version columns are read. Nulls in `version_cols` sort first.
    """
    target_versions = target_df.select(
        *key_cols, F.struct(*version_cols).alias("stored_stamp")
    )
    is_matched = F.col("stored_stamp").isNotNull()
    non_stale_df = source_df.join(target_versions, list(key_cols), "left").filter(
        ~is_matched | (F.struct(*version_cols) >= F.col("stored_stamp"))
    )
    return non_stale_df.select(*source_df.columns, is_matched.alias("replaces"))


def apply_changes(
    target_df: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    rows_per_day: Mapping[date, int],
) -> DataFrame:
    """Upsert `changes` into `target_df`, clustering the result by date (the first key column).

    The target is read and shuffled once. If the changed keys cannot be broadcast, the shuffle uses
    `repartition_by_day`, which both co-locates equal keys and suits the write. Keys must be unique in `changes`.

    Args:
        rows_per_day: the combined row count per day of both DataFrames. Used only to size partitions.
    """
    if fits_broadcast(changed_keys := changes.select(*key_cols)) or not rows_per_day:
        return (
            target_df.join(changed_keys, list(key_cols), "left_anti")
            .unionByName(changes)
            .hint("rebalance", key_cols[0])
        )
    combined_df = target_df.withColumn("is_change", F.lit(False)).unionByName(
        changes.withColumn("is_change", F.lit(True))
    )
    key_has_change = F.first("is_change").over(
        Window.partitionBy(*key_cols, TASK_ID).orderBy(F.desc("is_change"))
    )
    flagged_df = repartition_by_day(combined_df, key_cols, rows_per_day).withColumn(
        "is_changed", key_has_change
    )
    return flagged_df.filter(F.col("is_change") == F.col("is_changed")).select(
        *target_df.columns
    )


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*sort_cols)).alias("winner")
    )
    return deduplicated_df.select(*key_cols, "winner.*").select(*df.columns)
