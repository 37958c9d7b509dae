"""Skew-resistant row numbers, running totals and lag for groups of any size.

A window function processes each group in a single task. That is fine for a seller's daily rows, which are bounded
by the calendar, but not for all sellers, a whole batch, or one order duplicated a billion times. These operators
split the rows into range partitions (slices) of similar size, apply the window within each slice, and propagate
one carry-over value across each slice boundary that a group spans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.session import checkpoint, get_shuffle_partitions

SLICE_ID = "_slice"
GROUP = "_group"
CARRY = "_carry"
TIEBREAKER = "_copy"

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: SortOrder,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named non-null expression in `values`."""
    sliced, boundary_df = _range_partition(df, order, group_cols)
    subtotals = boundary_df.groupBy(GROUP, SLICE_ID).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    prior_slices = (
        Window.partitionBy(GROUP)
        .orderBy(SLICE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(*(F.sum(name).over(prior_slices).alias(name) for name in values))
    carries = subtotals.select(
        GROUP,
        SLICE_ID,
        F.when(F.count("*").over(prior_slices) > 0, offsets).alias(CARRY),
    )

    running_window = (
        Window.partitionBy(GROUP, SLICE_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = sliced.withColumns(
        {name: F.sum(value).over(running_window) for name, value in values.items()}
    )
    return _apply_carries(
        partial_df,
        carries,
        {name: F.col(name) + F.zeroifnull(F.col(CARRY)[name]) for name in values},
    )


def with_row_number(
    df: DataFrame, output_col: str, order: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. Duplicate rows get consecutive numbers."""
    unique_df = with_tiebreaker(df, df.columns)
    return with_running_totals(
        unique_df, {output_col: F.lit(1)}, [*order, TIEBREAKER], group_cols
    ).drop(TIEBREAKER)


def with_previous_row(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    order: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add a struct of the previous row's `columns`; null on a group's first row. `order` must have no ties."""
    sliced, boundary_df = _range_partition(df, order, group_cols)
    values = F.struct(*columns)
    last_rows = boundary_df.groupBy(GROUP, SLICE_ID).agg(
        F.max_by(values, F.struct(*order)).alias(CARRY)
    )
    carries = last_rows.withColumn(
        CARRY, F.lag(CARRY).over(Window.partitionBy(GROUP).orderBy(SLICE_ID))
    )

    partial_df = sliced.withColumn(
        output_col,
        F.lag(values).over(Window.partitionBy(GROUP, SLICE_ID).orderBy(*order)),
    )
    return _apply_carries(
        partial_df, carries, {output_col: F.coalesce(output_col, CARRY)}
    )


def top_rows(df: DataFrame, sort_keys: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows by ascending `sort_keys`, nulls first, with a 1-based rank in `place`."""
    keyed = df.select(
        F.struct(*sort_keys).alias("sort_key"), F.struct(*df.columns).alias("row")
    )
    top_n = keyed.orderBy("sort_key").limit(limit)
    collected = top_n.agg(
        F.sort_array(F.collect_list(F.struct("sort_key", "row"))).alias("entries")
    )
    numbered = collected.select(F.posexplode("entries.row").alias("index", "row"))
    return numbered.select((F.col("index") + 1).alias("place"), "row.*")


def top_rows_per_group(
    df: DataFrame, order: SortOrder, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so a large group shuffles only `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_tiebreaker(df: DataFrame, identity_cols: Sequence[str]) -> DataFrame:
    """Add a unique `TIEBREAKER` column so that range partitioning can split a run of duplicate rows.

    Rows that match on `identity_cols` must be exact duplicates. Sorting by those columns keeps the generated ids
    deterministic across task retries.
    """
    return df.sortWithinPartitions(*identity_cols).withColumn(
        TIEBREAKER, F.monotonically_increasing_id()
    )


def _range_partition(
    df: DataFrame, order: SortOrder, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with one slice per partition, and the rows of only those groups that reach the end of a slice.

    Range boundaries are sampled, so a checkpoint keeps them consistent between the two DataFrames.
    """
    partitioned = df.repartitionByRange(*group_cols, *order)
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    sliced = boundary_df = checkpoint(
        partitioned.withColumns({GROUP: group_key, SLICE_ID: F.spark_partition_id()})
    )
    if group_cols:
        last_group_per_slice = sliced.groupBy(SLICE_ID).agg(F.max(GROUP).alias(GROUP))
        boundary_df = sliced.join(
            F.broadcast(last_group_per_slice.select(GROUP)), GROUP, "left_semi"
        )
    return (
        sliced.repartitionById(
            get_shuffle_partitions(df.sparkSession), F.col(SLICE_ID)
        ),
        boundary_df,
    )


def _apply_carries(
    partial_df: DataFrame, carries: DataFrame, merge_exprs: dict[str, Column]
) -> DataFrame:
    """Merge carry-over values into per-slice results. At most one group spans a boundary, so broadcasting is safe."""
    non_null_carries = F.broadcast(carries.filter(F.col(CARRY).isNotNull()))
    return (
        partial_df.join(non_null_carries, [GROUP, SLICE_ID], "left")
        .withColumns(merge_exprs)
        .drop(GROUP, SLICE_ID, CARRY)
    )
