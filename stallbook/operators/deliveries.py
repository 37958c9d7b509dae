"""Compute the effect of the order feed's batches and deliveries on the fact table, without applying them.

A batch is all rows with the same `batch_dt`. A delivery is identified by `feed_seq`; rows sharing one are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.days import DateRange, is_in_days, collect_distinct_days
from stallbook.functions.keys import any_null, null_column_names
from stallbook.operators.merge import union_by_name
from stallbook.operators.ordering import with_previous_row, with_running_totals
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    FACT_VALUE_COLUMNS,
    MONEY_SUM,
    ORDER_KEY,
    WAREHOUSE_KEYS,
)

# Allowed lateness: a delivery is late if its batch date is more than this many days after its order date.
OPEN_DAYS = 7
ROUTES = ("keyless", "future", "late", "timely")


def filter_batches(feed: DataFrame, period: DateRange) -> DataFrame:
    """Return the deliveries whose `batch_dt` falls within `period`."""
    return feed.filter(period.covers("batch_dt"))


def filter_keyed_rows(feed: DataFrame) -> DataFrame:
    """Return the rows with both an order id and a date, which are required to load them as facts."""
    return feed.filter(~any_null(ORDER_KEY))


def keyless(feed: DataFrame) -> DataFrame:
    """Return the deduplicated rows with an incomplete order key, adding a `reason` that lists the null key columns."""
    reason = F.concat(F.lit("null "), null_column_names(ORDER_KEY))
    return feed.filter(any_null(ORDER_KEY)).distinct().withColumn("reason", reason)


def route() -> Column:
    """Classify a delivery as one of `ROUTES`. The result depends only on the row, not on processing time."""
    days_late = F.datediff("batch_dt", "dt")
    return (
        F.when(any_null(ORDER_KEY), "keyless")
        .when(days_late < 0, "future")
        .when(days_late > OPEN_DAYS, "late")
        .otherwise("timely")
    )


def batch_quality_stats(
    feed: DataFrame, required_cols: Sequence[str] = WAREHOUSE_KEYS
) -> DataFrame:
    """Return each batch's row count, count of rows with a null in `required_cols`, and maximum `feed_seq`."""
    return feed.groupBy("batch_dt").agg(
        F.count("*").alias("n_rows"),
        F.count_if(any_null(required_cols)).alias("n_bad"),
        F.max("feed_seq").alias("last_seq"),
    )


def batch_ledger(
    batch_stats: DataFrame, accepted_df: DataFrame, facts: DataFrame, n_facts: int
) -> DataFrame:
    """Count the keys each batch inserts and matches when the deliveries in `accepted_df` are applied in batch order.

    `facts` must include the stored facts for the delivered order dates; `n_facts` is the full table's row count.
    """
    keys = accepted_df.select(*ORDER_KEY, "batch_dt").distinct()
    joined_df = keys.join(
        facts.select(*ORDER_KEY, F.lit(True).alias("stored")), list(ORDER_KEY), "left"
    )
    first_batch = F.min("batch_dt").over(Window.partitionBy(*ORDER_KEY))
    merge_counts = (
        joined_df.withColumn(
            "is_new", F.col("stored").isNull() & (F.col("batch_dt") == first_batch)
        )
        .groupBy("batch_dt")
        .agg(
            F.count_if("is_new").alias("n_inserted"),
            F.count_if(~F.col("is_new")).alias("n_matched"),
        )
    )
    batches = (
        batch_stats.withColumn("committed", F.col("n_bad") == 0)
        .join(merge_counts, "batch_dt", "left")
        .fillna(0)
    )
    cumulative_df = with_running_totals(
        batches, {"growth": F.col("n_inserted")}, order=["batch_dt"]
    )
    return cumulative_df.select(
        *batches.columns, (F.col("growth") + n_facts).alias("facts_after")
    )


def with_previous_version(
    feed: DataFrame, facts: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return deduplicated keyed deliveries with their `value_cols` and a `previous` struct of the prior values.

    Prior values come from the order's preceding delivery, falling back to the stored fact. `previous` is null for
    new orders.
    """
    deliveries = (
        filter_keyed_rows(feed)
        .select(*ARRIVAL_COLUMNS, *ORDER_KEY, *value_cols)
        .distinct()
    )
    pruned_facts = facts.filter(is_in_days("dt", collect_distinct_days(feed))).select(
        *ORDER_KEY, *value_cols
    )
    stored_df = pruned_facts.join(
        filter_keyed_rows(feed).select(*ORDER_KEY).distinct(),
        list(ORDER_KEY),
        "left_semi",
    )
    # Stored facts have null arrival columns, so they sort before deliveries with the same key.
    versions = with_previous_row(
        union_by_name([deliveries, stored_df]),
        "previous",
        value_cols,
        ARRIVAL_COLUMNS,
        ORDER_KEY,
    )
    return versions.filter(F.col("feed_seq").isNotNull())


def change_log(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each delivery's `outcome` and `amount_delta` relative to the order's previous version."""
    outcome = (
        F.when(F.col("previous").isNull(), "insert")
        .when(F.col("previous") == F.struct(*FACT_VALUE_COLUMNS), "unchanged")
        .otherwise("update")
    )
    delta = F.coalesce("total_amount", F.lit(0)) - F.coalesce(
        "previous.total_amount", F.lit(0)
    )
    applied_df = with_previous_version(feed, facts, FACT_VALUE_COLUMNS).withColumns(
        {"outcome": outcome, "amount_delta": delta.cast(MONEY_SUM)}
    )
    quarantined_df = keyless(feed.select(*ARRIVAL_COLUMNS, *ORDER_KEY)).withColumn(
        "outcome", F.lit("quarantined")
    )
    return union_by_name([applied_df, quarantined_df]).select(
        "feed_seq", "batch_dt", *ORDER_KEY, "outcome", "amount_delta"
    )
