"""Micro-batch handlers that maintain metrics: seller KPIs, revenue drop alerts, category totals and batch health.

Each handler writes the micro-batch first and then recomputes the affected aggregates from the stored data, so
corrections need no special handling and a replayed micro-batch is never double-counted.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import is_in_days, expand_days
from stallbook.functions.keys import any_null
from stallbook.functions.money import total
from stallbook.jobs.kpis import store_seller_days
from stallbook.jobs.merges import (
    ScanBounds,
    compute_scan_bounds,
    insert_absent,
    replace_where,
    upsert,
)
from stallbook.operators.anomalies import (
    LOOKBACK_DAYS,
    revenue_drops_for_days,
    expand_baseline,
)
from stallbook.operators.deliveries import filter_keyed_rows
from stallbook.operators.kpis import seller_days
from stallbook.operators.skew import skew_join
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    ARRIVAL_FIELDS,
    DIM_PRODUCT,
    FACT_ORDERS,
    MONEY,
    MONEY_SUM,
    ORDER_KEY,
    UNKNOWN,
    WAREHOUSE_KEYS,
    TableSpec,
)
from stallbook.session import run_concurrently
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.loading import merge_facts, summarize_increment

TRAILING_DAYS = 7

ACTIVE_ALERTS = TableSpec(
    "standing_alerts",
    {
        "seller_id": "string",
        "dt": "date",
        "revenue": MONEY_SUM,
        "baseline": "double",
        "value": "double",
    },
    key=("seller_id", "dt"),
    day_column="dt",
)
CATEGORY_ORDERS = TableSpec(
    "category_orders",
    {
        "order_id": "string",
        "dt": "date",
        "category": "string",
        "total_amount": MONEY,
        **ARRIVAL_FIELDS,
    },
    key=ORDER_KEY,
    day_column="dt",
)
CATEGORY_TOTALS = TableSpec(
    "category_trailing_totals",
    {
        "category": "string",
        "end_dt": "date",
        "n_orders": "bigint",
        "revenue": MONEY_SUM,
    },
    key=("category", "end_dt"),
)
DELIVERY_COUNTS = TableSpec(
    "delivery_tallies",
    {
        "increment": "bigint",
        **ARRIVAL_FIELDS,
        "order_id": "string",
        "dt": "date",
        "n_rows": "bigint",
        "n_null_keys": "bigint",
    },
    key=("increment", "feed_seq"),
    day_column="batch_dt",
)
HEALTH_COUNTS = dict.fromkeys(
    ["n_rows", "n_copies", "n_null_keys", "n_duplicate_keys"], "bigint"
)
HEALTH_CHANGES = TableSpec(
    "batch_health_changes",
    {"increment": "bigint", "batch_dt": "date", **HEALTH_COUNTS},
    key=("increment", "batch_dt"),
    day_column="batch_dt",
)
BATCH_HEALTH = TableSpec(
    "batch_health",
    {"batch_dt": "date", **HEALTH_COUNTS, "loadable": "boolean"},
    ("batch_dt",),
)


def maintain_kpis(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Upsert deliveries into the fact table and refresh the KPI table, including its flags."""
    _update_kpis(warehouse, merge_facts(warehouse, increment, number))


def maintain_alerts(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Upsert deliveries into the fact table and create, update or clear the affected revenue drop alerts."""
    summary = summarize_increment(increment)
    _update_alerts(
        warehouse,
        merge_facts(warehouse, increment, number, summary),
        summary.extent.days,
    )


def maintain_kpis_and_alerts(
    warehouse: Warehouse, increment: DataFrame, number: int
) -> None:
    """Update KPIs and alerts from a single upsert. Two concurrent streams would conflict on the fact table."""
    summary = summarize_increment(increment)
    changed_days = merge_facts(warehouse, increment, number, summary)
    run_concurrently(
        warehouse.spark,
        lambda: _update_kpis(warehouse, changed_days),
        lambda: _update_alerts(warehouse, changed_days, summary.extent.days),
    )


def maintain_category_totals(
    warehouse: Warehouse, increment: DataFrame, number: int
) -> None:
    """Update each category's order count and revenue for the seven-day window ending on each `end_dt`."""
    deliveries_df = filter_keyed_rows(increment).select(
        *ORDER_KEY, *ARRIVAL_COLUMNS, "product_id", "product_category", "total_amount"
    )
    categories_df = warehouse.read(DIM_PRODUCT).select("product_id", "category")
    enriched_df = skew_join(
        deliveries_df, categories_df, ["product_id"], "left"
    ).withColumn("category", F.coalesce("category", "product_category", F.lit(UNKNOWN)))
    orders_table = warehouse.table(CATEGORY_ORDERS)
    end_days = expand_days(upsert(orders_table, enriched_df), after=TRAILING_DAYS - 1)
    is_affected = is_in_days("end_dt", end_days)
    totals_df = compute_trailing_totals(
        orders_table.read(expand_days(end_days, before=TRAILING_DAYS - 1))
    )
    replace_where(
        warehouse.table(CATEGORY_TOTALS), totals_df.filter(is_affected), is_affected
    )


def compute_trailing_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per category for each non-empty seven-day window, keyed by end date."""
    daily_df = orders_df.groupBy("category", "dt").agg(
        F.count("*").alias("n"), total("total_amount").alias("amount")
    )
    windows_df = daily_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
    )
    return windows_df.groupBy(
        "category", F.date_add("dt", F.col("offset")).alias("end_dt")
    ).agg(F.sum("n").alias("n_orders"), total("amount").alias("revenue"))


def monitor_quality(warehouse: Warehouse, increment: DataFrame, number: int) -> None:
    """Update the null-key and duplicate-key metrics for each batch date.

    Duplicates must be counted here, so counts are tagged with the micro-batch ID to distinguish a replay from a
    duplicate. Only the micro-batch's keys are re-aggregated, and the deltas are stored once under that ID.
    """
    counts_df = increment.groupBy(*ARRIVAL_COLUMNS, *ORDER_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(any_null(WAREHOUSE_KEYS)).alias("n_null_keys"),
    )
    counts_table = warehouse.table(DELIVERY_COUNTS)
    bounds = compute_scan_bounds(increment)
    insert_absent(
        counts_table, counts_df.withColumn("increment", F.lit(number)), bounds
    )

    join_key = F.struct("batch_dt", *ORDER_KEY).alias("key")
    affected_df = (
        counts_table.read(bounds.days)
        .select("*", join_key)
        .join(increment.select(join_key), "key", "left_semi")
    )
    changes_table = warehouse.table(HEALTH_CHANGES)
    insert_absent(
        changes_table,
        _compute_health_changes(affected_df, number),
        ScanBounds(bounds.days, F.col("increment") == number),
    )
    totals_df = (
        changes_table.read(bounds.days)
        .groupBy("batch_dt")
        .agg(*(F.sum(name).alias(name) for name in HEALTH_COUNTS))
    )
    health_df = totals_df.withColumn("loadable", F.col("n_null_keys") == 0)
    replace_where(
        warehouse.table(BATCH_HEALTH), health_df, is_in_days("batch_dt", bounds.days)
    )


def _update_kpis(warehouse: Warehouse, changed_days: Collection[date]) -> None:
    if changed_days:
        store_seller_days(
            warehouse,
            seller_days(warehouse.read(FACT_ORDERS, changed_days)),
            changed_days,
            restate_flags=True,
        )


def _update_alerts(
    warehouse: Warehouse, changed_days: Collection[date], batch_days: Collection[date]
) -> None:
    """Recompute alerts, but only for dates whose batch has been seen, so a few early orders do not trigger one."""
    alerts_table = warehouse.table(ACTIVE_ALERTS)
    days = {
        *batch_days,
        *expand_days(changed_days, after=LOOKBACK_DAYS).intersection(
            alerts_table.days()
        ),
    }
    drops_df = revenue_drops_for_days(
        warehouse.read(FACT_ORDERS, expand_days(days, before=LOOKBACK_DAYS)), days
    )
    alerts_table.replace_days(
        expand_baseline(drops_df).withColumnRenamed("drop_ratio", "value"), days
    )


def _compute_health_changes(counts_df: DataFrame, number: int) -> DataFrame:
    """Compute a micro-batch's `HEALTH_COUNTS` deltas per batch date from all stored counts for its keys."""
    is_new = F.col("increment") == number
    key_counts_df = counts_df.groupBy("batch_dt", *ORDER_KEY).agg(
        F.sum("n_rows").alias("rows"),
        F.sum(F.when(is_new, F.col("n_rows"))).alias("new_rows"),
        (
            F.count_distinct("feed_seq")
            - F.count_distinct(F.when(~is_new, F.col("feed_seq")))
        ).alias("new_deliveries"),
        F.sum(F.when(is_new, F.col("n_null_keys"))).alias("new_null_keys"),
    )
    return key_counts_df.groupBy("batch_dt").agg(
        F.lit(number).alias("increment"),
        F.sum("new_rows").alias("n_rows"),
        (F.sum("new_rows") - F.sum("new_deliveries")).alias("n_copies"),
        F.sum("new_null_keys").alias("n_null_keys"),
        F.count_if(
            (F.col("rows") > 1) & (F.col("rows") - F.col("new_rows") <= 1)
        ).alias("n_duplicate_keys"),
    )
