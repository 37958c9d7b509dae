"""Data quality audits of the feed and the warehouse: missing, duplicate, incorrect and inconsistent records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import ALL_DAYS, DateRange, is_in_days, collect_distinct_days
from stallbook.functions.keys import any_null, normalise_key, null_column_names
from stallbook.functions.money import total
from stallbook.operators.anomalies import (
    LOOKBACK_DAYS,
    REVENUE_DROP,
    drop_ratio,
    revenue_drops,
)
from stallbook.operators.deliveries import filter_keyed_rows
from stallbook.operators.dimensions import Dimension
from stallbook.operators.kpis import SELLER_DAY_KEY
from stallbook.operators.merge import last_per_key, union_by_name
from stallbook.operators.payloads import decode_payloads
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    FACT_VALUE_COLUMNS,
    ORDER_KEY,
    WAREHOUSE_KEYS,
)
from stallbook.session import checkpoint

# Absolute tolerance when comparing a stored drop ratio with the recomputed value.
VALUE_TOLERANCE = 1e-9


def find_null_key_rows(feed: DataFrame) -> DataFrame:
    """Return feed rows with a null warehouse key, along with the names of the null columns."""
    invalid = feed.filter(any_null(WAREHOUSE_KEYS))
    return invalid.select(
        "feed_seq",
        "batch_dt",
        *ORDER_KEY,
        null_column_names(WAREHOUSE_KEYS).alias("null_columns")
    )


def find_duplicate_orders(feed: DataFrame) -> DataFrame:
    """Return duplicate order keys with their row, delivery and distinct version counts."""
    # Aggregate in stages to get the distinct counts without expanding the rows.
    deliveries = feed.groupBy(*ORDER_KEY, *FACT_VALUE_COLUMNS, *ARRIVAL_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    versions = deliveries.groupBy(*ORDER_KEY, *FACT_VALUE_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_deliveries"),
        F.min("batch_dt").alias("first_batch"),
        F.max("batch_dt").alias("last_batch"),
    )
    orders = versions.groupBy(*ORDER_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_versions"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    return orders.filter(F.col("n_rows") > 1)


def find_orphan_ids(
    facts: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return fact foreign keys (including null) missing from their dimension, with order counts and revenue."""

    def find_orphans(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
        referenced_ids = facts.groupBy(dimension.id_column).agg(
            F.count("*").alias("n_orders"),
            total("total_amount").alias("amount"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        missing = referenced_ids.join(dim_df, dimension.id_column, "left_anti")
        renamed = missing.withColumnRenamed(dimension.id_column, "missing_id")
        return renamed.select(F.lit(dimension.name).alias("dimension"), "*")

    return union_by_name(
        find_orphans(dimension, dim_df) for dimension, dim_df in dim_tables.items()
    )


def suggest_id_repairs(
    facts: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Suggest a dimension id for each orphan id with exactly one match, ignoring ASCII case and surrounding spaces."""
    dim_ids = union_by_name(
        dim_df.select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.id_column).alias("suggested_id"),
        )
        for dimension, dim_df in dim_tables.items()
    )
    candidates = dim_ids.groupBy(
        "dimension", normalise_key("suggested_id").alias("spelling")
    ).agg(F.min("suggested_id").alias("suggested_id"), F.count("*").alias("n_ids"))
    orphans = find_orphan_ids(facts, dim_tables).withColumn(
        "spelling", normalise_key("missing_id")
    )
    matched = orphans.join(
        candidates.filter(F.col("n_ids") == 1), ["dimension", "spelling"]
    )
    return matched.select(
        "dimension", "missing_id", "suggested_id", "n_orders", "amount"
    )


def audit_revenue_drop_log(
    log: DataFrame, facts: DataFrame, period: DateRange = ALL_DAYS
) -> DataFrame:
    """Return discrepancies between logged and recomputed revenue drops, including days on which a run logged nothing.

    A seller-day's `finding` is the first that applies: 'unfounded', 'missing', 'wrong_value' or 'repeated'.

    Args:
        period: the date range that should have been evaluated. An open start defaults to the first logged drop.
    """
    logged = log.filter((F.col("metric") == REVENUE_DROP) & period.covers("dt"))
    if period.first == date.min:
        period = DateRange(
            logged.agg(F.min("dt")).first()[0] or period.last, period.last
        )
    logged_stats = logged.groupBy(*SELLER_DAY_KEY).agg(
        F.count("*").alias("n_logged"),
        F.count("value").alias("n_values"),
        F.min("value").alias("least_logged"),
        F.max("value").alias("greatest_logged"),
    )
    recomputed = revenue_drops(
        facts.filter(period.with_lookback(LOOKBACK_DAYS).covers("dt"))
    ).filter(period.covers("dt"))
    expected = recomputed.select(*SELLER_DAY_KEY, drop_ratio().alias("true_value"))
    joined = logged_stats.join(expected, SELLER_DAY_KEY, "full")

    n_logged = F.zeroifnull("n_logged")
    true_value = F.col("true_value")
    max_error = F.greatest(
        F.col("greatest_logged") - true_value, true_value - F.col("least_logged")
    )
    finding = (
        F.when(true_value.isNull(), "unfounded")
        .when(n_logged == 0, "missing")
        .when(
            (F.col("n_values") < n_logged) | (max_error > VALUE_TOLERANCE),
            "wrong_value",
        )
        .when(n_logged > 1, "repeated")
    )
    findings = joined.select(
        *SELLER_DAY_KEY,
        finding.alias("finding"),
        n_logged.alias("n_logged"),
        "true_value"
    )
    return findings.filter(F.col("finding").isNotNull())


def reconcile_raw_with_facts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return orders that differ between the raw and fact tables, each with its `finding`.

    A fact row is expected to have a payload only if the raw table contains a batch for its date.
    """
    decoded = filter_keyed_rows(decode_payloads(raw, [*ORDER_KEY, "total_amount"]))
    payloads = checkpoint(
        decoded.groupBy(*ORDER_KEY, "total_amount").agg(
            F.count("*").alias("n_payloads")
        )
    )
    batch_days = collect_distinct_days(raw)
    relevant_facts = facts.filter(
        is_in_days("dt", batch_days + collect_distinct_days(payloads))
    )

    # Group by order key and amount first, so that no task has to hold all the amounts of one order.
    combined = union_by_name(
        [
            payloads,
            relevant_facts.select(
                *ORDER_KEY, "total_amount", F.lit(1).alias("n_facts")
            ),
        ]
    )
    amounts = combined.groupBy(*ORDER_KEY, "total_amount").agg(
        F.sum("n_payloads").alias("n_payloads"),
        (F.count("n_facts") > 0).alias("is_fact"),
    )
    orders = amounts.groupBy(*ORDER_KEY).agg(
        F.coalesce(F.sum("n_payloads"), F.lit(0)).alias("n_payloads"),
        F.bool_or("is_fact").alias("has_fact"),
        F.bool_or(F.col("is_fact") & F.col("n_payloads").isNotNull()).alias("agrees"),
        F.max(F.when(F.col("is_fact"), F.col("total_amount"))).alias("fact_amount"),
    )
    finding = (
        F.when(~F.col("has_fact"), "missing_in_fact")
        .when(
            F.col("n_payloads") == 0,
            F.when(is_in_days("dt", batch_days), "missing_in_raw"),
        )
        .when(~F.col("agrees"), "amount_differs")
    )
    findings = orders.select(
        *ORDER_KEY, finding.alias("finding"), "n_payloads", "fact_amount"
    )
    return findings.filter(F.col("finding").isNotNull())


def detect_attribute_drift(
    feed: DataFrame, dim_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return dimension attributes that differ from the latest feed value, with that value's delivery count."""

    def find_drift(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
        entity_id = F.col(dimension.id_column).alias("entity_id")
        attributes = list(dimension.from_order)
        fields = (
            F.col(field).alias(attribute)
            for attribute, field in dimension.from_order.items()
        )
        deliveries = feed.select(entity_id, *ARRIVAL_COLUMNS, *fields).distinct()
        feed_values = (
            deliveries.unpivot(
                ["entity_id", *ARRIVAL_COLUMNS], attributes, "attribute", "feed_value"
            )
            .dropna()
            .groupBy("entity_id", "attribute", "feed_value")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.max(F.struct(*ARRIVAL_COLUMNS)).alias("last_seen"),
            )
        )
        latest = last_per_key(feed_values, ["entity_id", "attribute"], ["last_seen"])
        stored = dim_df.select(entity_id, *attributes).unpivot(
            "entity_id", attributes, "attribute", "stored_value"
        )
        joined = stored.join(latest.drop("last_seen"), ["entity_id", "attribute"])
        mismatches = joined.filter(
            ~F.col("stored_value").eqNullSafe(F.col("feed_value"))
        )
        return mismatches.select(F.lit(dimension.name).alias("dimension"), "*")

    return union_by_name(
        find_drift(dimension, dim_df) for dimension, dim_df in dim_tables.items()
    )
