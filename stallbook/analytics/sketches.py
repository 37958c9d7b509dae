"""Approximate aggregations using fixed-size sketches that are built per task and merged losslessly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.analytics.star import with_category
from stallbook.days import DateRange
from stallbook.operators.skew import frequent_values
from stallbook.schemas import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per day.
HLL_PRECISION = 14
ACTIVITY_PERIODS = (1, 7, 28)

# A KLL sketch of this size has a rank error of about 0.03%.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

HEAVY_HITTER_SHARE = 0.003


def build_daily_customer_sketches(facts: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of distinct customers for each day that has facts."""
    # Hash the IDs first, because the sketch ignores empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return facts.groupBy("dt").agg(
        F.hll_sketch_agg(customer_hash, HLL_PRECISION).alias("sketch")
    )


def estimate_distinct_customers(sketches: DataFrame, period: DateRange) -> DataFrame:
    """Return a single row with the estimated number of distinct `customers` in a date range."""
    return sketches.filter(period.covers("dt")).agg(
        _estimate_distinct_count(F.col("sketch")).alias("customers")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over trailing 1-, 7- and 28-day windows for each day that has a sketch."""
    age = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVITY_PERIODS) - 1)))
    )
    estimates = exploded.groupBy(F.date_add("dt", age).alias("dt")).agg(
        F.bool_or(age == 0).alias("has_facts"),
        *(
            _estimate_distinct_count(F.when(age < n, F.col("sketch"))).alias(
                f"customers_{n}d"
            )
            for n in ACTIVITY_PERIODS
        ),
    )
    return estimates.filter("has_facts").drop("has_facts")


def estimate_amount_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the order amount per category and month."""
    amounts = facts.filter(F.col("total_amount").isNotNull()).select(
        "product_id", "dt", "total_amount"
    )
    # The sketch stores integer cents exactly, so every quantile is an observed amount.
    cents = (F.col("total_amount") * 100).cast("bigint")
    sketches = (
        with_category(amounts, products, keys_like=facts)
        .groupBy("category", F.trunc("dt", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_orders"),
            F.kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
    )

    def get_quantile(rank: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(18,0)"
            )
            / 100
        ).cast(MONEY)

    return sketches.withColumns(
        {name: get_quantile(rank) for name, rank in QUANTILES.items()}
    ).drop("sketch")


def find_heavy_hitters(
    facts: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the sellers and products estimated to have at least `min_share` of all orders, in a single pass."""
    key_types = ["seller", "product"]
    return frequent_values(
        facts, [F.col(f"{name}_id") for name in key_types], min_share
    ).select(
        F.lit(key_types)[F.col("place")].alias("key_type"),
        F.col("value").alias("entity_id"),
        F.col("count").alias("est_orders"),
        "n_total",
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
