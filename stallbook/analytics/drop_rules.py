"""Variants of the revenue drop rule, each covering a case that the base rule misses."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.analytics.series import scan_days
from stallbook.analytics.star import with_category, with_country
from stallbook.functions.means import Mean, mean_parts
from stallbook.functions.money import total
from stallbook.functions.orders import is_cancelled_or_refunded
from stallbook.operators.anomalies import (
    DROP_PERCENT,
    LOOKBACK_DAYS,
    is_drop,
    lookback_window,
    revenue_days,
    expand_baseline,
    with_baseline,
)
from stallbook.operators.kpis import (
    SELLER_DAY_KEY,
    seller_days,
    seller_days_with_buyers,
)
from stallbook.operators.merge import union_by_name
from stallbook.schemas import EXACT_MEAN


class Metric(NamedTuple):
    """A daily seller measure, with the direction and percent deviation from baseline that count as an anomaly."""

    measure: str
    rises: bool
    percent: int


ADDITIONAL_METRICS = {
    "revenue_spike": Metric("revenue", rises=True, percent=100),
    "order_drop": Metric("n_orders", rises=False, percent=DROP_PERCENT),
    "buyer_drop": Metric("n_buyers", rises=False, percent=DROP_PERCENT),
}
WEEKDAY_LOOKBACK_WEEKS = 8
MIN_WEEKDAY_SAMPLES = 4
# A seller is regularly active if it had orders on at least this many of the previous seven days.
MIN_ACTIVE_DAYS = 5


def find_metric_anomalies(
    facts: DataFrame, metrics: Sequence[str] = tuple(ADDITIONAL_METRICS)
) -> DataFrame:
    """Return anomaly table rows for the selected `ADDITIONAL_METRICS`, all computed from the same daily aggregates."""
    daily = seller_days_with_buyers(facts)
    baselines = {
        name: mean_parts(ADDITIONAL_METRICS[name].measure, lookback_window())
        for name in metrics
    }

    def evaluate_metric(name: str) -> Column:
        metric = ADDITIONAL_METRICS[name]
        baseline = Mean.of(name)
        relative_change, meets_threshold = (
            (baseline.rise, baseline.rise_reaches)
            if metric.rises
            else (baseline.drop, baseline.drop_reaches)
        )
        return F.struct(
            F.lit(name).alias("metric"),
            relative_change(F.col(metric.measure)).alias("value"),
            F.lit(metric.percent / 100).alias("threshold"),
            meets_threshold(F.col(metric.measure), metric.percent).alias(
                "is_anomalous"
            ),
        )

    evaluated = daily.withColumns(baselines).select(
        *SELLER_DAY_KEY, F.inline(F.array(*map(evaluate_metric, metrics)))
    )
    return evaluated.filter("is_anomalous").drop("is_anomalous")


def find_segment_drops(
    facts: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Apply the drop rule to each product category, each seller country and the whole shop."""

    def aggregate_daily(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "dt").agg(total("revenue").alias("revenue"))

    def explode_segments(df: DataFrame, segments: str) -> DataFrame:
        return df.selectExpr(
            f"explode(map({segments})) AS (segment_type, segment)", "dt", "revenue"
        )

    orders = facts.filter(F.col("total_amount").isNotNull()).withColumnRenamed(
        "total_amount", "revenue"
    )
    parts = [
        explode_segments(
            with_category(aggregate_daily(orders, "product_id"), products),
            "'category', category",
        ),
        explode_segments(
            with_country(aggregate_daily(orders, "seller_id"), sellers),
            "'country', country, 'shop', 'all'",
        ),
    ]
    key = ["segment_type", "segment"]
    return expand_baseline(
        with_baseline(aggregate_daily(union_by_name(parts), *key), key).filter(
            is_drop()
        )
    ).drop("n_days")


def find_net_revenue_drops(facts: DataFrame) -> DataFrame:
    """Apply the drop rule to net revenue, which excludes cancelled and refunded orders.

    `hidden` marks drops missed by the base rule, which includes orders of every status.
    """
    net_amount = F.when(is_cancelled_or_refunded(), 0).otherwise(F.col("total_amount"))
    daily = (
        facts.dropna(subset=["seller_id", "total_amount"])
        .groupBy(*SELLER_DAY_KEY)
        .agg(
            total("total_amount").alias("gross_revenue"),
            total(net_amount).alias("revenue"),
        )
    )
    baselines = with_baseline(daily).withColumn(
        "gross_baseline", mean_parts("gross_revenue", lookback_window())
    )
    is_hidden = ~Mean.of("gross_baseline").drop_reaches(
        F.col("gross_revenue"), DROP_PERCENT
    )
    drops = (
        baselines.filter(is_drop())
        .withColumn("hidden", is_hidden)
        .drop("gross_baseline")
    )
    return (
        expand_baseline(drops)
        .drop("n_days")
        .withColumnRenamed("revenue", "net_revenue")
    )


def find_weekday_drops(facts: DataFrame) -> DataFrame:
    """Find drops against the median of the same weekday in prior weeks, to avoid alerts on weekly seasonality."""
    daily = revenue_days(facts).withColumn("weekday", F.weekday("dt"))
    samples = F.collect_list("revenue").over(
        lookback_window(["seller_id", "weekday"], 7 * WEEKDAY_LOOKBACK_WEEKS)
    )
    with_samples = daily.withColumn("peers", F.sort_array(samples)).withColumn(
        "n_peers", F.array_size("peers")
    )

    # The median is the mean of the two middle samples, which coincide when the sample count is odd.
    lower, upper = (
        F.get("peers", F.expr(f"int((n_peers - {offset}) div 2)")) for offset in (1, 0)
    )
    median = F.struct((lower + upper).alias("total"), F.lit(2).alias("count"))
    baselines = with_samples.select(
        *SELLER_DAY_KEY, "revenue", "n_peers", median.alias("baseline")
    )
    drops = baselines.filter(
        (F.col("n_peers") >= MIN_WEEKDAY_SAMPLES)
        & (Mean.of("baseline").total > 0)
        & is_drop()
    )
    return expand_baseline(drops).drop("n_days")


def find_masked_drops(facts: DataFrame) -> DataFrame:
    """Find drops against a baseline that excludes earlier drops, so that a sustained decline is not masked."""

    def evaluate_day(history: Column, day: Column) -> Column:
        def accumulate(acc: Column, prior_day: Column) -> Column:
            is_baseline_day = ~prior_day["is_drop"] & (
                F.datediff(day["dt"], prior_day["dt"]) <= LOOKBACK_DAYS
            )
            updated = F.struct(
                acc["total"] + prior_day["revenue"], acc["count"] + 1
            ).cast(EXACT_MEAN)
            return F.when(is_baseline_day, updated).otherwise(acc)

        def finish(acc: Column) -> Column:
            has_dropped = Mean(acc["total"], acc["count"]).drop_reaches(
                day["revenue"], DROP_PERCENT
            )
            return F.struct(day["dt"], day["revenue"], acc, has_dropped)

        return F.aggregate(
            history, F.struct(F.lit(0), F.lit(0)).cast(EXACT_MEAN), accumulate, finish
        )

    result_types = {"baseline": EXACT_MEAN, "is_drop": "boolean"}
    evaluated = scan_days(
        revenue_days(facts), evaluate_day, result_types, memory=LOOKBACK_DAYS
    )
    return expand_baseline(evaluated.filter("is_drop").drop("is_drop"))


def find_inactive_days(facts: DataFrame) -> DataFrame:
    """Find days on which a regularly active seller had no orders, which the drop rule cannot detect."""
    daily = seller_days(facts.filter(F.col("seller_id").isNotNull()))
    next_order_dt = F.lead("dt").over(Window.partitionBy("seller_id").orderBy("dt"))
    # After this many inactive days a seller cannot meet MIN_ACTIVE_DAYS, so gap filling can stop there.
    max_gap_days = LOOKBACK_DAYS - MIN_ACTIVE_DAYS + 1
    gaps = daily.withColumn(
        "n_silent", F.least(F.datediff(next_order_dt, "dt") - 1, F.lit(max_gap_days))
    )

    is_active = F.col("offset") == 0
    gap_filled = gaps.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "n_silent"))
    ).select(
        "seller_id",
        F.date_add("dt", F.col("offset")).alias("dt"),
        F.when(is_active, F.col("dt")).alias("order_dt"),
        F.when(is_active, F.col("revenue")).alias("revenue"),
    )
    activity = with_baseline(gap_filled).withColumns(
        {
            "active_days": F.count("order_dt").over(lookback_window()).cast("int"),
            "last_order_dt": F.max("order_dt").over(lookback_window()),
        }
    )
    is_in_range = F.col("dt") <= facts.agg(F.max("dt")).scalar()
    inactive = activity.filter(
        F.col("order_dt").isNull()
        & (F.col("active_days") >= MIN_ACTIVE_DAYS)
        & is_in_range
    )
    return inactive.select(
        *SELLER_DAY_KEY,
        "active_days",
        "last_order_dt",
        Mean.of("baseline").value.alias("baseline"),
    )
