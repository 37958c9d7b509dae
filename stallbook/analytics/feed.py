"""Order arrival lag and change history, computed from the feed because the warehouse keeps no history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.days import DateRange, days_before
from stallbook.functions.keys import normalise_key
from stallbook.functions.money import ratio, total, sum_or_zero
from stallbook.operators.deliveries import (
    OPEN_DAYS,
    filter_keyed_rows,
    with_previous_version,
)
from stallbook.operators.merge import first_per_key, last_per_key, union_by_name
from stallbook.schemas import ARRIVAL_COLUMNS, ORDER_KEY
from stallbook.session import materialize_as_parquet


def aggregate_first_arrivals(feed: DataFrame) -> DataFrame:
    """Aggregate order counts and amounts by order date and `lag_days`, the delay of each order's first delivery."""
    first = first_per_key(
        filter_keyed_rows(feed).select(*ORDER_KEY, *ARRIVAL_COLUMNS, "total_amount"),
        ORDER_KEY,
        ARRIVAL_COLUMNS,
    )
    return first.groupBy("dt", F.datediff("batch_dt", "dt").alias("lag_days")).agg(
        F.count("*").alias("n_orders"), total("total_amount").alias("amount")
    )


def compute_lateness_profile(feed: DataFrame) -> DataFrame:
    """Compute the distribution of first-arrival lag per order date, with the cumulative share of orders received."""
    day_window = Window.partitionBy("dt")
    n_arrived = F.sum("n_orders").over(day_window.orderBy("lag_days"))
    return aggregate_first_arrivals(feed).withColumn(
        "arrived_share", n_arrived / F.sum("n_orders").over(day_window)
    )


def estimate_open_day_revenue(feed: DataFrame, batch_range: DateRange) -> DataFrame:
    """Return revenue to date and estimated final revenue for each order date that is still open to late arrivals.

    An order's arrival date comes from its first delivery and its amount from its latest. Until at least one day has
    closed, `usual_share` (the expected share of orders received) and the estimate are null.

    Args:
        batch_range: the batch dates covered by the feed. Earlier order dates are incomplete and are excluded.
    """
    orders = (
        filter_keyed_rows(
            feed.filter(batch_range.covers("dt") & batch_range.covers("batch_dt"))
        )
        .groupBy(*ORDER_KEY)
        .agg(
            F.min("batch_dt").alias("first_batch"),
            F.max_by("total_amount", F.struct(*ARRIVAL_COLUMNS)).alias("amount"),
        )
    )
    lag = F.greatest(F.datediff("first_batch", "dt"), F.lit(0)).alias("lag_days")
    arrivals = orders.groupBy(
        "dt", days_before(batch_range.last).alias("age_days"), lag
    ).agg(F.count("*").alias("n_orders"), total("amount").alias("amount"))
    arrivals = materialize_as_parquet(arrivals)
    actuals = (
        arrivals.filter(F.col("age_days") < OPEN_DAYS)
        .groupBy("dt", "age_days")
        .agg(
            F.sum("n_orders").alias("n_orders"), sum_or_zero("amount").alias("revenue")
        )
    )
    estimates = actuals.join(
        _estimate_completion_factors(arrivals), "age_days", "left"
    ).select(*actuals.columns, "usual_share")
    return estimates.withColumn(
        "expected_revenue", F.try_divide("revenue", "usual_share")
    )


def _estimate_completion_factors(arrivals: DataFrame) -> DataFrame:
    """Estimate `usual_share`, the share of a day's eventual orders (at any lag) received by each `age_days`.

    Uses the chain-ladder method: each age-to-age factor is estimated from the days old enough to have reached that
    age, and the remaining factors are multiplied. The unpartitioned windows hold only one row per age.
    """
    first_seen = arrivals.selectExpr(
        "lag_days AS age_days", "n_orders AS n_new", "0 AS n_last_seen"
    )
    events = union_by_name(
        [
            first_seen,
            arrivals.selectExpr("age_days", "0 AS n_new", "n_orders AS n_last_seen"),
        ]
    )
    counts_by_age = events.groupBy("age_days").agg(
        *(F.sum(name).alias(name) for name in ("n_new", "n_last_seen"))
    )
    earlier_ages = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, -1)
    later_ages = Window.orderBy(F.desc("age_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = F.sum(F.col("n_new") - F.col("n_last_seen")).over(earlier_ages)
    factors = counts_by_age.withColumn("step", n_before / (n_before + F.col("n_new")))
    completion_factor = F.when(
        F.max("age_days").over(later_ages) >= OPEN_DAYS,
        F.product("step").over(later_ages),
    )
    return factors.select("age_days", completion_factor.alias("usual_share"))


def compute_status_transitions(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the count, total amount and mean days since the order date for each status transition.

    Statuses are compared ignoring ASCII case and surrounding spaces. Null is treated as a distinct status.
    """
    versions = with_previous_version(feed, facts, ["status", "total_amount"]).filter(
        F.col("previous").isNotNull()
    )
    transitions = versions.withColumns(
        {
            "from_status": normalise_key("previous.status"),
            "to_status": normalise_key("status"),
        }
    )
    return (
        transitions.filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("n_changes"),
            total("total_amount").alias("amount"),
            ratio(F.sum(F.datediff("batch_dt", "dt")), F.count("*")).alias(
                "mean_days_after_order"
            ),
        )
    )


def build_seller_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of seller names and countries by batch date. `valid_to` is exclusive."""
    state = F.struct(
        F.col("seller_name").alias("name"), F.col("seller_country").alias("country")
    )
    complete_rows = feed.dropna(subset=["seller_id", "seller_name", "seller_country"])
    daily = last_per_key(
        complete_rows.select("seller_id", *ARRIVAL_COLUMNS, state.alias("state")),
        ["seller_id", "batch_dt"],
        ["feed_seq"],
    )
    seller_window = Window.partitionBy("seller_id").orderBy("batch_dt")
    changes = daily.withColumn(
        "is_new", ~F.lag("state").over(seller_window).eqNullSafe(F.col("state"))
    ).filter("is_new")
    return changes.select(
        "seller_id",
        F.row_number().over(seller_window).alias("version_no"),
        "state.*",
        F.col("batch_dt").alias("valid_from"),
        F.lead("batch_dt").over(seller_window).alias("valid_to"),
    )
