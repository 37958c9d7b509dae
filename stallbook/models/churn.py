"""Predict which active sellers will have no orders in the next four weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import days_before
from stallbook.models.logistic import fit_logistic_regression
from stallbook.operators.kpis import seller_days
from stallbook.session import checkpoint

# A seller is active if it has an order in the past period of this length, and churns if it has none in the next.
PERIOD_DAYS = 28
# Training examples are seller snapshots from this many days before the cutoff, so their labels are known by the cutoff.
TRAINING_OFFSET_DAYS = (PERIOD_DAYS, PERIOD_DAYS + 14)
FEATURES = ("idle_days", "log_missed_days", "log_active_days", "log_orders")


def churn_scores(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the churn `score` of each seller active at `cutoff`, with the `churned` label from later facts.

    Facts after `cutoff` do not affect any score.
    """
    snapshots = checkpoint(_build_snapshots(facts, cutoff))
    score = fit_logistic_regression(
        snapshots.filter(F.col("setback") > 0), "churned", FEATURES
    )
    current = snapshots.filter(F.col("setback") == 0)
    return current.select("seller_id", "recent_orders", "churned", score.alias("score"))


def _build_snapshots(facts: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for the sellers active at the cutoff and at each training offset (`setback`)."""
    daily = seller_days(facts.filter(F.col("seller_id").isNotNull()))
    with_offsets = daily.withColumn(
        "setback", F.explode(F.lit([0, *TRAINING_OFFSET_DAYS]))
    )
    age = days_before(cutoff) - F.col("setback")
    is_past = age >= 0
    is_recent = age.between(0, PERIOD_DAYS - 1)
    sellers = with_offsets.groupBy("seller_id", "setback").agg(
        F.sum(F.when(is_recent, F.col("n_orders"))).alias("recent_orders"),
        F.count_if(is_recent).alias("recent_days"),
        F.count_if(is_past).alias("past_days"),
        F.min(F.when(is_past, age)).alias("idle_days"),
        F.max(age).alias("tenure"),
        (F.count_if(age.between(-PERIOD_DAYS, -1)) == 0).alias("churned"),
    )
    # Inactivity is a stronger signal for a seller who used to sell daily. The extra week smooths very short histories.
    activity_rate = F.col("past_days") / (F.col("tenure") - F.col("idle_days") + 8)
    return sellers.filter(F.col("recent_days") > 0).withColumns(
        {
            "log_missed_days": F.log1p(F.col("idle_days") * activity_rate),
            "log_active_days": F.log("recent_days"),
            "log_orders": F.log("recent_orders"),
        }
    )
