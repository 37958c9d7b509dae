"""Rank seller-days with unsupervised multivariate outlier detection.

Each signal is first standardised per seller, so that large and small sellers are comparable. The global
covariance of those z-scores then captures which combinations are normal: few orders with low revenue
is, many orders with low revenue is not. The score is the Mahalanobis distance under that covariance.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.orders import is_cancelled_or_refunded
from stallbook.operators.kpis import SELLER_DAY_KEY, seller_days_with_buyers
from stallbook.operators.ordering import with_running_totals
from stallbook.session import checkpoint

# Maps each signal name to its daily metric column.
SIGNALS = {
    "revenue": "revenue_in_orders",
    "orders": "n_orders",
    "buyers": "n_buyers",
    "refunds": "n_undone",
}
# Shrink each seller's variance towards a prior weighted as this many days, to stabilise short or flat histories.
PRIOR_DAYS = 5
PRIOR_VARIANCE = 0.25
# The distance that 0.1% of normal days exceed in four dimensions. Days beyond it are excluded from the second fit.
TRIM_DISTANCE = 4.3
# Added to the covariance diagonal, because orders and buyers are nearly collinear.
RIDGE = 0.05


def outlier_scores(facts: DataFrame) -> DataFrame:
    """Return every seller-day with its metrics, `score`, `main_signal` and rank (`place`), most anomalous first."""
    daily = seller_days_with_buyers(
        facts, n_undone=is_cancelled_or_refunded()
    ).withColumn("revenue", F.zeroifnull("revenue"))
    # Scale revenue by the seller's average order value, so one refund on a low-volume day counts only as one order.
    revenue = F.col("revenue").cast("double")
    seller_window = Window.partitionBy("seller_id")
    avg_order_value = F.sum(F.abs(revenue)).over(seller_window) / F.sum(
        "n_orders"
    ).over(seller_window)
    metrics = daily.withColumn(
        "revenue_in_orders", F.zeroifnull(F.try_divide(revenue, avg_order_value))
    )
    z_scores = checkpoint(
        metrics.withColumns(
            {f"z_{name}": _log_z_score(SIGNALS[name]) for name in SIGNALS}
        )
    )
    inliers = z_scores.filter(_fit_mahalanobis_distance(z_scores) <= TRIM_DISTANCE)
    scored = z_scores.select(
        *daily.columns,
        F.round(_fit_mahalanobis_distance(inliers), 6).alias("score"),
        _main_signal().alias("main_signal"),
    )
    return with_running_totals(
        scored, {"place": F.lit(1)}, [F.desc("score"), *SELLER_DAY_KEY]
    )


def _log_z_score(metric: str) -> Column:
    """Return a metric's per-seller z-score on the asinh scale, which is log-like but allows zero and negatives."""
    value = F.asinh(metric)
    seller_window = Window.partitionBy("seller_id")
    n_days = F.count("*").over(seller_window)
    variance = (
        F.var_pop(value).over(seller_window) * n_days + PRIOR_VARIANCE * PRIOR_DAYS
    ) / (n_days + PRIOR_DAYS)
    return (value - F.avg(value).over(seller_window)) / F.sqrt(variance)


def _fit_mahalanobis_distance(z_scores: DataFrame) -> Column:
    z_cols = [F.col(f"z_{name}") for name in SIGNALS]
    products = [a * b for a, b in product(z_cols, z_cols)]
    moments = z_scores.agg(*(F.zeroifnull(F.avg(term)) for term in products)).first()
    precision = np.linalg.inv(
        np.reshape(tuple(moments), (len(z_cols), len(z_cols)))
        + RIDGE * np.eye(len(z_cols))
    )
    return F.sqrt(
        sum(term * weight for term, weight in zip(products, precision.ravel().tolist()))
    )


def _main_signal() -> Column:
    """Return the signal with the largest absolute z-score and its direction, such as 'refunds high'."""

    def describe_signal(name: str) -> Column:
        z_score = F.col(f"z_{name}")
        text = F.when(z_score < 0, f"{name} low").otherwise(f"{name} high")
        return F.struct(F.round(F.abs(z_score), 6).alias("size"), text.alias("text"))

    return F.greatest(*map(describe_signal, SIGNALS))["text"]
