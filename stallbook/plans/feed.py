"""Plans that analyse arrival lag and status changes in the order feed."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics.feed import (
    compute_lateness_profile,
    estimate_open_day_revenue,
    compute_status_transitions,
)
from stallbook.days import ALL_DAYS, DateRange, collect_distinct_days
from stallbook.plans import sql
from stallbook.plans.common import read
from stallbook.schemas import FACT_ORDERS, ORDER_FEED


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival lag distribution per order date, which shows when a day's KPIs become reliable."""
    return compute_lateness_profile(read(spark, data_dir, ORDER_FEED))


FEED_LATENESS_PROFILE_SQL = f"""
SELECT *, sum(n_orders) OVER (PARTITION BY dt ORDER BY lag_days) / sum(n_orders) OVER (PARTITION BY dt)
              AS arrived_share
FROM (SELECT dt, (batch_dt - dt)::INT AS lag_days, count(*) AS n_orders, sum(total_amount)::DECIMAL(28,2) AS amount
      FROM (SELECT DISTINCT ON (order_id, dt) * FROM {sql.KEYED_FEED} ORDER BY batch_dt, feed_seq) GROUP BY ALL)
"""


def open_day_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the last week's daily revenue including late-arriving orders, so lag is not mistaken for a drop."""
    feed = read(spark, data_dir, ORDER_FEED)
    batch_dates = collect_distinct_days(feed, "batch_dt")
    return estimate_open_day_revenue(
        feed, DateRange(batch_dates[0], batch_dates[-1]) if batch_dates else ALL_DAYS
    )


OPEN_DAY_REVENUE_ESTIMATE_SQL = """
WITH orders AS (
    SELECT dt, ((SELECT max(batch_dt) FROM order_feed) - dt)::INT AS age_days, min(batch_dt) - dt AS lag_days,
           last(total_amount ORDER BY batch_dt, feed_seq) AS amount
    FROM order_feed WHERE order_id IS NOT NULL AND dt >= (SELECT min(batch_dt) FROM order_feed) GROUP BY order_id, dt
), steps AS (
    SELECT lag, count(*) FILTER (lag_days < lag) / count(*) AS step
    FROM (SELECT DISTINCT lag_days AS lag FROM orders) JOIN orders ON lag BETWEEN lag_days AND age_days GROUP BY lag
), so_far AS (
    SELECT dt, age_days, count(*) AS n_orders, coalesce(sum(amount), 0)::DECIMAL(28,2) AS revenue
    FROM orders WHERE age_days BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT *, revenue / nullif(usual_share, 0) AS expected_revenue
FROM (SELECT *, CASE WHEN (SELECT max(age_days) FROM orders) >= 7
                     THEN coalesce((SELECT product(step) FROM steps WHERE lag > so_far.age_days), 1) END AS usual_share
      FROM so_far)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, affected revenue and mean lag of each order status transition in the feed."""
    return compute_status_transitions(
        read(spark, data_dir, ORDER_FEED), read(spark, data_dir, FACT_ORDERS)
    )


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH moves AS (
    SELECT *, {sql.normalize_text("status")} AS to_status, {sql.normalize_text("lag(status) OVER w")} AS from_status
    FROM (SELECT DISTINCT feed_seq, batch_dt, {sql.FACT_COLUMNS} FROM {sql.KEYED_FEED}
          UNION ALL SELECT NULL, NULL, {sql.FACT_COLUMNS} FROM fact_orders)
    WINDOW w AS (PARTITION BY order_id, dt ORDER BY batch_dt NULLS FIRST, feed_seq)
    QUALIFY row_number() OVER w > 1
)
SELECT from_status, to_status, count(*) AS n_changes, sum(total_amount)::DECIMAL(28,2) AS amount,
       avg(batch_dt - dt) AS mean_days_after_order
FROM moves WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""
