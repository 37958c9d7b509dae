"""Plans for the anomaly detection job and alternative detection rules."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics.drop_rules import (
    find_masked_drops,
    find_net_revenue_drops,
    find_segment_drops,
    find_inactive_days,
    find_weekday_drops,
)
from stallbook.days import DateRange, get_latest_day
from stallbook.jobs.anomalies import detect_additional_anomalies, detect_revenue_drops
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import ANOMALY_LOG, DIM_PRODUCT, DIM_SELLER, FACT_ORDERS


def revenue_anomalies_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seller revenue drops of 30% or more against the prior week, over the full history."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    detect_revenue_drops(warehouse, read(spark, data_dir, FACT_ORDERS))
    return warehouse.read(ANOMALY_LOG)


REVENUE_ANOMALIES_BACKFILL_SQL = f"""
SELECT seller_id, dt, 'revenue_drop' AS metric, drop_ratio AS value, 0.3::DOUBLE AS threshold
FROM {sql.revenue_drop_days()}
"""


def revenue_anomalies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly log after the daily job overwrites the revenue drops for the latest day."""
    warehouse = create_scratch_warehouse(spark, data_dir, ANOMALY_LOG)
    facts = read(spark, data_dir, FACT_ORDERS)
    if run_date := get_latest_day(facts):
        detect_revenue_drops(warehouse, facts, DateRange.of(run_date))
    return warehouse.read(ANOMALY_LOG)


REVENUE_ANOMALIES_DAILY_SQL = f"""
SELECT * FROM anomaly_log
WHERE (dt = (SELECT max(dt) FROM fact_orders) AND metric = 'revenue_drop') IS NOT TRUE
UNION ALL
{REVENUE_ANOMALIES_BACKFILL_SQL} WHERE dt = (SELECT max(dt) FROM fact_orders)
"""


def multi_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly log of revenue spikes and drops in order and buyer counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    detect_additional_anomalies(warehouse, read(spark, data_dir, FACT_ORDERS))
    return warehouse.read(ANOMALY_LOG)


MULTI_METRIC_ANOMALIES_SQL = f"""
WITH measures AS (
    SELECT seller_id, dt, unnest(['revenue_spike', 'order_drop', 'buyer_drop']) AS metric,
           unnest([sum(total_amount), count(*), count(DISTINCT customer_id)]) AS revenue
    FROM fact_orders WHERE seller_id IS NOT NULL GROUP BY seller_id, dt
), compared AS {sql.compare_to_prior_week("measures", "seller_id, metric")}
SELECT seller_id, dt, metric, drop_ratio AS value, 0.3::DOUBLE AS threshold FROM compared
WHERE metric <> 'revenue_spike' AND is_drop
UNION ALL
SELECT seller_id, dt, metric, -drop_ratio, 1.0 FROM compared
WHERE metric = 'revenue_spike' AND week_sum <> 0 AND (revenue * n_days - 2 * week_sum) * sign(week_sum) >= 0
"""


def segment_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue drops by product category, by seller country and for the shop overall."""
    return find_segment_drops(
        *(
            read(spark, data_dir, spec)
            for spec in (FACT_ORDERS, DIM_PRODUCT, DIM_SELLER)
        )
    )


SEGMENT_REVENUE_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT segment_type, segment, dt, sum(total_amount)::DECIMAL(28,2) AS revenue
    FROM (SELECT dt, total_amount, unnest(['category', 'country', 'shop']) AS segment_type,
                 unnest([coalesce(category, 'unknown'), coalesce(country, 'unknown'), 'all']) AS segment
          FROM fact_orders LEFT JOIN dim_product USING (product_id) LEFT JOIN dim_seller USING (seller_id))
    GROUP BY ALL
)
SELECT segment_type, segment, dt, revenue, baseline, drop_ratio
FROM {sql.compare_to_prior_week("days", "segment_type, segment")} WHERE is_drop
"""


def net_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drops in seller revenue net of cancellations and refunds, including those hidden in gross revenue."""
    return find_net_revenue_drops(read(spark, data_dir, FACT_ORDERS))


NET_REVENUE_ANOMALIES_SQL = f"""
WITH kept AS (
    SELECT seller_id, dt, if({sql.normalize_text("status")} IN ('cancelled', 'refunded'), 0, total_amount) AS total_amount
    FROM fact_orders WHERE fact_orders.total_amount IS NOT NULL
)
SELECT seller_id, dt, gross.revenue AS gross_revenue, net.revenue AS net_revenue, NOT gross.is_drop AS hidden,
       net.baseline, net.drop_ratio
FROM {sql.revenue_drop_days("kept")} net JOIN {sql.compare_to_prior_week()} gross USING (seller_id, dt)
"""


def weekday_adjusted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue drops against the same weekday in the previous eight weeks."""
    return find_weekday_drops(read(spark, data_dir, FACT_ORDERS))


WEEKDAY_ADJUSTED_ANOMALIES_SQL = f"""
WITH days AS (SELECT * FROM {sql.daily_seller_totals()} WHERE revenue IS NOT NULL), peers AS (
    SELECT d.seller_id, d.dt, d.revenue, count(*)::INT AS n_peers, list(p.revenue ORDER BY p.revenue) AS sorted
    FROM days d JOIN days p ON p.seller_id = d.seller_id AND d.dt - p.dt IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
), middles AS (
    SELECT *, sorted[(n_peers + 1) // 2] + sorted[n_peers // 2 + 1] AS week_sum, 2 AS n_days FROM peers
)
SELECT seller_id, dt, revenue, n_peers, baseline, drop_ratio FROM {sql.with_drop_metrics("middles")}
WHERE n_peers >= 4 AND baseline > 0 AND is_drop
"""


def anomaly_masked_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue drops against a baseline that excludes earlier drops."""
    return find_masked_drops(read(spark, data_dir, FACT_ORDERS))


def silent_seller_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no orders for sellers who had orders on at least five of the previous seven days."""
    return find_inactive_days(read(spark, data_dir, FACT_ORDERS))


SILENT_SELLER_DAYS_SQL = f"""
WITH days AS (SELECT * FROM {sql.daily_seller_totals()} WHERE seller_id IS NOT NULL)
SELECT seller_id, dt, count(*)::INT AS active_days, max(order_dt) AS last_order_dt, avg(revenue) AS baseline
FROM (SELECT seller_id, days.dt AS order_dt, revenue, days.dt + unnest([1, 2, 3, 4, 5, 6, 7]) AS dt FROM days)
ANTI JOIN days USING (seller_id, dt)
WHERE dt <= (SELECT max(dt) FROM fact_orders)
GROUP BY seller_id, dt HAVING count(*) >= 5
"""
