"""Plans that analyse revenue drops and evaluate the detection rule."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import drop_reports
from stallbook.analytics.incidents import assign_drops_to_incidents, summarise_incidents
from stallbook.plans import sql
from stallbook.plans.common import read
from stallbook.schemas import DIM_PRODUCT, DIM_SELLER, FACT_ORDERS, ORDER_FEED


def seller_lookback_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prior-week baseline and drop ratio for each seller-day."""
    return drop_reports.compute_baselines(read(spark, data_dir, FACT_ORDERS))


SELLER_LOOKBACK_BASELINE_SQL = f"""
SELECT seller_id, dt, revenue, n_days, baseline, drop_ratio
FROM {sql.compare_to_prior_week()} WHERE seller_id IS NOT NULL
"""


def drop_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily agreements and disagreements between the KPI drop flag and the anomaly rule."""
    return drop_reports.compute_rule_agreement(read(spark, data_dir, FACT_ORDERS))


DROP_RULE_COMPARISON_SQL = f"""
SELECT dt, count(*) FILTER (drop_flag AND is_drop) AS n_both,
       count(*) FILTER (drop_flag AND NOT is_drop) AS n_flag_only,
       count(*) FILTER (NOT drop_flag AND is_drop) AS n_anomaly_only,
       count(*) FILTER (NOT drop_flag AND NOT is_drop) AS n_neither
FROM {sql.compare_to_prior_week(sql.rolling_kpis())} WHERE seller_id IS NOT NULL GROUP BY dt
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each seller's anomalies on consecutive days into episodes with their revenue shortfall."""
    return drop_reports.find_anomaly_episodes(read(spark, data_dir, FACT_ORDERS))


ANOMALY_EPISODES_SQL = f"""
SELECT seller_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*)::INT AS n_days,
       max(drop_ratio) AS worst_drop, sum(baseline - revenue) AS shortfall
FROM (SELECT *, dt - (row_number() OVER (PARTITION BY seller_id ORDER BY dt))::INT AS run FROM {sql.revenue_drop_days()})
GROUP BY seller_id, run
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the rule would raise for each combination of three lookback windows and four thresholds."""
    return drop_reports.sweep_thresholds(read(spark, data_dir, FACT_ORDERS))


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH days AS (SELECT * FROM {sql.daily_seller_totals()} WHERE revenue IS NOT NULL), baselines AS (
    SELECT lookback_days, d.seller_id, d.dt, d.revenue, sum(p.revenue) AS s, count(*) AS n
    FROM (SELECT *, unnest([7, 14, 28]) AS lookback_days FROM days) d
    JOIN days p ON p.seller_id = d.seller_id AND d.dt - p.dt BETWEEN 1 AND lookback_days
    GROUP BY ALL HAVING s <> 0
), verdicts AS (
    SELECT *, (s - revenue * n) * 100 * sign(s) >= threshold_pct * abs(s) AS is_drop
    FROM (SELECT lookback_days, unnest([20, 30, 50, 70]) AS threshold_pct
          FROM (SELECT unnest([7, 14, 28]) AS lookback_days))
    LEFT JOIN baselines USING (lookback_days)
)
SELECT lookback_days, threshold_pct, count(s) AS n_judged, count(*) FILTER (is_drop) AS n_anomalies,
       count(DISTINCT seller_id) FILTER (is_drop) AS n_sellers
FROM verdicts GROUP BY ALL
"""


def anomaly_product_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue loss for each anomaly."""
    return drop_reports.rank_product_losses(read(spark, data_dir, FACT_ORDERS))


ANOMALY_PRODUCT_ATTRIBUTION_SQL = f"""
SELECT seller_id, dt,
       (row_number() OVER (PARTITION BY seller_id, dt ORDER BY scaled DESC, product_id NULLS LAST))::INT AS place,
       product_id, scaled::DOUBLE / n_days AS loss
FROM (SELECT a.seller_id, a.dt, n_days, product_id,
             sum(CASE WHEN f.dt = a.dt THEN -n_days ELSE 1 END * total_amount::DECIMAL(28,2)) AS scaled
      FROM {sql.revenue_drop_days()} a JOIN fact_orders f ON f.seller_id = a.seller_id AND a.dt - f.dt BETWEEN 0 AND 7
      GROUP BY ALL HAVING scaled > 0)
QUALIFY place <= 3
"""


def anomalies_late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies that late-arriving orders would withdraw, revise or newly raise."""
    return drop_reports.preview_restatements(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, ORDER_FEED)
    )


ANOMALIES_LATE_DATA_RESTATEMENT_SQL = f"""
SELECT seller_id, dt,
       CASE WHEN o.dt IS NULL THEN 'raised' WHEN n.dt IS NULL THEN 'withdrawn' ELSE 'revised' END AS change_type,
       o.drop_ratio AS old_value, n.drop_ratio AS new_value
FROM {sql.revenue_drop_days()} o FULL JOIN {sql.revenue_drop_days(sql.merged_facts())} n USING (seller_id, dt)
WHERE dt <= (SELECT max(dt) FROM fact_orders)
  AND (o.revenue * o.n_days * n.week_sum = n.revenue * n.n_days * o.week_sum) IS NOT TRUE
"""


def anomaly_incident_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group simultaneous drops across many sellers into country, category, product or shop-wide incidents."""
    return summarise_incidents(anomaly_incident_members(spark, data_dir))


def anomaly_incident_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue drop with its incident, if any. Unassigned drops need seller-level investigation."""
    return assign_drops_to_incidents(
        *(
            read(spark, data_dir, spec)
            for spec in (FACT_ORDERS, DIM_SELLER, DIM_PRODUCT)
        )
    )
