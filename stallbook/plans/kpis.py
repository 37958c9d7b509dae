"""Plans for the seller KPI table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.days import DateRange, collect_distinct_days, get_latest_day, shift
from stallbook.jobs.kpis import backfill_kpis, refresh_kpis, run_kpi_day
from stallbook.operators.deliveries import filter_keyed_rows
from stallbook.operators.merge import upsert
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    FACT_ORDERS,
    ORDER_FEED,
    ORDER_KEY,
    SELLER_KPIS,
)


def seller_kpis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each seller's daily revenue, rolling average and drop flag over the full history."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    backfill_kpis(warehouse, read(spark, data_dir, FACT_ORDERS))
    return warehouse.read(SELLER_KPIS)


SELLER_KPIS_BACKFILL_SQL = (
    f"SELECT seller_id, dt, revenue, avg_7d, drop_flag FROM {sql.rolling_kpis()}"
)


def seller_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the daily job adds for the latest day, after backfilling all earlier days."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts = read(spark, data_dir, FACT_ORDERS)
    if run_date := get_latest_day(facts):
        backfill_kpis(warehouse, facts, DateRange(last=shift(run_date, -1)))
        run_kpi_day(warehouse, facts, run_date)
    return warehouse.read(SELLER_KPIS, [run_date])


SELLER_KPIS_DAILY_SQL = (
    f"{SELLER_KPIS_BACKFILL_SQL} WHERE dt = (SELECT max(dt) FROM fact_orders)"
)


def seller_kpis_rerun_old_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the facts, rerun only the second-to-last day and return the KPI table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts = read(spark, data_dir, FACT_ORDERS)
    if last_day := get_latest_day(facts):
        backfill_kpis(warehouse, facts)
        merged_facts = upsert(
            facts,
            filter_keyed_rows(read(spark, data_dir, ORDER_FEED)),
            ORDER_KEY,
            ARRIVAL_COLUMNS,
        )
        run_kpi_day(warehouse, merged_facts, shift(last_day, -1))
    return warehouse.read(SELLER_KPIS)


SELLER_KPIS_RERUN_OLD_DAY_SQL = f"""
WITH mixed AS (
    SELECT seller_id, dt, revenue, drop_flag AS published_flag FROM {sql.rolling_kpis()}
    WHERE dt <> (SELECT max(dt) - 1 FROM fact_orders)
    UNION ALL
    SELECT seller_id, dt, revenue, NULL FROM {sql.daily_seller_totals(sql.merged_facts())}
    WHERE dt = (SELECT max(dt) - 1 FROM fact_orders)
)
SELECT seller_id, dt, revenue, avg_7d, coalesce(published_flag, drop_flag) AS drop_flag
FROM {sql.rolling_kpis("mixed")}
"""


def seller_kpis_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored KPIs with the feed's new, late and corrected orders and return the changed rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    facts = read(spark, data_dir, FACT_ORDERS)
    backfill_kpis(warehouse, facts)
    updates = filter_keyed_rows(read(spark, data_dir, ORDER_FEED))
    return refresh_kpis(
        warehouse,
        upsert(facts, updates, ORDER_KEY, ARRIVAL_COLUMNS),
        collect_distinct_days(updates),
    )


SELLER_KPIS_LATE_DATA_REFRESH_SQL = f"""
SELECT seller_id, dt,
       CASE WHEN o.dt IS NULL THEN 'insert' WHEN n.dt IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.revenue, n.avg_7d, n.drop_flag
FROM {sql.rolling_kpis()} o
FULL JOIN {sql.rolling_kpis(sql.daily_seller_totals(sql.merged_facts()))} n USING (seller_id, dt)
WHERE seller_id IS NOT NULL
  AND (o.revenue, o.drop_flag, o.rolling_n = 0, o.rolling_sum * n.rolling_n)
      IS DISTINCT FROM (n.revenue, n.drop_flag, n.rolling_n = 0, n.rolling_sum * o.rolling_n)
"""
