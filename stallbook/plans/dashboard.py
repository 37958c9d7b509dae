"""Plans for the individual dashboard datasets and the full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs.publishing import read_dashboard, refresh_dashboard
from stallbook.operators import dashboard
from stallbook.operators.kpis import seller_days, with_kpis
from stallbook.operators.merge import union_by_name
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import ANOMALY_LOG, DIM_PRODUCT, FACT_ORDERS
from stallbook.sources.tables import create_empty_df

STACKED_COLUMNS = {
    "dataset": "string",
    "label": "string",
    "dt": "date",
    "value": "double",
}
# Expressions that map each published dataset to the label, dt and value columns of the stacked result.
STACK_EXPRESSIONS = {
    "tiles": [
        """stack(4, 'total', double(total_revenue), 'mean', avg_revenue, 'max', double(max_seller_day_revenue),
                    'sellers', double(n_sellers)) AS (label, value)"""
    ],
    "by_day": ["dt", "double(revenue) AS value"],
    "top_sellers": ["seller_id AS label", "double(revenue) AS value"],
    "top_products": ["product_name AS label", "double(revenue) AS value"],
    "seller_detail": ["seller_id AS label", "dt", "double(revenue) AS value"],
    "anomalies": ["vendeur AS label", "date AS dt", "value"],
    "explorer": ["vendeur AS label", "date AS dt", "double(revenue) AS value"],
}


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, mean and maximum seller-day revenue (numeric and euro-formatted) and the seller count."""
    return dashboard.tiles(seller_days(read(spark, data_dir, FACT_ORDERS)))


KPI_TILES_SQL = f"""
SELECT *, {sql.format_euros("total_revenue")} AS total_text, {sql.format_euros("avg_revenue")} AS avg_text,
       {sql.format_euros("max_seller_day_revenue")} AS max_text
FROM (SELECT coalesce(sum(revenue), 0)::DECIMAL(28,2) AS total_revenue, avg(revenue) AS avg_revenue,
             count(DISTINCT seller_id) AS n_sellers, max(revenue) AS max_seller_day_revenue
      FROM {sql.daily_seller_totals()} HAVING count(*) > 0)
"""


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per day."""
    return dashboard.daily_revenue(
        read(spark, data_dir, FACT_ORDERS).withColumnRenamed("total_amount", "revenue")
    )


REVENUE_BY_DAY_SQL = """
SELECT dt, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue FROM fact_orders GROUP BY dt
"""


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return dashboard.top_sellers_by_revenue(
        read(spark, data_dir, FACT_ORDERS).withColumnRenamed("total_amount", "revenue")
    )


TOP_SELLERS_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, seller_id))::INT AS place, *
FROM (SELECT seller_id, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue
      FROM fact_orders WHERE seller_id IS NOT NULL GROUP BY seller_id)
QUALIFY place <= 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    return dashboard.top_products_by_revenue(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, DIM_PRODUCT)
    )


TOP_PRODUCTS_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS FIRST, product_name NULLS LAST))::INT AS place, *
FROM (SELECT name AS product_name, sum(total_amount)::DECIMAL(28,2) AS revenue
      FROM fact_orders JOIN dim_product USING (product_id) GROUP BY name)
QUALIFY place <= 10
"""


def seller_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's first and last order dates and number of active days."""
    return dashboard.seller_filter_options(
        seller_days(read(spark, data_dir, FACT_ORDERS))
    )


SELLER_LIST_SQL = """
SELECT seller_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS n_days
FROM fact_orders GROUP BY seller_id
"""


def seller_detail(
    spark: SparkSession, data_dir: str, seller_id: str | None = None
) -> DataFrame:
    """Return one seller's daily revenue in date order, defaulting to the seller with the most orders."""
    facts = read(spark, data_dir, FACT_ORDERS)
    selected_seller_id = (
        dashboard.busiest_seller(facts) if seller_id is None else seller_id
    )
    return dashboard.seller_series(seller_days(facts), selected_seller_id)


SELLER_DETAIL_SQL = f"""
SELECT seller_id, dt, (row_number() OVER (ORDER BY dt))::INT AS point_no, revenue FROM {sql.daily_seller_totals()}
WHERE seller_id = (SELECT seller_id FROM fact_orders WHERE seller_id IS NOT NULL
                   GROUP BY seller_id ORDER BY count(*) DESC, seller_id LIMIT 1)
"""


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged anomalies with display column names, numbered by descending date."""
    return dashboard.anomaly_list(read(spark, data_dir, ANOMALY_LOG))


ANOMALY_FEED_SQL = """
SELECT row_number() OVER (ORDER BY dt DESC NULLS FIRST, seller_id NULLS LAST, metric NULLS LAST,
                                   value NULLS LAST, threshold NULLS LAST) AS line_no,
       seller_id AS vendeur, dt AS date, metric, value, threshold
FROM anomaly_log
"""


def seller_revenue_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all KPI rows with the dashboard's display column names."""
    return dashboard.explorer(
        with_kpis(seller_days(read(spark, data_dir, FACT_ORDERS)))
    )


SELLER_REVENUE_EXPLORER_SQL = f"""
SELECT seller_id AS vendeur, dt AS date, revenue, avg_7d, drop_flag FROM {sql.rolling_kpis()}
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven datasets and return the union of the published rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_dashboard(
        warehouse,
        *(
            read(spark, data_dir, spec)
            for spec in (FACT_ORDERS, DIM_PRODUCT, ANOMALY_LOG)
        ),
    )
    datasets = (
        df.selectExpr(*STACK_EXPRESSIONS[name]).withColumn("dataset", F.lit(name))
        for name, df in read_dashboard(warehouse).items()
    )
    return union_by_name([create_empty_df(spark, STACKED_COLUMNS), *datasets])


DASHBOARD_REFRESH_SQL = f"""
WITH days AS {sql.daily_seller_totals()}
SELECT * FROM (
    SELECT 'explorer' AS dataset, seller_id AS label, dt, revenue::DOUBLE AS value FROM days
    UNION ALL SELECT 'seller_detail', seller_id, dt, revenue FROM days WHERE seller_id IS NOT NULL
    UNION ALL SELECT 'tiles', unnest(['total', 'mean', 'max', 'sellers']), NULL,
                     unnest([total_revenue, avg_revenue, max_seller_day_revenue, n_sellers]) FROM ({KPI_TILES_SQL})
    UNION ALL SELECT 'by_day', NULL, dt, revenue FROM ({REVENUE_BY_DAY_SQL})
    UNION ALL SELECT 'top_sellers', seller_id, NULL, revenue FROM ({TOP_SELLERS_SQL})
    UNION ALL SELECT 'top_products', product_name, NULL, revenue FROM ({TOP_PRODUCTS_SQL})
    UNION ALL SELECT 'anomalies', seller_id, dt, value FROM anomaly_log
) WHERE EXISTS (SELECT 1 FROM fact_orders)
"""
