"""Shop-wide plans: the denormalized analyst export, the revenue cube and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import sketches
from stallbook.analytics.star import build_revenue_cube
from stallbook.jobs.publishing import (
    CUSTOMER_SKETCHES,
    WIDE_ORDERS,
    export_orders,
    refresh_customer_sketches,
)
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, FACT_ORDERS


def order_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one wide table partitioned by year and month, and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    star_dfs = (
        read(spark, data_dir, spec)
        for spec in (FACT_ORDERS, DIM_SELLER, DIM_CUSTOMER, DIM_PRODUCT)
    )
    export_orders(warehouse, *star_dfs)
    return warehouse.read(WIDE_ORDERS)


ORDER_WIDE_EXPORT_SQL = f"""
SELECT {sql.FACT_COLUMNS}, s.name AS seller_name, country AS seller_country, city AS customer_city,
       p.name AS product_name, category AS product_category, year(dt)::INT AS year, month(dt)::INT AS month
FROM fact_orders LEFT JOIN dim_seller s USING (seller_id) LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product p USING (product_id)
"""


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by month, seller country and product category, with all subtotals."""
    return build_revenue_cube(
        *(
            read(spark, data_dir, spec)
            for spec in (FACT_ORDERS, DIM_SELLER, DIM_PRODUCT)
        )
    )


STAR_REVENUE_CUBE_SQL = """
SELECT month_start, country, category, count(*) AS n_orders, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(28,2) AS revenue, count(DISTINCT customer_id) AS n_customers
FROM (SELECT date_trunc('month', dt)::DATE AS month_start, coalesce(country, 'unknown') AS country,
             coalesce(category, 'unknown') AS category, quantity, total_amount, customer_id
      FROM fact_orders LEFT JOIN dim_seller USING (seller_id) LEFT JOIN dim_product USING (product_id))
GROUP BY CUBE (month_start, country, category) HAVING count(*) > 0
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active customers from stored daily sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_customer_sketches(warehouse, read(spark, data_dir, FACT_ORDERS))
    return sketches.estimate_active_customers(warehouse.read(CUSTOMER_SKETCHES))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount quantiles per category and month."""
    return sketches.estimate_amount_quantiles(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, DIM_PRODUCT)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: sellers and products with a large share of all orders."""
    return sketches.find_heavy_hitters(read(spark, data_dir, FACT_ORDERS))
