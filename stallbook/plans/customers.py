"""Plans for customer and purchase analytics."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import customers
from stallbook.plans.common import read, read_texts
from stallbook.schemas import DIM_CUSTOMER, FACT_ORDERS, RAW_ORDERS


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for weekly cohorts of first-time buyers."""
    return customers.compute_cohort_retention(read(spark, data_dir, FACT_ORDERS))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH weeks AS (
    SELECT *, date_trunc('week', dt)::DATE AS week,
           date_trunc('week', min(dt) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM fact_orders WHERE customer_id IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, count(DISTINCT customer_id) AS n_customers,
       n_customers / max(n_customers) OVER (PARTITION BY cohort_week) AS retention,
       sum(total_amount)::DECIMAL(28,2) AS revenue
FROM weeks GROUP BY cohort_week, week
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read(spark, data_dir, FACT_ORDERS))


CUSTOMER_VALUE_SCORES_SQL = """
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT customer_id, ((SELECT max(dt) FROM fact_orders) - max(dt))::INT AS recency_days,
             count(*) AS n_orders, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS spend
      FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same customer on the same day, with their lift."""
    return customers.find_copurchased_products(read(spark, data_dir, FACT_ORDERS))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT customer_id, dt, product_id FROM fact_orders
          WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets,
       count(*) * (SELECT count(DISTINCT (customer_id, dt)) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.dt = b.dt AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 3
"""


def approx_similar_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller pairs by Jaccard similarity of their customers. Pruning is lossless, so the result is exact."""
    return customers.find_similar_sellers(read(spark, data_dir, FACT_ORDERS))


APPROX_SIMILAR_SELLERS_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS n
    FROM (SELECT DISTINCT seller_id, customer_id FROM fact_orders
          WHERE seller_id IS NOT NULL AND customer_id IS NOT NULL)
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.customer_id = b.customer_id AND a.seller_id < b.seller_id
GROUP BY a.seller_id, b.seller_id, a.n, b.n HAVING count(*) * 5 >= a.n + b.n - count(*)
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are linked, directly or transitively, by shared email addresses."""
    return customers.resolve_customer_identities(
        read(spark, data_dir, DIM_CUSTOMER), read_texts(spark, data_dir, RAW_ORDERS)
    )
