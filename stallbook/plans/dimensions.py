"""Plans that each load a single dimension table."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics.feed import build_seller_history
from stallbook.analytics.pricing import build_list_price_history
from stallbook.jobs.ingest import land_files
from stallbook.jobs.loading import (
    add_members_from_feed,
    add_members_from_files,
    upsert_listing,
)
from stallbook.jobs.setup import extend_calendar
from stallbook.operators.dimensions import CUSTOMER, PRODUCT, SELLER
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import (
    BRONZE_OBJECTS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ORDER_FEED,
    PRODUCT_FEED,
    SELLER_FEED,
)


def dim_seller_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new sellers from the order feed with their first-seen attributes and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_SELLER)
    add_members_from_feed(warehouse, read(spark, data_dir, ORDER_FEED), SELLER)
    return warehouse.read(DIM_SELLER)


DIM_SELLER_FIRST_SEEN_SQL = f"""
SELECT * FROM dim_seller
UNION ALL
SELECT seller_id, seller_name, seller_country, NULL
FROM {sql.batches_without("seller_id IS NULL")} ANTI JOIN dim_seller USING (seller_id)
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY batch_dt, feed_seq) = 1
"""


def dim_customer_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from the bronze files and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_CUSTOMER)
    land_files(warehouse, read(spark, data_dir, BRONZE_OBJECTS))
    add_members_from_files(warehouse, CUSTOMER)
    return warehouse.read(DIM_CUSTOMER)


DIM_CUSTOMER_FIRST_SEEN_SQL = f"""
WITH elements AS (SELECT *, {sql.json_fields(["customer_id"])} FROM {sql.FILE_ELEMENTS})
SELECT * FROM dim_customer
UNION ALL
SELECT customer_id, {sql.json_attribute("customer_email")}, {sql.json_attribute("customer_city")}, NULL
FROM elements ANTI JOIN dim_customer USING (customer_id)
WHERE object_id NOT IN (SELECT object_id FROM elements WHERE customer_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_dt, object_id, pos) = 1
"""


def dim_product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the order feed with a placeholder price and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_PRODUCT)
    add_members_from_feed(warehouse, read(spark, data_dir, ORDER_FEED), PRODUCT)
    return warehouse.read(DIM_PRODUCT)


DIM_PRODUCT_FIRST_SEEN_SQL = f"""
SELECT * FROM dim_product
UNION ALL
SELECT product_id, product_name, product_category, 0
FROM {sql.batches_without("product_id IS NULL")} ANTI JOIN dim_product USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_dt, feed_seq) = 1
"""


def seller_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the seller feed, inserting new sellers and filling placeholders, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_SELLER)
    return upsert_listing(warehouse, read(spark, data_dir, SELLER_FEED), DIM_SELLER)


SELLER_FEED_LOAD_SQL = """
SELECT seller_id, new_name AS name, new_country AS country, joined_date,
       CASE WHEN is_new THEN 'inserted'
            WHEN (name, country) IS DISTINCT FROM (new_name, new_country) THEN 'filled'
            ELSE 'kept' END AS outcome
FROM (
    SELECT seller_id, d.name, d.country, joined_date, d.seller_id IS NULL AS is_new,
           coalesce(nullif(d.name, 'unknown'), e.name, d.name) AS new_name,
           coalesce(nullif(d.country, 'unknown'), e.country, d.country) AS new_country
    FROM dim_seller d
    FULL JOIN (SELECT DISTINCT ON (seller_id) * FROM seller_feed WHERE seller_id IS NOT NULL
               ORDER BY pull_dt DESC, entry_seq DESC) e USING (seller_id))
"""


def product_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed, inserting new products and filling placeholders, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_PRODUCT)
    return upsert_listing(warehouse, read(spark, data_dir, PRODUCT_FEED), DIM_PRODUCT)


PRODUCT_FEED_LOAD_SQL = """
SELECT product_id, new_name AS name, new_category AS category, new_price AS base_price,
       CASE WHEN is_new THEN 'inserted'
            WHEN (name, category, base_price) IS DISTINCT FROM (new_name, new_category, new_price) THEN 'filled'
            ELSE 'kept' END AS outcome
FROM (
    SELECT product_id, d.name, d.category, d.base_price, d.product_id IS NULL AS is_new,
           coalesce(nullif(d.name, 'unknown'), e.name, d.name) AS new_name,
           coalesce(nullif(d.category, 'unknown'), e.category, d.category) AS new_category,
           coalesce(nullif(d.base_price, 0), e.base_price, d.base_price) AS new_price
    FROM dim_product d
    FULL JOIN (SELECT DISTINCT ON (product_id) * FROM product_feed WHERE product_id IS NOT NULL
               ORDER BY pull_dt DESC, entry_seq DESC) e USING (product_id))
"""


def calendar_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension over the full date range of stored and incoming orders."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    extend_calendar(
        warehouse, read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, ORDER_FEED)
    )
    return warehouse.read(DIM_DATE)


CALENDAR_DIMENSION_LOAD_SQL = """
SELECT dt, year(dt)::INT AS year, month(dt)::INT AS month, dayofweek(dt)::INT AS day_of_week
FROM (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
      FROM (SELECT dt FROM fact_orders UNION ALL SELECT dt FROM order_feed))
"""


def seller_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of seller names and countries, which the dimension does not retain."""
    return build_seller_history(read(spark, data_dir, ORDER_FEED))


SELLER_HISTORY_VERSIONS_SQL = """
WITH daily AS (
    SELECT DISTINCT ON (seller_id, batch_dt) seller_id, batch_dt, seller_name AS name, seller_country AS country
    FROM order_feed WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND seller_country IS NOT NULL
    ORDER BY feed_seq DESC
), changes AS (
    SELECT * FROM daily
    QUALIFY [name, country] IS DISTINCT FROM lag([name, country]) OVER (PARTITION BY seller_id ORDER BY batch_dt)
)
SELECT seller_id, (row_number() OVER w)::INT AS version_no, name, country,
       batch_dt AS valid_from, lead(batch_dt) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY seller_id ORDER BY batch_dt)
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list price history per product, with each version's effective dates and previous price."""
    return build_list_price_history(read(spark, data_dir, PRODUCT_FEED))


PRODUCT_PRICE_HISTORY_SQL = """
WITH changes AS (
    SELECT *, lag(base_price) OVER (PARTITION BY product_id ORDER BY pull_dt) AS previous_price
    FROM (SELECT DISTINCT ON (product_id, pull_dt) * FROM product_feed
          WHERE product_id IS NOT NULL AND base_price > 0 ORDER BY entry_seq DESC)
    QUALIFY base_price IS DISTINCT FROM previous_price
)
SELECT product_id, pull_dt AS valid_from, lead(pull_dt) OVER (PARTITION BY product_id ORDER BY pull_dt) AS valid_to,
       base_price AS list_price, previous_price
FROM changes
"""
