"""Plans that load the fact table, on its own or as part of a full warehouse load."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.analytics.star import wide_orders
from stallbook.functions.money import total
from stallbook.jobs.daily import load_feed, run_daily_pipeline
from stallbook.jobs.ingest import land_files
from stallbook.jobs.loading import (
    BATCH_LEDGER,
    build_warehouse,
    commit_batches,
    upsert_facts,
)
from stallbook.jobs.progress import JobStopped, stop_after
from stallbook.jobs.screening import quarantine_null_keys
from stallbook.jobs.setup import IMPORTED_TABLES, run_initial_load
from stallbook.operators.deliveries import change_log
from stallbook.operators.kpis import SELLER_DAY_KEY
from stallbook.operators.merge import union_by_name
from stallbook.operators.payloads import decode_payloads
from stallbook.operators.quality import column_profile
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import (
    ANOMALY_LOG,
    BRONZE_OBJECTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ORDER_FEED,
    RAW_ORDERS,
    SELLER_KPIS,
)
from stallbook.sources.inputs import Inputs

DIMENSION_TABLES = (DIM_SELLER, DIM_CUSTOMER, DIM_PRODUCT)
# Free-text and measurement columns, whose distinct counts are expensive and uninformative.
DISTINCT_COUNT_EXCLUDED_COLUMNS = ("payload", "value", "threshold")


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, import the existing warehouse data, and profile every imported column."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_initial_load(warehouse, Inputs(spark, data_dir))
    return union_by_name(
        column_profile(warehouse.read(spec), spec, DISTINCT_COUNT_EXCLUDED_COLUMNS)
        for spec in IMPORTED_TABLES
    )


WAREHOUSE_INITIAL_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {name in spec.key} AS is_key,
               count(*) AS n_rows, count(*) - count("{name}") AS n_null,
               CASE WHEN {name not in DISTINCT_COUNT_EXCLUDED_COLUMNS} THEN count(DISTINCT "{name}") END AS n_distinct
        FROM {spec.name}"""
    for spec in IMPORTED_TABLES
    for name in spec.columns
)


def warehouse_build_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze files into the existing warehouse and return all facts with one attribute per dimension."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, FACT_ORDERS, *DIMENSION_TABLES
    )
    land_files(warehouse, read(spark, data_dir, BRONZE_OBJECTS))
    build_warehouse(warehouse)
    wide_df = wide_orders(
        warehouse.read(FACT_ORDERS), *map(warehouse.read, DIMENSION_TABLES)
    )
    return wide_df.select(
        *FACT_ORDERS.columns, "seller_name", "customer_city", "product_name"
    )


WAREHOUSE_BUILD_DAILY_SQL = f"""
WITH elements AS (
    SELECT *, {sql.json_fields(FACT_ORDERS.columns)} FROM {sql.FILE_ELEMENTS}
), accepted AS (
    SELECT *, row_number() OVER (ORDER BY batch_dt, object_id, pos) AS arrival FROM elements
    WHERE object_id NOT IN (
        SELECT object_id FROM elements
        WHERE {sql.MISSING_ANY_KEY}
           OR quantity IS NULL AND json_type(o, '$.quantity') <> 'NULL'
           OR total_amount IS NULL AND json_type(o, '$.total_amount') <> 'NULL')
), sellers AS (
    SELECT seller_id, name AS seller_name, 0 AS arrival FROM dim_seller
    UNION ALL SELECT seller_id, {sql.json_attribute("seller_name")}, arrival FROM accepted
), customers AS (
    SELECT customer_id, city AS customer_city, 0 AS arrival FROM dim_customer
    UNION ALL SELECT customer_id, {sql.json_attribute("customer_city")}, arrival FROM accepted
), products AS (
    SELECT product_id, name AS product_name, 0 AS arrival FROM dim_product
    UNION ALL SELECT product_id, {sql.json_attribute("product_name")}, arrival FROM accepted
)
SELECT {sql.FACT_COLUMNS}, seller_name, customer_city, product_name
FROM {sql.merged_facts(sql.latest_deliveries("accepted", "arrival DESC"))}
LEFT JOIN (SELECT DISTINCT ON (seller_id) * FROM sellers ORDER BY arrival) USING (seller_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY arrival) USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM products ORDER BY arrival) USING (product_id)
"""


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for every batch from empty tables and return each day's published KPIs and anomalies."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_daily_pipeline(warehouse, read(spark, data_dir, ORDER_FEED))
    anomalies_df = warehouse.read(ANOMALY_LOG).select(
        *SELLER_DAY_KEY, F.col("value").alias("anomaly_value")
    )
    return warehouse.read(SELLER_KPIS).join(anomalies_df, SELLER_DAY_KEY, "left")


DAILY_RUN_END_TO_END_SQL = f"""
WITH known AS (
    SELECT run_day, seller_id, dt, sum(total_amount)::DECIMAL(28,2) AS revenue
    FROM (SELECT * FROM (SELECT DISTINCT batch_dt AS run_day FROM order_feed)
          JOIN {sql.batches_without(sql.MISSING_ANY_KEY)} ON batch_dt <= run_day
          QUALIFY row_number() OVER (PARTITION BY run_day, order_id, dt
                                     ORDER BY batch_dt DESC, feed_seq DESC) = 1)
    GROUP BY ALL
), published AS (
    SELECT d.seller_id, d.dt, d.revenue, sum(w.revenue) AS week_sum, count(w.revenue) AS n_days
    FROM known d
    LEFT JOIN known w ON w.run_day = d.run_day AND w.seller_id = d.seller_id AND d.dt - w.dt BETWEEN 1 AND 7
    WHERE d.dt = d.run_day GROUP BY ALL
)
SELECT seller_id, dt, revenue, avg_7d, drop_flag, CASE WHEN is_drop THEN drop_ratio END AS anomaly_value
FROM {sql.with_drop_metrics(sql.rolling_kpis("published"))}
"""


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the dimension and fact loads, restart the load, and count the stored rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, FACT_ORDERS, *DIMENSION_TABLES
    )
    with suppress(JobStopped):
        load_feed(
            warehouse,
            read(spark, data_dir, ORDER_FEED),
            after_step=stop_after("dimensions"),
        )
    load_feed(warehouse, read(spark, data_dir, ORDER_FEED))

    raw_df = decode_payloads(
        warehouse.read(RAW_ORDERS), ["total_amount"]
    ).withColumnRenamed("batch_dt", "dt")
    daily_totals = (
        df.groupBy(F.lit(name).alias("table_name"), "dt").agg(
            F.count("*").alias("n_rows"), total("total_amount").alias("amount")
        )
        for name, df in {
            "raw": raw_df,
            FACT_ORDERS.name: warehouse.read(FACT_ORDERS),
        }.items()
    )
    dimension_counts = (
        warehouse.read(spec).agg(
            F.lit(spec.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for spec in DIMENSION_TABLES
    )
    return union_by_name([*daily_totals, *dimension_counts])


WAREHOUSE_LOAD_RESTART_SQL = f"""
WITH accepted AS {sql.batches_without(sql.MISSING_ANY_KEY)}
SELECT 'raw' AS table_name, batch_dt AS dt, count(*) AS n_rows, sum(total_amount)::DECIMAL(28,2) AS amount
FROM order_feed GROUP BY batch_dt
UNION ALL
SELECT 'fact_orders', dt, count(*), sum(total_amount)::DECIMAL(28,2)
FROM {sql.merged_facts(sql.latest_deliveries("accepted"))} GROUP BY dt
""" + "".join(
    f"""UNION ALL SELECT 'dim_{dimension}', NULL, count(*), NULL
        FROM (SELECT {dimension}_id FROM dim_{dimension} UNION SELECT {dimension}_id FROM accepted) """
    for dimension in ("seller", "customer", "product")
)


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the fact table, keeping the latest delivery of each order, and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_ORDERS)
    upsert_facts(warehouse, read(spark, data_dir, ORDER_FEED))
    return warehouse.read(FACT_ORDERS)


FACT_ORDERS_UPSERT_SQL = f"""
SELECT * FROM {sql.merged_facts(sql.latest_deliveries(sql.batches_without(sql.MISSING_ORDER_KEY)))}
"""


def fact_upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each delivery's upsert outcome and revenue delta. Deliveries with null keys are quarantined."""
    feed_df = read(spark, data_dir, ORDER_FEED)
    quarantine_null_keys(create_scratch_warehouse(spark, data_dir), feed_df)
    return change_log(feed_df, read(spark, data_dir, FACT_ORDERS))


FACT_UPSERT_CHANGE_LOG_SQL = f"""
WITH versions AS (
    SELECT *, struct_pack(seller_id, customer_id, product_id, quantity, total_amount, status) AS content
    FROM (SELECT DISTINCT feed_seq, batch_dt, {sql.FACT_COLUMNS} FROM order_feed
          UNION ALL SELECT NULL, NULL, {sql.FACT_COLUMNS} FROM fact_orders)
), paired AS (
    SELECT *, lag(content) OVER (PARTITION BY order_id, dt ORDER BY batch_dt NULLS FIRST, feed_seq) AS earlier
    FROM versions
)
SELECT feed_seq, batch_dt, order_id, dt,
       CASE WHEN {sql.MISSING_ORDER_KEY} THEN 'quarantined' WHEN earlier IS NULL THEN 'insert'
            WHEN earlier IS NOT DISTINCT FROM content THEN 'unchanged' ELSE 'update' END AS outcome,
       CASE WHEN NOT {sql.MISSING_ORDER_KEY}
            THEN coalesce(total_amount, 0)::DECIMAL(28,2) - coalesce(earlier.total_amount, 0)
       END::DECIMAL(28,2) AS amount_delta
FROM paired WHERE feed_seq IS NOT NULL
"""


def batch_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each batch atomically and return the ledger of batch outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_ORDERS)
    commit_batches(warehouse, read(spark, data_dir, ORDER_FEED))
    return warehouse.read(BATCH_LEDGER)


BATCH_ALL_OR_NOTHING_SQL = f"""
WITH effects AS (
    SELECT batch_dt, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS others
    FROM (SELECT batch_dt, f.order_id IS NULL
                     AND batch_dt = min(batch_dt) OVER (PARTITION BY k.order_id, k.dt) AS is_new
          FROM (SELECT DISTINCT batch_dt, order_id, dt FROM {sql.batches_without(sql.MISSING_ANY_KEY)}) k
          LEFT JOIN fact_orders f ON f.order_id = k.order_id AND f.dt = k.dt)
    GROUP BY batch_dt
)
SELECT batch_dt, n_rows, n_bad, n_bad = 0 AS committed,
       coalesce(inserted, 0) AS n_inserted, coalesce(others, 0) AS n_matched,
       ((SELECT count(*) FROM fact_orders) + sum(coalesce(inserted, 0)) OVER (ORDER BY batch_dt))::BIGINT
           AS facts_after
FROM (SELECT batch_dt, count(*) AS n_rows, count(*) FILTER ({sql.MISSING_ANY_KEY}) AS n_bad
      FROM order_feed GROUP BY batch_dt)
LEFT JOIN effects USING (batch_dt)
"""
