"""Plans that replay the inputs through the streaming jobs.

The input is split into three increments. After each one, the stream stops and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.payloads import decode_payloads
from stallbook.plans import sql
from stallbook.plans.common import read, create_scratch_warehouse
from stallbook.schemas import (
    BRONZE_OBJECTS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ORDER_FEED,
    RAW_ORDERS,
    SELLER_KPIS,
    TableSpec,
)
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import figures, landing, loading
from stallbook.streaming.runner import (
    Handler,
    replay_feed,
    replay_files,
    split_by_arrival,
)


def _replay_into_warehouse(
    spark: SparkSession, data_dir: str, handler: Handler, *starting_with: TableSpec
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir, *starting_with)
    increments = split_by_arrival(read(spark, data_dir, ORDER_FEED), "feed_seq")
    replay_feed(warehouse, handler.__name__, increments, handler)
    return warehouse


def stream_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery into the raw table exactly once and return the decoded records."""
    raw_df = (
        _replay_into_warehouse(spark, data_dir, landing.store_raw)
        .table(RAW_ORDERS)
        .read()
    )
    field_names = ["order_id", "seller_id", "seller_name", "total_amount", "dt"]
    return decode_payloads(raw_df, field_names).select(
        "feed_seq", "batch_dt", *field_names
    )


STREAM_ORDERS_INGEST_SQL = """
SELECT DISTINCT feed_seq, batch_dt, order_id, seller_id, seller_name, total_amount, dt FROM order_feed
"""


def stream_bronze_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze files received, files rejected and orders extracted from accepted files, per batch date."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    increments = split_by_arrival(read(spark, data_dir, BRONZE_OBJECTS), "object_id")
    replay_files(warehouse, "unpack_files", increments, landing.unpack_files)
    return landing.summarize_arrivals(warehouse)


STREAM_BRONZE_FILE_ARRIVALS_SQL = f"""
SELECT batch_dt, n_files, n_refused, coalesce(n_elements, 0) AS n_orders, coalesce(n_ids, 0) AS n_order_ids
FROM (SELECT batch_dt, count(*) AS n_files, count(*) FILTER (verdict NOT IN ('ok', 'orders_absent')) AS n_refused
      FROM {sql.PARSED_FILES} GROUP BY batch_dt)
LEFT JOIN (SELECT batch_dt, count(*) AS n_elements, count(DISTINCT {sql.json_text("order_id")}) AS n_ids
           FROM {sql.FILE_ELEMENTS} GROUP BY batch_dt) USING (batch_dt)
"""


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into the fact table and return the result."""
    return _replay_into_warehouse(
        spark, data_dir, loading.merge_facts, FACT_ORDERS
    ).read(FACT_ORDERS)


STREAM_FACT_UPSERT_SQL = f"SELECT * FROM {sql.merged_facts()}"


def stream_new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new sellers, customers and products in the order stream, each with its first delivery."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, loading.register_members, DIM_SELLER, DIM_CUSTOMER, DIM_PRODUCT
    )
    return warehouse.read(loading.NEW_MEMBERS)


STREAM_NEW_DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension}_id AS entity_id, {name_expr} AS name,
               batch_dt AS first_batch, feed_seq AS first_seq
        FROM order_feed ANTI JOIN dim_{dimension} USING ({dimension}_id) WHERE {dimension}_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {dimension}_id ORDER BY batch_dt, feed_seq) = 1"""
    for dimension, name_expr in [
        ("seller", "seller_name"),
        ("customer", "NULL"),
        ("product", "product_name"),
    ]
)


def stream_seller_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller KPIs from the order stream, with corrections replacing earlier versions of an order."""
    kpis_df = (
        _replay_into_warehouse(spark, data_dir, figures.maintain_kpis)
        .table(SELLER_KPIS)
        .read()
    )
    return kpis_df.select(
        "seller_id", "dt", "n_orders", "revenue", "avg_7d", "drop_flag"
    )


STREAM_SELLER_KPIS_SQL = f"""
SELECT seller_id, dt, n_orders, revenue, avg_7d, drop_flag
FROM {sql.rolling_kpis(sql.daily_seller_totals(sql.latest_deliveries()))}
"""


def stream_revenue_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue drop alerts still active after merging the order stream into the existing facts."""
    return _replay_into_warehouse(
        spark, data_dir, figures.maintain_alerts, FACT_ORDERS
    ).read(figures.ACTIVE_ALERTS)


STREAM_REVENUE_DROP_ALERTS_SQL = f"""
SELECT seller_id, dt, revenue, baseline, drop_ratio AS value FROM {sql.revenue_drop_days(sql.merged_facts())}
WHERE dt IN (SELECT batch_dt FROM order_feed)
"""


def stream_late_order_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed deliveries as on-time, late, future-dated or null-key, and count them by order date."""
    return landing.summarize_routes(
        _replay_into_warehouse(spark, data_dir, landing.route_deliveries)
    )


STREAM_LATE_ORDER_ROUTING_SQL = f"""
SELECT CASE WHEN {sql.MISSING_ORDER_KEY} THEN 'keyless' WHEN dt > batch_dt THEN 'future'
            WHEN dt < batch_dt - 7 THEN 'late' ELSE 'timely' END AS route,
       dt, count(*) AS n_deliveries, sum(total_amount)::DECIMAL(28,2) AS amount, max(batch_dt) AS last_batch
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY ALL
"""


def stream_category_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed orders and revenue per category over seven-day sliding windows."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, figures.maintain_category_totals, DIM_PRODUCT
    )
    return warehouse.read(figures.CATEGORY_TOTALS)


STREAM_CATEGORY_TRAILING_REVENUE_SQL = f"""
SELECT category, end_dt, count(*) AS n_orders, sum(total_amount)::DECIMAL(28,2) AS revenue
FROM (SELECT coalesce(p.category, product_category, 'unknown') AS category,
             dt + unnest([0, 1, 2, 3, 4, 5, 6]) AS end_dt, total_amount
      FROM {sql.latest_deliveries()} LEFT JOIN dim_product p USING (product_id))
GROUP BY ALL
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each batch of the order stream."""
    return _replay_into_warehouse(spark, data_dir, figures.monitor_quality).read(
        figures.BATCH_HEALTH
    )


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT batch_dt, count(*) AS n_rows, count(*) - count(DISTINCT feed_seq) AS n_copies,
       count(*) FILTER ({sql.MISSING_ANY_KEY}) AS n_null_keys, count(*) FILTER (nth = 2) AS n_duplicate_keys,
       n_null_keys = 0 AS loadable
FROM (SELECT *, row_number() OVER (PARTITION BY batch_dt, order_id, dt) AS nth FROM order_feed) GROUP BY batch_dt
"""
