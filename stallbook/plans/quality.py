"""Plans that run data quality checks on the feed and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import audits
from stallbook.operators.dimensions import DIMENSIONS, PRODUCT, SELLER
from stallbook.operators.merge import union_by_name
from stallbook.operators.quality import QualityCheck
from stallbook.plans import sql
from stallbook.plans.common import read, read_texts
from stallbook.schemas import (
    ANOMALY_LOG,
    CUSTOMER_FIELDS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    FACT_VALUE_COLUMNS,
    ORDER_FEED,
    ORDER_KEY,
    RAW_ORDERS,
)
from stallbook.sources.inputs import Inputs

QUALITY_GATE_CHECKS = {
    FACT_ORDERS: QualityCheck(FACT_ORDERS.name, ORDER_KEY, FACT_VALUE_COLUMNS),
    ORDER_FEED: QualityCheck(
        ORDER_FEED.name, ORDER_KEY, (*FACT_VALUE_COLUMNS, *CUSTOMER_FIELDS)
    ),
    DIM_SELLER: QualityCheck(DIM_SELLER.name, DIM_SELLER.key),
    DIM_CUSTOMER: QualityCheck(DIM_CUSTOMER.name, DIM_CUSTOMER.key),
    DIM_PRODUCT: QualityCheck(DIM_PRODUCT.name, DIM_PRODUCT.key),
    ANOMALY_LOG: QualityCheck(ANOMALY_LOG.name, ("seller_id", "dt", "metric")),
}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicate keys and missing columns for each table in `QUALITY_GATE_CHECKS`."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        check.report(inputs.read_as_found(spec))
        for spec, check in QUALITY_GATE_CHECKS.items()
    )


_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{check.table_name}' AS table_name, unnest([1, 2, 3]) AS turn,
               unnest(['null_key', 'duplicate_key', 'missing_column']) AS check_name,
               unnest([
                   (SELECT count(*) FROM {check.table_name} WHERE {" IS NULL OR ".join(check.key)} IS NULL),
                   (SELECT count(*) FROM (
                       SELECT 1 FROM {check.table_name} GROUP BY {", ".join(check.key)} HAVING count(*) > 1)),
                   (SELECT count(*) FROM (
                       SELECT unnest({[*check.key, *check.expected_columns]})
                       EXCEPT SELECT column_name FROM (DESCRIBE {check.table_name})))
               ]) AS violations""" for check in QUALITY_GATE_CHECKS.values()
)
QUALITY_GATE_SQL = f"""
SELECT table_name, check_name, violations, violations = 0 AS passed,
       violations > 0 AND violations = sum(violations) OVER (PARTITION BY table_name ORDER BY turn)
           AS first_failure
FROM ({_VIOLATIONS})
"""


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with null warehouse keys, listing the null columns for each."""
    return audits.find_null_key_rows(read(spark, data_dir, ORDER_FEED))


DQ_NULL_KEYS_SQL = f"""
SELECT feed_seq, batch_dt, order_id, dt,
       concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(dt IS NULL, 'dt', NULL),
                 if(seller_id IS NULL, 'seller_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
                 if(product_id IS NULL, 'product_id', NULL)) AS null_columns
FROM order_feed WHERE {sql.MISSING_ANY_KEY}
"""


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order keys in the feed, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_orders(read(spark, data_dir, ORDER_FEED))


DQ_DUPLICATE_KEYS_SQL = """
SELECT order_id, dt, count(*) AS n_rows, count(DISTINCT feed_seq) AS n_deliveries,
       count(DISTINCT (seller_id, customer_id, product_id, quantity, total_amount, status)) AS n_versions,
       min(batch_dt) AS first_batch, max(batch_dt) AS last_batch
FROM order_feed GROUP BY order_id, dt HAVING count(*) > 1
"""


def dq_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact foreign keys with no matching dimension row, and the revenue that inner joins would exclude."""
    dimension_dfs = {
        dimension: read(spark, data_dir, dimension.spec) for dimension in DIMENSIONS
    }
    return audits.find_orphan_ids(read(spark, data_dir, FACT_ORDERS), dimension_dfs)


DQ_ORPHAN_FACTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}_id AS missing_id, count(*) AS n_orders,
               sum(total_amount)::DECIMAL(28,2) AS amount, min(dt) AS first_dt, max(dt) AS last_dt
        FROM fact_orders ANTI JOIN dim_{name} USING ({name}_id) GROUP BY {name}_id"""
    for name in ("seller", "customer", "product")
)


def dq_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for orphan IDs that match one dimension key after normalization, with recoverable revenue."""
    dimension_dfs = {
        dimension: read(spark, data_dir, dimension.spec) for dimension in DIMENSIONS
    }
    return audits.suggest_id_repairs(read(spark, data_dir, FACT_ORDERS), dimension_dfs)


DQ_ID_REPAIRS_SQL = " UNION ALL ".join(
    f"""SELECT dimension, missing_id, min({name}_id) AS suggested_id, n_orders, amount
        FROM ({DQ_ORPHAN_FACTS_SQL}) JOIN dim_{name} ON {sql.normalize_text("missing_id")} = {sql.normalize_text(f"{name}_id")}
        WHERE dimension = '{name}' GROUP BY ALL HAVING count(*) = 1"""
    for name in ("seller", "customer", "product")
)


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and fact tables, reporting orders missing from either side and amount mismatches."""
    return audits.reconcile_raw_with_facts(
        read_texts(spark, data_dir, RAW_ORDERS), read(spark, data_dir, FACT_ORDERS)
    )


RAW_FACT_RECONCILIATION_SQL = f"""
WITH payloads AS (
    SELECT * FROM (SELECT {sql.json_fields(["order_id", "dt", "total_amount"])} FROM {sql.PAYLOAD_OBJECTS})
    WHERE NOT {sql.MISSING_ORDER_KEY}
), compared AS (
    SELECT order_id, dt, count(p.dt) AS n_payloads, count(f.dt) > 0 AS has_fact,
           max(f.total_amount) AS fact_amount, bool_or(p.total_amount IS NOT DISTINCT FROM f.total_amount) AS agrees
    FROM payloads p FULL JOIN fact_orders f USING (order_id, dt) GROUP BY ALL
)
SELECT order_id, dt,
       CASE WHEN NOT has_fact THEN 'missing_in_fact'
            WHEN n_payloads > 0 AND NOT agrees THEN 'amount_differs'
            WHEN n_payloads = 0 THEN 'missing_in_raw' END AS finding,
       n_payloads, fact_amount
FROM compared WHERE finding IS NOT NULL AND (n_payloads > 0 OR dt IN (SELECT dt FROM raw_orders))
"""


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored seller and product attributes that differ from the latest feed values."""
    dimension_dfs = {
        dimension: read(spark, data_dir, dimension.spec)
        for dimension in (SELLER, PRODUCT)
    }
    return audits.detect_attribute_drift(
        read(spark, data_dir, ORDER_FEED), dimension_dfs
    )


DIMENSION_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, {name}_id AS entity_id, '{attribute}' AS attribute,
               d.{attribute} AS stored_value, feed_value, count(DISTINCT feed_seq) AS n_deliveries
        FROM dim_{name} d
        JOIN (SELECT {name}_id, arg_max({name}_{attribute}, (batch_dt, feed_seq)) AS feed_value
              FROM order_feed WHERE {name}_{attribute} IS NOT NULL GROUP BY ALL) USING ({name}_id)
        JOIN order_feed USING ({name}_id)
        WHERE {name}_{attribute} = feed_value AND d.{attribute} IS DISTINCT FROM feed_value GROUP BY ALL"""
    for name, attribute in [
        ("seller", "name"),
        ("seller", "country"),
        ("product", "name"),
        ("product", "category"),
    ]
)


def anomaly_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue drops to reprocess: logged but inconsistent with the facts, or missing since the log began."""
    return audits.audit_revenue_drop_log(
        read(spark, data_dir, ANOMALY_LOG), read(spark, data_dir, FACT_ORDERS)
    )


ANOMALY_LOG_AUDIT_SQL = f"""
WITH logged AS (SELECT * FROM anomaly_log WHERE metric = 'revenue_drop' AND dt IS NOT NULL), compared AS (
    SELECT seller_id, dt, count(metric) AS n_logged, max(drop_ratio) AS true_value,
           count(*) FILTER (abs(value - drop_ratio) <= 1e-9) AS n_right
    FROM logged
    FULL JOIN (SELECT * FROM {sql.revenue_drop_days()} WHERE dt >= (SELECT min(dt) FROM logged)) USING (seller_id, dt)
    GROUP BY ALL
)
SELECT seller_id, dt,
       CASE WHEN true_value IS NULL THEN 'unfounded' WHEN n_logged = 0 THEN 'missing'
            WHEN n_right < n_logged THEN 'wrong_value' WHEN n_logged > 1 THEN 'repeated' END AS finding,
       n_logged, true_value
FROM compared WHERE finding IS NOT NULL
"""
