"""Plans for the data lake's bronze files and the raw orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.json_values import as_text
from stallbook.jobs.ingest import ingest_orders, land_envelopes, land_files
from stallbook.jobs.screening import validate_files
from stallbook.operators.envelopes import audit_envelopes, renumber_by_arrival
from stallbook.operators.payloads import (
    ATTRIBUTES,
    decode_payloads,
    key_profile,
    json_object_type,
    with_parsed_json,
)
from stallbook.plans import sql
from stallbook.plans.common import read, read_texts, create_scratch_warehouse
from stallbook.schemas import BRONZE_OBJECTS, ORDER_FEED, ORDER_FIELDS, RAW_ORDERS


def orders_ingest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feed batches into the raw table, overwriting their dates, and return selected payload fields."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW_ORDERS)
    ingest_orders(warehouse, read(spark, data_dir, ORDER_FEED))
    aliases = {
        "order_id": "order_id",
        "seller_name": "seller_name",
        "status": "status",
        "dt": "order_dt",
    }
    parsed_orders = with_parsed_json(
        warehouse.read(RAW_ORDERS), "order", "payload", json_object_type(aliases)
    )
    return parsed_orders.select(
        "dt",
        *(as_text(F.col("order")[key]).alias(name) for key, name in aliases.items()),
    )


ORDERS_INGEST_DAILY_SQL = f"""
SELECT batch_dt AS dt, order_id, seller_name, status, order_feed.dt::VARCHAR AS order_dt FROM order_feed
UNION ALL
SELECT dt, {", ".join(map(sql.json_text, ["order_id", "seller_name", "status", "dt"]))}
FROM (SELECT dt, TRY_CAST(payload AS JSON) AS o FROM raw_orders)
WHERE dt NOT IN (SELECT batch_dt FROM order_feed)
"""


def bronze_envelope_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as envelope files and read the orders back, numbered by arrival within each day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    batch_dates = land_envelopes(warehouse, read(spark, data_dir, ORDER_FEED))
    return renumber_by_arrival(
        validate_files(warehouse, batch_dates, "envelope_reader", tuple(ORDER_FIELDS))
    )


BRONZE_ENVELOPE_WRITE_SQL = f"""
SELECT batch_dt, row_number() OVER (PARTITION BY batch_dt ORDER BY feed_seq) - 1 AS pos, {", ".join(ORDER_FIELDS)}
FROM order_feed
"""


def bronze_envelope_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the envelope files in date partitions and read their orders back as typed rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    batch_dates = land_files(warehouse, read(spark, data_dir, BRONZE_OBJECTS))
    orders = validate_files(
        warehouse, batch_dates, "envelope_reader", tuple(ORDER_FIELDS)
    )
    return orders.select("object_id", "pos", "batch_dt", *ORDER_FIELDS)


BRONZE_ENVELOPE_READ_SQL = f"""
SELECT object_id, pos, batch_dt, {sql.json_fields(ORDER_FIELDS)}
FROM {sql.FILE_ELEMENTS} WHERE json_type(o) = 'OBJECT'
"""


def bronze_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each bronze file before it is loaded."""
    return audit_envelopes(read_texts(spark, data_dir, BRONZE_OBJECTS))


BRONZE_ENVELOPE_AUDIT_SQL = f"""
SELECT object_id, batch_dt, verdict, verdict IN ('ok', 'orders_absent') AS readable,
       CASE WHEN readable THEN coalesce(n_elements, 0) END AS n_orders,
       CASE WHEN readable THEN coalesce(n_elements - n_keyed, 0) END AS n_keyless,
       coalesce(json_type(j, '$.date') = 'VARCHAR' AND json_extract_string(j, '$.date') <> batch_dt::VARCHAR,
                false) AS misfiled
FROM {sql.PARSED_FILES}
LEFT JOIN (SELECT object_id, count(*) AS n_elements, count({sql.json_text("order_id")}) AS n_keyed
           FROM {sql.FILE_ELEMENTS} GROUP BY object_id) USING (object_id)
"""


def raw_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payloads into typed columns, defaulting an attribute to 'unknown' only if its key is absent."""
    field_names = ["order_id", "dt", *ATTRIBUTES, "quantity", "total_amount", "status"]
    decoded = decode_payloads(
        read_texts(spark, data_dir, RAW_ORDERS), field_names, with_defaults=True
    )
    return decoded.withColumnRenamed("dt", "order_dt")


RAW_PAYLOAD_FIELDS_SQL = f"""
SELECT batch_dt, {sql.json_fields(["order_id"])}, {sql.json_date("dt")} AS order_dt,
       {", ".join(f"{sql.json_attribute(key)} AS {key}" for key in ATTRIBUTES)},
       {sql.json_fields(["quantity", "total_amount", "status"])}
FROM {sql.PAYLOAD_OBJECTS}
"""


def raw_payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in each batch, including missing expected keys."""
    return key_profile(read_texts(spark, data_dir, RAW_ORDERS))


RAW_PAYLOAD_SCHEMA_DRIFT_SQL = f"""
SELECT batch_dt, json_key,
       CASE coalesce(json_type(o, '/' || json_key), 'ABSENT')
           WHEN 'ABSENT' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_type,
       list_contains({list(ORDER_FIELDS)}, json_key) AS is_expected, count(*) AS n_payloads
FROM (SELECT *, unnest(list_distinct(json_keys(o) || {list(ORDER_FIELDS)})) AS json_key
      FROM {sql.PAYLOAD_OBJECTS})
GROUP BY ALL
"""
