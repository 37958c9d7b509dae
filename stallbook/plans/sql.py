"""Reusable DuckDB subqueries and expressions for building the plans' SQL statements."""

import string
from collections.abc import Iterable

FACT_COLUMNS = (
    "order_id, seller_id, customer_id, product_id, dt, quantity, total_amount, status"
)
MISSING_ORDER_KEY = "(order_id IS NULL OR dt IS NULL)"
MISSING_ANY_KEY = f"({MISSING_ORDER_KEY} OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL)"
KEYED_FEED = f"(SELECT * FROM order_feed WHERE NOT {MISSING_ORDER_KEY})"


def batches_without(condition: str) -> str:
    """Select the feed batches in which no row matches `condition`."""
    return f"(SELECT * FROM order_feed WHERE batch_dt NOT IN (SELECT batch_dt FROM order_feed WHERE {condition}))"


def latest_deliveries(
    deliveries: str = KEYED_FEED, order_by: str = "batch_dt DESC, feed_seq DESC"
) -> str:
    """Select the latest delivery for each order key."""
    return f"(SELECT * FROM {deliveries} QUALIFY row_number() OVER (PARTITION BY order_id, dt ORDER BY {order_by}) = 1)"


def merged_facts(updates: str = latest_deliveries()) -> str:
    """Select the result of upserting `updates` into the fact table."""
    return f"""(
        SELECT {FACT_COLUMNS} FROM {updates}
        UNION ALL
        SELECT {FACT_COLUMNS} FROM fact_orders ANTI JOIN {updates} w USING (order_id, dt))"""


def daily_seller_totals(facts: str = "fact_orders") -> str:
    """Aggregate order count and revenue per seller and day."""
    return f"""(
        SELECT seller_id, dt, count(*) AS n_orders, sum(total_amount)::DECIMAL(28,2) AS revenue
        FROM {facts} GROUP BY seller_id, dt)"""


def rolling_kpis(daily_totals: str = daily_seller_totals()) -> str:
    """Add `avg_7d` and `drop_flag` to daily seller totals."""
    return f"""(
        SELECT *, CASE WHEN seller_id IS NOT NULL THEN rolling_sum::DOUBLE / rolling_n END AS avg_7d,
               seller_id IS NOT NULL AND coalesce(revenue * rolling_n * 10 < rolling_sum * 7, false) AS drop_flag
        FROM (SELECT *, sum(revenue) OVER w AS rolling_sum, count(revenue) OVER w AS rolling_n FROM {daily_totals}
              WINDOW w AS (PARTITION BY seller_id ORDER BY dt ROWS 6 PRECEDING)))"""


def with_drop_metrics(relation: str) -> str:
    """Add `baseline`, `drop_ratio` and `is_drop` to a relation that has `revenue`, `week_sum` and `n_days`."""
    return f"""(
        SELECT *, week_sum::DOUBLE / n_days AS baseline,
               (week_sum - revenue * n_days)::DOUBLE / nullif(week_sum, 0)::DOUBLE AS drop_ratio,
               coalesce(week_sum <> 0 AND (week_sum * 7 - revenue * n_days * 10) * sign(week_sum) >= 0, false)
                   AS is_drop
        FROM {relation})"""


def compare_to_prior_week(
    daily_totals: str = daily_seller_totals(), partition_by: str = "seller_id"
) -> str:
    """Apply `with_drop_metrics` within each partition, using the previous seven calendar days as the baseline."""
    return with_drop_metrics(
        f"""(
        SELECT *, sum(revenue) OVER w AS week_sum, (count(revenue) OVER w)::INT AS n_days FROM {daily_totals}
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY dt
                     RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""
    )


def revenue_drop_days(facts: str = "fact_orders") -> str:
    """Select the seller-days in `facts` that are flagged as revenue drops."""
    return f"(SELECT * FROM {compare_to_prior_week(daily_seller_totals(facts))} WHERE is_drop AND seller_id IS NOT NULL)"


PAYLOAD_OBJECTS = """(
    SELECT dt AS batch_dt, o FROM (SELECT dt, TRY_CAST(payload AS JSON) AS o FROM raw_orders)
    WHERE json_type(o) = 'OBJECT')"""

PARSED_FILES = """(
    SELECT *, CASE WHEN j IS NULL THEN 'not_json'
                   WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type(j, '$.orders') IS NULL THEN 'orders_absent'
                   WHEN json_type(j, '$.orders') <> 'ARRAY' THEN 'orders_not_list'
                   ELSE 'ok' END AS verdict
    FROM (SELECT object_id, batch_dt, TRY_CAST(body AS JSON) AS j FROM bronze_objects))"""

FILE_ELEMENTS = f"""(
    SELECT object_id, batch_dt, unnest(elements) AS o, (generate_subscripts(elements, 1) - 1)::INT AS pos
    FROM (SELECT *, json_extract(j, '$.orders[*]') AS elements FROM {PARSED_FILES} WHERE verdict = 'ok'))"""


def json_text(key: str) -> str:
    """Extract the string at `key` from the JSON object `o`."""
    return f"(CASE WHEN json_type(o, '$.{key}') = 'VARCHAR' THEN json_extract_string(o, '$.{key}') END)"


def json_attribute(key: str) -> str:
    """Like `json_text`, but default to 'unknown' if the key is missing."""
    return f"(CASE WHEN json_type(o, '$.{key}') IS NULL THEN 'unknown' ELSE {json_text(key)} END)"


def json_number(key: str, sql_type: str = "DECIMAL(18,2)") -> str:
    """Extract the number or plain decimal string at `key` and cast it to `sql_type`."""
    return f"""(CASE WHEN json_type(o, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match({json_text(key)}, '[+-]?[0-9]+([.][0-9]+)?')
        THEN TRY_CAST(TRY_CAST(json_extract_string(o, '$.{key}') AS DECIMAL(38,18)) AS {sql_type}) END)"""


def json_date(key: str) -> str:
    """Parse the YYYY-MM-DD string at `key` as a date."""
    return f"""(CASE WHEN regexp_full_match({json_text(key)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN TRY_CAST({json_text(key)} AS DATE) END)"""


def json_fields(keys: Iterable[str]) -> str:
    """Build a select list of order fields, each cast to its type and aliased to its key."""
    typed_exprs = {
        "base_price": json_number("base_price"),
        "quantity": json_number("quantity", "INT"),
        "total_amount": json_number("total_amount"),
        "dt": json_date("dt"),
    }
    return ", ".join(
        f"{typed_exprs.get(key) or json_text(key)} AS {key}" for key in keys
    )


def normalize_text(text: str) -> str:
    """Trim leading and trailing spaces and lowercase ASCII letters only."""
    return f"translate(trim({text}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def format_euros(amount: str) -> str:
    """Format an amount as whole euros, with a space as the thousands separator."""
    euros = f"floor(abs({amount}))::HUGEINT + (abs({amount}) % 1 > 0.5 OR abs({amount}) % 2 = 1.5)::INT"
    digits = f"replace(format('{{:,}}', {euros}), ',', ' ')"
    return f"(if({amount} < 0, '-', '') || {digits} || ' €')"
