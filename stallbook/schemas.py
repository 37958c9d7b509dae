"""Schemas and keys for the input feeds and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
# A mean amount stored as a sum and a count, so that it stays exact.
EXACT_MEAN = "struct<total: decimal(38,2), count: bigint>"

# Default value that the loader stores for an attribute missing from an order.
UNKNOWN = "unknown"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, primary key and partitioning.

    Attributes:
        name: the table's directory name.
        columns: column names and SQL types.
        key: the primary key columns; empty if duplicate rows are allowed.
        day_column: the date partition column, so that days can be overwritten individually.
        subfolders: the directory partition columns of a table that is only overwritten in full.
        extras: metadata columns of the stored table; null if the writer does not supply them.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_column: str | None = None
    subfolders: tuple[str, ...] = ()
    extras: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns followed by the metadata columns in `extras`."""
        return {**self.columns, **self.extras}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the stored columns in schema order, filling missing metadata columns with null."""
        columns = self.stored_columns
        missing_extras = self.extras.keys() - set(df.columns)
        exprs = {
            name: "NULL" if name in missing_extras else f"`{name}`" for name in columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            )
        )


ORDER_FIELDS = {
    "order_id": "string",
    "seller_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "seller_name": "string",
    "seller_country": "string",
    "product_name": "string",
    "product_category": "string",
    "base_price": MONEY,
    "quantity": "int",
    "total_amount": MONEY,
    "status": "string",
    "dt": "date",
}
# These fields appear only in JSON orders; the typed feed has no such columns.
CUSTOMER_FIELDS = {"customer_email": "string", "customer_city": "string"}

# Deliveries are ordered by these two columns.
ARRIVAL_FIELDS = {"batch_dt": "date", "feed_seq": "bigint"}
ARRIVAL_COLUMNS = tuple(ARRIVAL_FIELDS)

ORDER_KEY = ("order_id", "dt")
WAREHOUSE_KEYS = (*ORDER_KEY, "seller_id", "customer_id", "product_id")
FACT_VALUE_COLUMNS = (
    "seller_id",
    "customer_id",
    "product_id",
    "quantity",
    "total_amount",
    "status",
)

# Inputs

ORDER_FEED = TableSpec(
    "order_feed", {"feed_seq": "bigint", "batch_dt": "date", **ORDER_FIELDS}
)
BRONZE_OBJECTS = TableSpec(
    "bronze_objects", {"object_id": "bigint", "batch_dt": "date", "body": "string"}
)
SELLER_FEED = TableSpec(
    "seller_feed",
    {
        "entry_seq": "bigint",
        "pull_dt": "date",
        "seller_id": "string",
        "name": "string",
        "country": "string",
    },
)
PRODUCT_FEED = TableSpec(
    "product_feed",
    {
        "entry_seq": "bigint",
        "pull_dt": "date",
        "product_id": "string",
        "name": "string",
        "category": "string",
        "base_price": MONEY,
    },
)
ORDER_AUDITS = TableSpec(
    "order_audits",
    {"audit_id": "bigint", "order_id": "string", "dt": "date", "mispriced": "boolean"},
)

# Warehouse tables

RAW_ORDERS = TableSpec(
    "raw_orders",
    {"payload": "string", "dt": "date"},
    day_column="dt",
    extras={"feed_seq": "bigint"},
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_id": "string",
        "seller_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "dt": "date",
        "quantity": "int",
        "total_amount": MONEY,
        "status": "string",
    },
    key=ORDER_KEY,
    day_column="dt",
    extras=ARRIVAL_FIELDS,
)
DIM_SELLER = TableSpec(
    "dim_seller",
    {
        "seller_id": "string",
        "name": "string",
        "country": "string",
        "joined_date": "date",
    },
    key=("seller_id",),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {
        "customer_id": "string",
        "email": "string",
        "city": "string",
        "signup_date": "date",
    },
    key=("customer_id",),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "product_id": "string",
        "name": "string",
        "category": "string",
        "base_price": MONEY,
    },
    key=("product_id",),
)
DIM_DATE = TableSpec(
    "dim_date",
    {"dt": "date", "year": "int", "month": "int", "day_of_week": "int"},
    key=("dt",),
)
SELLER_KPIS = TableSpec(
    "seller_revenue_daily",
    {
        "seller_id": "string",
        "dt": "date",
        "revenue": MONEY_SUM,
        "avg_7d": "double",
        "drop_flag": "boolean",
    },
    key=("seller_id", "dt"),
    day_column="dt",
    extras={"n_orders": "bigint", "rolling": EXACT_MEAN},
)
ANOMALY_LOG = TableSpec(
    "anomaly_log",
    {
        "seller_id": "string",
        "dt": "date",
        "metric": "string",
        "value": "double",
        "threshold": "double",
    },
    day_column="dt",
)

WAREHOUSE_TABLES = (
    RAW_ORDERS,
    FACT_ORDERS,
    DIM_SELLER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_DATE,
    SELLER_KPIS,
    ANOMALY_LOG,
)
