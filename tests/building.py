"""Builders for test rows, DataFrames and input directories."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.schemas import TableSpec

MONDAY = date(2026, 3, 2)
ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    schemas.MONEY: pa.decimal128(18, 2),
}
INPUT_SPECS = (
    schemas.FACT_ORDERS,
    schemas.ORDER_FEED,
    schemas.BRONZE_OBJECTS,
    schemas.RAW_ORDERS,
    schemas.DIM_SELLER,
    schemas.DIM_CUSTOMER,
    schemas.DIM_PRODUCT,
    schemas.SELLER_FEED,
    schemas.PRODUCT_FEED,
    schemas.ANOMALY_LOG,
    schemas.ORDER_AUDITS,
)

_id_counter = count(1)


def day(number: int) -> date:
    """Return the date `number` days after `MONDAY`."""
    return MONDAY + timedelta(number)


def fact(
    on: int, amount: int | str | None = 10, seller: str | None = "S1", **fields
) -> dict:
    """Build an order fact row, generating a unique `order_id` unless one is given."""
    return {
        "order_id": f"O{next(_id_counter)}",
        "seller_id": seller,
        "customer_id": "C1",
        "product_id": "P1",
        "dt": day(on),
        "quantity": 1,
        "total_amount": None if amount is None else Decimal(amount),
        "status": "completed",
        **fields,
    }


def make_delivery(
    batch_day: int,
    on: int,
    amount: int | str | None = 10,
    seller: str | None = "S1",
    **fields,
) -> dict:
    """Build an order feed row whose `feed_seq` follows all previously built rows in its batch."""
    return {
        "feed_seq": next(_id_counter),
        "batch_dt": day(batch_day),
        **fact(on, amount, seller, **fields),
    }


def make_envelope(object_id: int, batch_day: int, *orders) -> dict:
    """Build a bronze object row whose JSON body contains `orders`."""
    body = json.dumps({"date": day(batch_day), "orders": orders}, default=str)
    return {"object_id": object_id, "batch_dt": day(batch_day), "body": body}


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's schema from mappings or positional rows. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(spec, rows))


def make_facts_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.FACT_ORDERS, rows)


def make_feed_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.ORDER_FEED, rows)


def write_inputs(
    input_dir: Path, tables: Mapping[str, Iterable[Mapping | Sequence]]
) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from `tables` are empty."""
    for spec in INPUT_SPECS:
        pq.write_table(
            _to_arrow_table(spec, tables.get(spec.name, [])),
            input_dir / f"{spec.name}.parquet",
        )
    return str(input_dir)


def _to_arrow_table(spec: TableSpec, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(spec.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )
