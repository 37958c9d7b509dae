"""Create a warehouse and import existing data into it."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from stallbook.operators.dimensions import build_date_dimension
from stallbook.operators.merge import union_by_name
from stallbook.operators.quality import check_from_spec
from stallbook.schemas import (
    ANOMALY_LOG,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    RAW_ORDERS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.session import run_concurrently
from stallbook.sources.inputs import Inputs
from stallbook.sources.warehouse import Warehouse

# Tables that hold source data. The date dimension and the KPIs are derived from them.
IMPORTED_TABLES = (
    RAW_ORDERS,
    FACT_ORDERS,
    DIM_SELLER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ANOMALY_LOG,
)


def create_tables(warehouse: Warehouse) -> None:
    """Create each of the eight warehouse tables as an empty table if it does not exist."""
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec).create()


def import_tables(
    warehouse: Warehouse,
    inputs: Inputs,
    specs: Iterable[TableSpec],
    in_place: bool = False,
) -> None:
    """Overwrite each table with the input dataset of the same name.

    Args:
        in_place: read landed inputs from their source paths instead of copying, until a job rewrites the partition.
    """

    def import_table(spec: TableSpec) -> None:
        if in_place and (path := inputs.landed_path(spec)):
            warehouse.table(spec).adopt(path)
        else:
            warehouse.table(spec).replace(inputs.read(spec))

    run_concurrently(warehouse.spark, *(partial(import_table, spec) for spec in specs))


def run_initial_load(
    warehouse: Warehouse, inputs: Inputs, in_place: bool = False
) -> None:
    """Create all tables and import an existing warehouse into them. Nothing is written if validation fails."""

    def validate_input(spec: TableSpec) -> None:
        check_from_spec(spec).enforce(inputs.read_as_found(spec))

    run_concurrently(
        warehouse.spark, *(partial(validate_input, spec) for spec in IMPORTED_TABLES)
    )
    import_tables(warehouse, inputs, IMPORTED_TABLES, in_place)
    create_tables(warehouse)


def extend_calendar(warehouse: Warehouse, *dfs: DataFrame) -> None:
    """Extend the date dimension to a contiguous range covering every `dt` in the given DataFrames."""
    table = warehouse.table(DIM_DATE)
    table.replace(
        build_date_dimension(
            union_by_name(df.select("dt") for df in (table.read(), *dfs))
        )
    )
