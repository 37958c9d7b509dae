"""Publish warehouse outputs: dashboard datasets, the analyst export and customer sketches."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from stallbook.analytics.sketches import build_daily_customer_sketches
from stallbook.analytics.star import wide_orders
from stallbook.days import ALL_DAYS, DateRange
from stallbook.jobs.merges import replace_where
from stallbook.operators import dashboard
from stallbook.operators.kpis import seller_days, with_kpis
from stallbook.schemas import FACT_ORDERS, SELLER_KPIS, TableSpec, to_ddl
from stallbook.session import checkpoint, run_concurrently
from stallbook.sources.files import Folder, StateFile, new_run_id
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WIDE_ORDERS = TableSpec(
    "wide_orders",
    {
        **FACT_ORDERS.columns,
        "seller_name": "string",
        "seller_country": "string",
        "customer_city": "string",
        "product_name": "string",
        "product_category": "string",
        "year": "int",
        "month": "int",
    },
    key=FACT_ORDERS.key,
    subfolders=("year", "month"),
)
CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches", {"dt": "date", "sketch": "binary"}, key=("dt",)
)


def refresh_dashboard(
    warehouse: Warehouse,
    facts: DataFrame,
    products: DataFrame,
    anomalies: DataFrame,
    kpis: DataFrame | None = None,
) -> bool:
    """Write a new version of the seven dashboard datasets and switch readers to it once all writes complete.

    Returns False without publishing if there is no KPI data.

    Args:
        kpis: the stored KPI table; by default the KPIs are computed from the facts.
    """
    if kpis is None:
        kpis = checkpoint(with_kpis(seller_days(facts)).select(*SELLER_KPIS.columns))
    if kpis.isEmpty():
        log.warning("there is no data, so the dashboard was not refreshed")
        return False
    datasets = {
        "tiles": dashboard.tiles(kpis),
        "by_day": dashboard.daily_revenue(kpis),
        "top_sellers": dashboard.top_sellers_by_revenue(kpis),
        "top_products": dashboard.top_products_by_revenue(facts, products),
        "seller_detail": dashboard.seller_series(kpis),
        "anomalies": dashboard.anomaly_list(anomalies),
        "explorer": dashboard.explorer(kpis),
    }
    version_file = _current_version_file(warehouse)
    version_dir = f"dashboard/{new_run_id()}"
    writes = [
        partial(df.write.parquet, f"{warehouse.root}/{version_dir}/{name}")
        for name, df in datasets.items()
    ]
    run_concurrently(warehouse.spark, *writes)
    version_file.save(
        {
            "folder": version_dir,
            "schemas": {name: to_ddl(dict(df.dtypes)) for name, df in datasets.items()},
        }
    )
    log.info("published %s", version_dir)
    return True


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current dashboard datasets by name, or an empty dict if nothing has been published."""
    manifest = _current_version_file(warehouse).content
    return {
        name: warehouse.spark.read.schema(schema).parquet(
            f"{warehouse.root}/{manifest['folder']}/{name}"
        )
        for name, schema in manifest.get("schemas", {}).items()
    }


def export_orders(
    warehouse: Warehouse,
    facts: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> str:
    """Overwrite the denormalized order table. Returns its directory of plain Parquet, partitioned by `year=/month=`."""
    table = warehouse.table(WIDE_ORDERS)
    table.replace(wide_orders(facts, sellers, customers, products))
    return table.folders()[0]


def refresh_customer_sketches(
    warehouse: Warehouse, facts: DataFrame, period: DateRange = ALL_DAYS
) -> None:
    """Overwrite the daily customer sketches for `period`."""
    sketches = build_daily_customer_sketches(facts.filter(period.covers("dt")))
    replace_where(warehouse.table(CUSTOMER_SKETCHES), sketches, period.covers("dt"))


def _current_version_file(warehouse: Warehouse) -> StateFile:
    return StateFile(Folder(warehouse.spark, f"{warehouse.root}/dashboard"), "_current")
