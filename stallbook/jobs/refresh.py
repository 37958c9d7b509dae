"""Restate published metrics after late-arriving and corrected orders.

The daily jobs publish point-in-time metrics once per day. This job incrementally applies subsequent changes.
"""

import logging
from datetime import date

from stallbook.days import expand_days
from stallbook.jobs.anomalies import store_anomalies
from stallbook.jobs.kpis import store_seller_days
from stallbook.jobs.progress import changed_days
from stallbook.operators.anomalies import (
    LOOKBACK_DAYS,
    REVENUE_DROP,
    revenue_drops_for_days,
    to_anomaly_rows,
)
from stallbook.operators.kpis import seller_days
from stallbook.schemas import FACT_ORDERS
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_metrics(warehouse: Warehouse) -> list[date]:
    """Recompute the KPIs and revenue drops affected by fact changes. Returns the changed order dates."""
    fact_table = warehouse.table(FACT_ORDERS)
    with changed_days(warehouse, fact_table, "refresh") as changed:
        days = sorted(changed - {None})
        log.info("the facts of %d days have changed since the last refresh", len(days))
        if days:
            store_seller_days(
                warehouse, seller_days(fact_table.read(days)), days, restate_flags=True
            )
            affected_days = expand_days(days, after=LOOKBACK_DAYS)
            drops = revenue_drops_for_days(
                fact_table.read(expand_days(affected_days, before=LOOKBACK_DAYS)),
                affected_days,
            )
            store_anomalies(
                warehouse, to_anomaly_rows(drops), [REVENUE_DROP], affected_days
            )
    return days
