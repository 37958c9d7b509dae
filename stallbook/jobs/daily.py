"""Multi-step pipelines that resume after an interruption."""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import (
    ALL_DAYS,
    DateRange,
    is_in_days,
    collect_distinct_days,
    expand_days,
)
from stallbook.jobs.anomalies import store_anomalies
from stallbook.jobs.ingest import (
    get_batch_markers,
    filter_batches_by_day,
    ingest_days,
    replace_raw_days,
)
from stallbook.jobs.kpis import store_seller_days
from stallbook.jobs.loading import add_members
from stallbook.jobs.merges import upsert
from stallbook.jobs.progress import StepListener, Steps, run_resumably
from stallbook.jobs.screening import REJECTED_BATCHES, validate_batches, check_facts
from stallbook.operators.anomalies import (
    LOOKBACK_DAYS,
    REVENUE_DROP,
    closing_figures,
    is_drop,
    to_anomaly_rows,
)
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    EXACT_MEAN,
    FACT_ORDERS,
    MONEY_SUM,
    TableSpec,
)
from stallbook.session import run_concurrently, materialize_as_parquet
from stallbook.sources.warehouse import Warehouse

# Point-in-time seller metrics at the end of each run date. Later batches update the facts but not this snapshot.
CLOSING_METRICS = TableSpec(
    "closing_figures",
    {
        "seller_id": "string",
        "dt": "date",
        "n_orders": "bigint",
        "revenue": MONEY_SUM,
        "baseline": EXACT_MEAN,
    },
    key=("seller_id", "dt"),
    day_column="dt",
)


def run_daily_pipeline(
    warehouse: Warehouse,
    feed: DataFrame,
    period: DateRange = ALL_DAYS,
    rerun: bool = False,
    after_step: StepListener | None = None,
) -> None:
    """Run ingestion, the warehouse build, KPIs and anomaly detection for a run date or date range.

    A range produces the same tables as running each day in order, but executes each step only once:
    each day's metrics are snapshotted as of its own batch before all batches are upserted into the facts.
    Previously completed days are skipped, unless `rerun` is set or their batch, or an earlier batch in the
    range, has since landed or changed.
    """
    job = "daily_chain"

    def build_steps(days: list[date]) -> Steps:
        @cache
        def get_valid_orders() -> DataFrame:
            return validate_batches(
                warehouse,
                materialize_as_parquet(warehouse.lake.read_batches(days)),
                job,
            )

        return {
            "ingest": lambda: ingest_days(warehouse, feed, days),
            "check_before": lambda: check_facts(warehouse),
            "closing_figures": lambda: _snapshot_closing_metrics(
                warehouse, get_valid_orders(), days, job
            ),
            "dimensions": lambda: add_members(warehouse, get_valid_orders()),
            "facts": lambda: upsert(warehouse.table(FACT_ORDERS), get_valid_orders()),
            "check_after": lambda: check_facts(warehouse),
            "publishing": lambda: _publish_metrics(warehouse, days),
        }

    run_resumably(
        warehouse, job, get_batch_markers(feed, period), build_steps, rerun, after_step
    )


def load_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    period: DateRange = ALL_DAYS,
    rerun: bool = False,
    after_step: StepListener | None = None,
) -> None:
    """Load the feed directly into the raw, dimension and fact tables without publishing metrics."""
    job = "feed_load"

    def build_steps(days: list[date]) -> Steps:
        @cache
        def get_valid_orders() -> DataFrame:
            return validate_batches(warehouse, filter_batches_by_day(feed, days), job)

        return {
            "raw": lambda: replace_raw_days(warehouse, feed, days),
            "dimensions": lambda: add_members(warehouse, get_valid_orders()),
            "facts": lambda: upsert(warehouse.table(FACT_ORDERS), get_valid_orders()),
        }

    run_resumably(
        warehouse, job, get_batch_markers(feed, period), build_steps, rerun, after_step
    )


def _snapshot_closing_metrics(
    warehouse: Warehouse, orders: DataFrame, days: list[date], job: str
) -> None:
    snapshot_table = warehouse.table(CLOSING_METRICS)
    required_days = expand_days(days, before=LOOKBACK_DAYS)
    if any(day >= days[0] for day in snapshot_table.days()):
        # Later batches may have overwritten the facts as of these days. Read the earlier versions from the lake.
        lookback_days = required_days.intersection(snapshot_table.days()).difference(
            days
        )
        rejected_days = collect_distinct_days(
            warehouse.read(REJECTED_BATCHES, lookback_days).filter(
                F.col("refused_by") == job
            ),
            "batch_dt",
        )
        orders = orders.unionByName(
            warehouse.lake.read_batches(lookback_days.difference(rejected_days))
        )
    facts = warehouse.table(FACT_ORDERS).read(required_days)
    snapshot_table.replace_days(
        closing_figures(
            facts, orders.filter(is_in_days("dt", required_days)), ARRIVAL_COLUMNS, days
        ),
        days,
    )


def _publish_metrics(warehouse: Warehouse, days: list[date]) -> None:
    metrics = warehouse.table(CLOSING_METRICS).read(days)
    drops = metrics.filter(F.col("seller_id").isNotNull() & is_drop())
    run_concurrently(
        warehouse.spark,
        lambda: store_seller_days(
            warehouse, metrics.drop("baseline"), days, restate_flags=False
        ),
        lambda: store_anomalies(
            warehouse, to_anomaly_rows(drops), [REVENUE_DROP], days
        ),
    )
