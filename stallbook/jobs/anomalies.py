"""Anomaly detection job. The anomaly table is shared with other monitors, whose rows are preserved."""

from collections.abc import Container, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.analytics.drop_rules import ADDITIONAL_METRICS, find_metric_anomalies
from stallbook.days import ALL_DAYS, DateRange
from stallbook.jobs.merges import replace_where
from stallbook.operators.anomalies import (
    DROP_PERCENT,
    LOOKBACK_DAYS,
    REVENUE_DROP,
    to_anomaly_rows,
    revenue_drops,
)
from stallbook.schemas import ANOMALY_LOG
from stallbook.sources.warehouse import Warehouse


def detect_revenue_drops(
    warehouse: Warehouse,
    facts: DataFrame,
    period: DateRange = ALL_DAYS,
    threshold_pct: int = DROP_PERCENT,
) -> None:
    """Overwrite the revenue drop anomalies for `period`, reading its facts plus a one-week lookback."""
    drops = revenue_drops(_filter_with_lookback(facts, period), threshold_pct).filter(
        period.covers("dt")
    )
    store_anomalies(
        warehouse, to_anomaly_rows(drops, threshold_pct), [REVENUE_DROP], period
    )


def detect_additional_anomalies(
    warehouse: Warehouse,
    facts: DataFrame,
    period: DateRange = ALL_DAYS,
    metrics: Sequence[str] = tuple(ADDITIONAL_METRICS),
) -> None:
    """Overwrite the anomalies for `metrics` in `period`. Defaults to revenue spikes, order drops and buyer drops."""
    anomalies = find_metric_anomalies(
        _filter_with_lookback(facts, period), metrics
    ).filter(period.covers("dt"))
    store_anomalies(warehouse, anomalies, metrics, period)


def store_anomalies(
    warehouse: Warehouse,
    anomalies: DataFrame,
    metrics: Sequence[str],
    days: Container[date],
) -> None:
    """Overwrite the rows for the given metrics and days with `anomalies`. An empty input clears them."""
    replace_where(
        warehouse.table(ANOMALY_LOG), anomalies, F.col("metric").isin(*metrics), days
    )


def _filter_with_lookback(facts: DataFrame, period: DateRange) -> DataFrame:
    return facts.filter(period.with_lookback(LOOKBACK_DAYS).covers("dt"))
