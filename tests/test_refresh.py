"""Test the incremental refresh of metrics for changed fact partitions."""

import pytest

from stallbook.jobs import refresh
from stallbook.operators.anomalies import to_anomaly_rows, revenue_drops
from stallbook.operators.kpis import seller_days, with_kpis
from stallbook.schemas import ANOMALY_LOG, FACT_ORDERS, SELLER_KPIS
from tests.building import day, fact, make_facts_df
from tests.comparing import assert_same_rows


def test_refresh_processes_only_changed_partitions_and_matches_full_recompute(
    spark, warehouse
):
    amounts = {0: 100, 1: 10, 2: 100, 8: 60, 20: 100, 21: 10}
    fact_table = warehouse.table(FACT_ORDERS)
    fact_table.replace(
        make_facts_df(
            spark, *(fact(offset, amount) for offset, amount in amounts.items())
        )
    )
    assert refresh.refresh_metrics(warehouse) == list(map(day, amounts))
    assert refresh.refresh_metrics(warehouse) == []

    fact_table.replace_days(make_facts_df(spark, fact(1, 200)), [day(1), day(20)])
    assert refresh.refresh_metrics(warehouse) == [day(1), day(20)]
    assert_same_rows(
        warehouse.read(SELLER_KPIS),
        with_kpis(seller_days(fact_table.read())).select(*SELLER_KPIS.columns),
    )
    assert_same_rows(
        warehouse.read(ANOMALY_LOG), to_anomaly_rows(revenue_drops(fact_table.read()))
    )
    assert_same_rows(warehouse.read(ANOMALY_LOG).select("dt"), [(day(2),), (day(8),)])


def test_partitions_are_reprocessed_after_failed_refresh(spark, warehouse, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    warehouse.table(FACT_ORDERS).replace(make_facts_df(spark, fact(0)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "store_anomalies", raise_connection_error)
        refresh.refresh_metrics(warehouse)
    assert refresh.refresh_metrics(warehouse) == [day(0)]
