"""Tests for revenue-drop boundary cases and the job that writes the anomaly log."""

import pytest

from stallbook import DateRange
from stallbook.jobs.anomalies import detect_additional_anomalies, detect_revenue_drops
from stallbook.operators.anomalies import to_anomaly_rows, revenue_drops
from stallbook.plans.common import read
from stallbook.schemas import ANOMALY_LOG, FACT_ORDERS
from tests.building import day, fact, make_facts_df, make_df
from tests.comparing import assert_same_rows

LARGE_AMOUNT = 9_000_000_000_000_000


@pytest.mark.parametrize(
    ("earlier", "today", "drop"),
    [
        pytest.param(dict.fromkeys(range(-7, 0), 100), 70, 0.3, id="exactly 30%"),
        pytest.param(dict.fromkeys(range(-7, 0), 100), "70.01", None, id="a cent more"),
        pytest.param(
            {-1: "0.10", -2: "0.10", -3: "0.10"}, "0.07", 0.3, id="exactly 30% in cents"
        ),
        pytest.param(
            {-1: LARGE_AMOUNT, -2: LARGE_AMOUNT},
            f"{LARGE_AMOUNT * 7 // 10}.01",
            None,
            id="a cent that a double would lose",
        ),
        pytest.param({-1: 100}, 90, None, id="a small fall"),
        pytest.param({-8: 1000, -7: 100}, 50, 0.5, id="the eighth day back is out"),
        pytest.param({-20: 100, -10: 100}, 1, None, id="no baseline"),
        pytest.param({-1: 100, -2: -100}, -50, None, id="a baseline of 0"),
        pytest.param({-1: -100}, -60, 0.4, id="a negative baseline"),
        pytest.param({-1: -100}, -200, None, id="further below a negative baseline"),
        pytest.param(
            {-1: 100, -2: None}, 50, 0.5, id="a null day is not in the baseline"
        ),
        pytest.param({-1: 100}, None, None, id="a null day is not judged"),
    ],
)
def test_revenue_drop_detection_for_single_day(spark, earlier, today, drop):
    facts_df = make_facts_df(
        spark,
        fact(0, today),
        *(fact(day_offset, amount) for day_offset, amount in earlier.items()),
    )
    detected_drops = [
        row.value
        for row in to_anomaly_rows(revenue_drops(facts_df)).collect()
        if row.dt == day(0)
    ]
    assert detected_drops == ([] if drop is None else [drop])


def test_run_overwrites_only_target_day_and_metric_even_without_anomalies(
    spark, warehouse
):
    unaffected_rows = [
        ("S1", day(1), "stock_out", 1.0, 1.0),
        ("S1", day(1), None, 1.0, 1.0),
        ("S1", day(0), "revenue_drop", 1.0, 1.0),
        ("S1", None, "revenue_drop", 1.0, 1.0),
    ] * 2
    warehouse.table(ANOMALY_LOG).replace(
        make_df(spark, ANOMALY_LOG, [*unaffected_rows, ("S9", day(1), "revenue_drop")])
    )

    detect_revenue_drops(
        warehouse, make_facts_df(spark, fact(0, 100), fact(1, 50)), DateRange.of(day(1))
    )
    assert_same_rows(
        warehouse.read(ANOMALY_LOG),
        [*unaffected_rows, ("S1", day(1), "revenue_drop", 0.5, 0.3)],
    )
    detect_revenue_drops(
        warehouse, make_facts_df(spark, fact(0, 100)), DateRange.of(day(1))
    )
    assert_same_rows(warehouse.read(ANOMALY_LOG), unaffected_rows)


def test_incremental_runs_match_full_backfill(spark, warehouse, awkward_dir):
    facts_df = read(spark, awkward_dir, FACT_ORDERS)
    for period in (
        DateRange(day(13)),
        DateRange.of(day(12)),
        DateRange.of(day(11)),
        DateRange(last=day(11)),
    ):
        detect_revenue_drops(warehouse, facts_df, period)
    assert_same_rows(
        warehouse.read(ANOMALY_LOG), to_anomaly_rows(revenue_drops(facts_df))
    )


def test_additional_metrics_can_be_overwritten_independently(spark, warehouse):
    detect_additional_anomalies(
        warehouse,
        make_facts_df(spark, fact(0, 5), fact(0, 5, customer_id="C2"), fact(1, 20)),
    )
    detect_additional_anomalies(
        warehouse, make_facts_df(spark), DateRange.of(day(1)), ["order_drop"]
    )
    assert_same_rows(
        warehouse.read(ANOMALY_LOG),
        [
            ("S1", day(1), "revenue_spike", 1.0, 1.0),
            ("S1", day(1), "buyer_drop", 0.5, 0.3),
        ],
    )
