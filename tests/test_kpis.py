"""Tests for the rolling average, the drop flag, and the KPI job that writes them."""

import pytest

from stallbook import DateRange
from stallbook.jobs.kpis import backfill_kpis, refresh_kpis, run_kpi_day
from stallbook.operators.kpis import seller_days, with_kpis
from stallbook.schemas import SELLER_KPIS
from tests.building import day, fact, make_facts_df
from tests.comparing import assert_same_rows


def compute_kpis(facts_df):
    return with_kpis(seller_days(facts_df)).select(*SELLER_KPIS.columns)


@pytest.mark.parametrize(
    ("amounts", "average", "flag"),
    [
        pytest.param([105] * 6 + [70], 100.0, False, id="exactly 70% of the average"),
        pytest.param([105] * 6 + ["69.99"], 699.99 / 7, True, id="a cent less"),
        pytest.param([9999] + [10] * 7, 10.0, False, id="the eighth row back is out"),
        pytest.param(
            [9999, None] + [10] * 6, 10.0, False, id="a null revenue takes a place"
        ),
        pytest.param([100, None], 100.0, False, id="a null revenue is not flagged"),
        pytest.param([None], None, False, id="no revenue at all"),
    ],
)
def test_latest_kpis_for_seller_with_orders_every_tenth_day(
    spark, amounts, average, flag
):
    facts_df = make_facts_df(
        spark, *(fact(10 * i, amount) for i, amount in enumerate(amounts))
    )
    latest_row = max(compute_kpis(facts_df).collect(), key=lambda row: row.dt)
    assert (latest_row.avg_7d, latest_row.drop_flag) == (pytest.approx(average), flag)


def test_null_seller_has_revenue_but_no_rolling_average(spark):
    kpis_df = compute_kpis(
        make_facts_df(spark, fact(0, 100, None), fact(1, 1, None), fact(1, 1, None))
    )
    assert_same_rows(
        kpis_df, [(None, day(0), 100, None, False), (None, day(1), 2, None, False)]
    )


def test_daily_runs_and_partial_backfills_match_full_backfill(spark, warehouse):
    rows = [fact(offset, 100 - 9 * offset) for offset in range(11)] + [
        fact(0, 50, "S2"),
        fact(9, 5, "S2"),
        fact(9, 5, None),
    ]
    rows += [fact(-40 * i, i, "S3") for i in range(1, 9)] + [fact(10, 1, "S3")]
    facts_df = make_facts_df(spark, *rows)
    backfill_kpis(warehouse, facts_df, DateRange(last=day(4)))
    backfill_kpis(warehouse, facts_df, DateRange(day(5), day(7)))
    for offset in (8, 9, 9, 10):
        run_kpi_day(warehouse, facts_df, day(offset))
    assert_same_rows(warehouse.read(SELLER_KPIS), compute_kpis(facts_df))


def test_daily_runs_skip_historical_partitions_unless_one_changed(
    spark, warehouse, days_read
):
    rows = [fact(offset, offset) for offset in range(23)] + [
        fact(offset, offset, "rare") for offset in (0, 1, 2, 21, 22)
    ]
    backfill_kpis(warehouse, make_facts_df(spark, *rows), DateRange(last=day(19)))
    run_kpi_day(warehouse, make_facts_df(spark, *rows), day(20))
    days_read.clear()
    run_kpi_day(warehouse, make_facts_df(spark, *rows), day(21))
    assert days_read[SELLER_KPIS.name] == {day(20)}
    assert_same_rows(
        warehouse.read(SELLER_KPIS),
        compute_kpis(make_facts_df(spark, *rows)).filter(f"dt < '{day(22)}'"),
    )

    corrected_df = make_facts_df(spark, *rows, fact(1, 500, "rare"))
    refresh_kpis(warehouse, corrected_df, [day(1)])
    run_kpi_day(warehouse, corrected_df, day(22))
    assert_same_rows(warehouse.read(SELLER_KPIS), compute_kpis(corrected_df))


def test_rerunning_past_day_updates_later_averages_but_not_later_flags(
    spark, warehouse
):
    backfill_kpis(warehouse, make_facts_df(spark, fact(0, 10), fact(1, 10)))
    run_kpi_day(warehouse, make_facts_df(spark, fact(0, 90), fact(1, 999)), day(0))
    assert_same_rows(
        warehouse.read(SELLER_KPIS),
        [("S1", day(0), 90, 90.0, False), ("S1", day(1), 10, 50.0, False)],
    )


def test_rerun_without_facts_clears_partition(spark, warehouse):
    backfill_kpis(warehouse, make_facts_df(spark, fact(0, 90), fact(1, 10)))
    run_kpi_day(warehouse, make_facts_df(spark), day(0))
    assert_same_rows(warehouse.read(SELLER_KPIS), [("S1", day(1), 10, 10.0, True)])


def test_refresh_restates_flags_and_rewrites_only_changed_partitions(spark, warehouse):
    rows = [fact(offset, 10) for offset in range(10)]
    backfill_kpis(warehouse, make_facts_df(spark, *rows))
    unaffected_days = [day(0), day(8), day(9)]
    original_dirs = warehouse.table(SELLER_KPIS).folders(unaffected_days)

    corrected_df = make_facts_df(spark, *rows, fact(1, 700))
    changes_df = refresh_kpis(warehouse, corrected_df, [day(1)])
    expected = [(day(offset), "update", offset > 1) for offset in range(1, 8)]
    assert_same_rows(changes_df.select("dt", "change_type", "drop_flag"), expected)
    assert_same_rows(warehouse.read(SELLER_KPIS), compute_kpis(corrected_df))
    assert warehouse.table(SELLER_KPIS).folders(unaffected_days) == original_dirs


def test_refresh_for_late_order_reads_from_start_of_its_month(
    spark, warehouse, days_read
):
    rows = [fact(offset, offset) for offset in range(120)] + [
        fact(offset, offset, "rare") for offset in (0, 40, 118)
    ]
    backfill_kpis(warehouse, make_facts_df(spark, *rows), DateRange(last=day(118)))
    run_kpi_day(warehouse, make_facts_df(spark, *rows), day(119))
    days_read.clear()
    corrected_df = make_facts_df(spark, *rows, fact(118, 500, "rare"))
    refresh_kpis(warehouse, corrected_df, [day(118)])
    assert min(days_read[SELLER_KPIS.name]) == day(118).replace(day=1)
    assert_same_rows(warehouse.read(SELLER_KPIS), compute_kpis(corrected_df))
