"""Tests for revenue drop reports and rule variants, using datasets small enough to verify by hand."""

from stallbook.analytics import drop_reports, drop_rules
from stallbook.schemas import DIM_PRODUCT, DIM_SELLER
from tests.building import (
    day,
    make_delivery,
    fact,
    make_facts_df,
    make_feed_df,
    make_df,
)
from tests.comparing import assert_same_rows


def make_revenue_series(revenue_by_day, seller="S1"):
    return [
        fact(offset, amount, seller, order_id=f"{seller} {offset}")
        for offset, amount in revenue_by_day.items()
    ]


def test_baseline_uses_seven_day_lookback_and_skips_days_without_revenue(spark):
    assert_same_rows(
        drop_reports.compute_baselines(
            make_facts_df(spark, *make_revenue_series({0: 100, 1: None, 7: 50, 8: 75}))
        ).drop("seller_id"),
        [
            (day(0), 100, 0, None, None),
            (day(1), None, 1, 100.0, None),
            (day(7), 50, 1, 100.0, 0.5),
            (day(8), 75, 1, 50.0, -0.5),
        ],
    )


def test_drop_flag_and_anomaly_rule_can_trigger_independently(spark):
    revenues_by_seller = {
        "both": {8: 100, 9: 10},
        "flag": {0: 100, 9: 10},
        "anomaly": {8: 100, 9: 70},
        "neither": {8: 100, 9: 71},
    }
    facts_df = make_facts_df(
        spark,
        *(
            row
            for seller, revenues in revenues_by_seller.items()
            for row in make_revenue_series(revenues, seller)
        ),
    )
    expected = [(day(0), 0, 0, 0, 1), (day(8), 0, 0, 0, 3), (day(9), 1, 1, 1, 1)]
    assert_same_rows(drop_reports.compute_rule_agreement(facts_df), expected)


def test_day_without_drop_ends_anomaly_episode(spark):
    episodes_df = drop_reports.find_anomaly_episodes(
        make_facts_df(spark, *make_revenue_series({0: 100, 1: 60, 2: 20, 4: 30}))
    )
    assert_same_rows(
        episodes_df,
        [("S1", day(1), day(2), 2, 0.75, 100.0), ("S1", day(4), day(4), 1, 0.5, 30.0)],
    )


def test_threshold_sweep_uses_separate_baseline_per_setting(spark):
    facts_df = make_facts_df(
        spark,
        *make_revenue_series({0: 100, 1: 70, 10: 10}),
        *make_revenue_series({0: 0, 1: 5}, "S2"),
    )
    assert_same_rows(
        drop_reports.sweep_thresholds(facts_df, [7, 14], [30, 50]),
        [(7, 30, 1, 1, 1), (7, 50, 1, 0, 0), (14, 30, 2, 2, 1), (14, 50, 2, 1, 1)],
    )


def test_product_loss_uses_average_over_all_baseline_days(spark):
    sales = [
        (0, 40, "A"),
        (1, 40, "A"),
        (2, 10, "A"),
        (0, 20, "B"),
        (1, 20, None),
        (0, 2, "C"),
        (2, 5, "C"),
    ]
    losses_df = drop_reports.rank_product_losses(
        make_facts_df(
            spark,
            *(
                fact(offset, amount, product_id=product_id)
                for offset, amount, product_id in sales
            ),
        )
    )
    assert_same_rows(
        losses_df.drop("seller_id", "dt"),
        [(1, "A", 30.0), (2, "B", 10.0), (3, None, 10.0)],
    )


def test_late_arriving_orders_raise_withdraw_or_revise_historical_drops(spark):
    stored_amounts = {"raised": 90, "withdrawn": 50, "revised": 50, "same": 50}
    facts_df = make_facts_df(
        spark,
        *(
            row
            for seller, amount in stored_amounts.items()
            for row in make_revenue_series({0: 100, 1: amount}, seller)
        ),
    )
    feed_df = make_feed_df(
        spark,
        make_delivery(2, 0, 80, "raised"),
        make_delivery(2, 1, 21, "withdrawn"),
        make_delivery(2, 1, 70, "revised", order_id="revised 1"),
        make_delivery(2, 1, 50, "same", order_id="same 1"),
        make_delivery(2, 2, 1, "same"),
    )
    assert_same_rows(
        drop_reports.preview_restatements(facts_df, feed_df).drop("dt"),
        [
            ("raised", "raised", None, 0.5),
            ("withdrawn", "withdrawn", 0.5, None),
            ("revised", "revised", 0.5, 0.3),
        ],
    )


def test_segments_include_orders_without_dimension_match(spark):
    facts_df = make_facts_df(
        spark,
        *make_revenue_series({0: 100, 1: 100}),
        *make_revenue_series({0: 100, 1: 40}, None),
    )
    products_df = make_df(spark, DIM_PRODUCT, [("P1", None, "Toys")])
    sellers_df = make_df(spark, DIM_SELLER, [("S1", None, "FR")])
    assert_same_rows(
        drop_rules.find_segment_drops(facts_df, products_df, sellers_df).drop("dt"),
        [
            ("category", "Toys", 140, 200.0, 0.3),
            ("shop", "all", 140, 200.0, 0.3),
            ("country", "unknown", 40, 100.0, 0.6),
        ],
    )


def test_refunds_can_mask_net_revenue_drop(spark):
    facts_df = make_facts_df(
        spark,
        *make_revenue_series({0: 100, 1: 70}),
        fact(1, 30, status=" Refunded"),
        *make_revenue_series({0: 10, 1: 7}, "S2"),
    )
    drops_df = drop_rules.find_net_revenue_drops(facts_df).drop("dt", "baseline")
    assert_same_rows(drops_df, [("S1", 100, 70, True, 0.3), ("S2", 7, 7, False, 0.3)])


def test_weekday_baseline_is_median_of_at_least_four_same_weekdays_within_eight_weeks(
    spark,
):
    facts_df = make_facts_df(
        spark,
        *make_revenue_series(
            {-7: 9999, 0: 10, 14: 90, 21: 110, 49: 500, 55: 9999, 56: 70}
        ),
    )
    assert_same_rows(
        drop_rules.find_weekday_drops(facts_df), [("S1", day(56), 70, 4, 100.0, 0.3)]
    )


def test_inactivity_is_reported_while_five_of_last_seven_days_had_orders(spark):
    irregular_seller_rows = make_revenue_series(dict.fromkeys([0, 1, 2, 3, 9], 1), "S2")
    facts_df = make_facts_df(
        spark,
        *make_revenue_series({0: 10, 1: 20, 2: None, 3: 30, 4: 60}),
        *irregular_seller_rows,
    )
    assert_same_rows(
        drop_rules.find_inactive_days(facts_df),
        [("S1", day(offset), 5, day(4), 30.0) for offset in (5, 6, 7)],
    )
