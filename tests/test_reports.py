"""Test seller, pricing and customer reports against hand-computed results on small inputs."""

from datetime import date
from decimal import Decimal

from stallbook.analytics import customers, pricing, sellers
from stallbook.analytics.star import build_revenue_cube
from stallbook.schemas import DIM_PRODUCT, DIM_SELLER, PRODUCT_FEED
from tests.building import day, fact, make_facts_df, make_df
from tests.comparing import assert_same_rows

MARCH, APRIL, MAY = (date(2026, month, 1) for month in (3, 4, 5))


def test_scorecard_growth_requires_previous_month_and_ties_share_rank(spark):
    rows = [
        fact(0, 10),
        fact(30, 10),
        fact(31, 5, status="CANCELLED"),
        fact(0, 10, "S2"),
        fact(60, 1, "S2"),
    ]
    sellers_df = make_df(
        spark, DIM_SELLER, [(key, None, "FR") for key in ("S1", "S2", "S3")]
    )
    assert_same_rows(
        sellers.build_monthly_scorecards(
            make_facts_df(spark, *rows, fact(0, None, "S3"), fact(0, 1, "S4")),
            sellers_df,
        ),
        [
            ("S1", MARCH, "FR", 1, 10, None, 1, 0.0),
            ("S2", MARCH, "FR", 1, 10, None, 1, 0.0),
            ("S3", MARCH, "FR", 1, 0, None, 3, 0.0),
            ("S4", MARCH, "unknown", 1, 1, None, 1, 0.0),
            ("S1", APRIL, "FR", 2, 15, 0.5, 1, 0.5),
            ("S2", MAY, "FR", 1, 1, None, 1, 0.0),
        ],
    )


def test_revenue_bridge_decomposes_month_over_month_change(spark):
    revenues = {"A": {0: 10, 30: 15, 60: 12}, "B": {0: 7, 60: 2}, "C": {30: 4, 60: 4}}
    facts_df = make_facts_df(
        spark,
        *(
            fact(offset, amount, key)
            for key, daily in revenues.items()
            for offset, amount in daily.items()
        )
    )
    assert_same_rows(
        sellers.build_revenue_bridge(facts_df),
        [
            (MARCH, "new", 2, 17),
            *[(APRIL, "grown", 1, 5), (APRIL, "lost", 1, -7), (APRIL, "new", 1, 4)],
            *[(MAY, "shrunk", 1, -3), (MAY, "returned", 1, 2), (MAY, "steady", 1, 0)],
        ],
    )


def test_top_products_break_ties_by_id_and_report_share_of_total_product_revenue(spark):
    sales = [("C", 3), ("C", 3), ("B", 2), ("A", 2), (None, 9)]
    facts_df = make_facts_df(
        spark, *(fact(0, amount, product_id=key) for key, amount in sales)
    )
    top_products_df = sellers.get_top_products_per_seller(
        facts_df, make_df(spark, DIM_PRODUCT, [("C", "Cup")]), limit=2
    )
    assert_same_rows(
        top_products_df, [("S1", 1, "C", "Cup", 6, 0.6), ("S1", 2, "A", None, 2, 0.2)]
    )


def test_tier_ends_when_preceding_cumulative_share_reaches_threshold(spark):
    revenues = {"b": 40, "a": 40, "c": 15, "d": 5, "zero": 0, None: 99}
    assert_same_rows(
        sellers.compute_revenue_concentration(
            make_facts_df(
                spark, *(fact(0, amount, key) for key, amount in revenues.items())
            )
        ),
        [
            ("a", 1, 40, 0.4, "A"),
            ("b", 2, 40, 0.8, "A"),
            ("c", 3, 15, 0.95, "B"),
            ("d", 4, 5, 1.0, "C"),
        ],
    )


def test_price_outlier_thresholds_are_half_and_twice_the_lower_median(spark):
    orders = [fact(0, amount) for amount in (5, "5.01", 10, 11, "19.99")] + [
        fact(0, 40, quantity=2)
    ]
    small_sample = [fact(0, amount, "S2") for amount in (1, 1, 1, 99)]
    outliers_df = pricing.find_price_outliers(
        make_facts_df(spark, *orders, *small_sample)
    ).select("unit_price", "usual_price", "direction")
    assert_same_rows(outliers_df, [(5, 10, "low"), (20, 10, "high")])


def test_orders_use_latest_positive_list_price_as_of_order_date(spark):
    list_prices = [(2, 9), (2, 10), (4, 10), (5, 0), (6, 20)]
    feed_df = make_df(
        spark,
        PRODUCT_FEED,
        [
            (i, day(offset), "P1", None, None, Decimal(price))
            for i, (offset, price) in enumerate(list_prices)
        ],
    )
    assert_same_rows(
        pricing.build_list_price_history(feed_df),
        [("P1", day(2), day(6), 10, None), ("P1", day(6), None, 20, 10)],
    )

    priced = [fact(2, 10), fact(5, 25, quantity=2), fact(6, 25)]
    unpriced = [
        fact(1),
        fact(6, None),
        fact(6, quantity=0),
        fact(6, seller="S2", product_id=None),
    ]
    comparison_df = pricing.compare_to_list_prices(
        make_facts_df(spark, *priced, *unpriced), feed_df
    )
    assert_same_rows(
        comparison_df, [("S1", 3, 3, 60, 50, 1.2), ("S2", 0, 1, None, None, None)]
    )


def test_revenue_cube_counts_distinct_customers_in_every_grouping_set(spark):
    facts_df = make_facts_df(
        spark,
        fact(0, 1),
        fact(30, 2, quantity=3),
        fact(0, None, "S2", customer_id=None),
    )
    cube_df = build_revenue_cube(
        facts_df,
        make_df(spark, DIM_SELLER, [("S1", None, "FR")]),
        make_df(spark, DIM_PRODUCT, []),
    )
    cells = [
        *[
            (MARCH, "FR", 1, 1, 1, 1),
            (APRIL, "FR", 1, 3, 2, 1),
            (None, "FR", 2, 4, 3, 1),
        ],
        *[(MARCH, "unknown", 1, 1, None, 0), (None, "unknown", 1, 1, None, 0)],
        *[
            (MARCH, None, 2, 2, 1, 1),
            (APRIL, None, 1, 3, 2, 1),
            (None, None, 3, 5, 3, 1),
        ],
    ]
    assert_same_rows(
        cube_df,
        [
            (*cell[:2], category, *cell[2:])
            for cell in cells
            for category in ("unknown", None)
        ],
    )


def test_cohorts_start_on_mondays(spark):
    orders = [("A", 0), ("B", 6), ("B", 7), ("B", 8), ("C", 7), (None, 7)]
    assert_same_rows(
        customers.compute_cohort_retention(
            make_facts_df(
                spark, *(fact(offset, customer_id=key) for key, offset in orders)
            )
        ),
        [(day(0), 0, 2, 1.0, 20), (day(0), 1, 1, 0.5, 20), (day(7), 0, 1, 1.0, 10)],
    )


def test_rfm_scores_count_strictly_lower_ranked_customers(spark):
    orders = [
        ("A", 0, 9),
        ("B", 1, 5),
        ("B", 2, 4),
        ("C", 2, None),
        ("D", 3, 1),
        (None, 4, 1),
    ]
    assert_same_rows(
        customers.compute_rfm_scores(
            make_facts_df(
                spark,
                *(
                    fact(offset, amount, customer_id=key)
                    for key, offset, amount in orders
                )
            )
        ),
        [
            ("A", 4, 1, 9, 1, 1, 3),
            ("B", 2, 2, 9, 2, 4, 3),
            ("C", 2, 1, 0, 2, 1, 1),
            ("D", 1, 1, 1, 4, 1, 2),
        ],
    )
