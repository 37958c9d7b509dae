"""Test iterative computations against plain Python reference implementations on the edge-case dataset."""

import json
import math
from collections import defaultdict
from contextlib import suppress
from fractions import Fraction
from statistics import mean

from stallbook.analytics.drop_rules import find_masked_drops
from stallbook.analytics.series import detect_level_shifts, fit_revenue_trends
from stallbook.plans.anomalies import anomaly_masked_baseline
from stallbook.plans.customers import customer_identity_clusters
from stallbook.plans.sellers import seller_price_factors, seller_smoothed_baseline
from tests.building import day, fact, make_facts_df
from tests.comparing import assert_same_rows, fetch_rows

SELLER_DAYS_SQL = """
    SELECT seller_id, dt, sum(total_amount) FROM fact_orders
    WHERE seller_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL ORDER BY dt"""


def test_smoothed_baseline_matches_reference(spark, awkward_dir):
    expected, states = [], {}
    for seller, dt, revenue in fetch_rows(awkward_dir, SELLER_DAYS_SQL):
        level, spread = states.get(seller, (float(revenue), 0.0))
        residual = float(revenue) - level
        states[seller] = (level + residual / 4, spread * 0.75 + abs(residual) / 4)
        expected.append((seller, dt, revenue, *states[seller]))
    assert_same_rows(seller_smoothed_baseline(spark, awkward_dir), expected)


def test_masked_drops_match_reference(spark, awkward_dir):
    expected, normal_days = [], defaultdict(dict)
    for seller, dt, revenue in fetch_rows(awkward_dir, SELLER_DAYS_SQL):
        window = [
            amount
            for prior_dt, amount in normal_days[seller].items()
            if (dt - prior_dt).days <= 7
        ]
        if sum(window) and (
            drop_ratio := 1 - Fraction(revenue) / mean(window)
        ) >= Fraction(3, 10):
            expected.append(
                (
                    seller,
                    dt,
                    revenue,
                    len(window),
                    float(mean(window)),
                    float(drop_ratio),
                )
            )
        else:
            normal_days[seller][dt] = Fraction(revenue)
    assert_same_rows(anomaly_masked_baseline(spark, awkward_dir), expected)


def test_sustained_drop_is_flagged_until_baseline_window_has_no_normal_days(spark):
    drops_df = find_masked_drops(
        make_facts_df(
            spark, fact(0, 100), *(fact(offset, 70) for offset in range(1, 12))
        )
    )
    assert_same_rows(
        drops_df.select("dt", "drop_ratio"),
        [(day(offset), 0.3) for offset in range(1, 8)],
    )


def test_price_factors_match_reference(spark, awkward_dir):
    orders = fetch_rows(
        awkward_dir,
        """SELECT seller_id, product_id, ln(total_amount::DOUBLE / quantity) FROM fact_orders
           WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0""",
    )
    seller_effects = {seller: 0.0 for seller, _, _ in orders}
    product_effects = {product: 0.0 for _, product, _ in orders}
    for _ in range(10):
        product_effects = {
            key: mean(y - seller_effects[s] for s, p, y in orders if p == key)
            for key in product_effects
        }
        seller_effects = {
            key: mean(y - product_effects[p] for s, p, y in orders if s == key)
            for key in seller_effects
        }
    expected = [
        (key, sum(s == key for s, _, _ in orders), math.exp(effect))
        for key, effect in seller_effects.items()
    ]
    assert_same_rows(seller_price_factors(spark, awkward_dir), expected)


def test_identity_clusters_match_reference(spark, awkward_dir):
    customer_emails = fetch_rows(
        awkward_dir, "SELECT customer_id, email FROM dim_customer"
    )
    for (payload,) in fetch_rows(awkward_dir, "SELECT payload FROM raw_orders"):
        with suppress(ValueError, KeyError, TypeError):
            order = json.loads(payload)
            if isinstance(order["customer_id"], str) and isinstance(
                order["customer_email"], str
            ):
                customer_emails.append((order["customer_id"], order["customer_email"]))

    clusters = {customer: {customer} for customer, _ in customer_emails}
    customer_by_email = {}
    for customer, email in customer_emails:
        if email and "@" in email:
            merged = (
                clusters[customer]
                | clusters[
                    customer_by_email.setdefault(email.strip(" ").lower(), customer)
                ]
            )
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (customer, min(cluster), len(cluster)) for customer, cluster in clusters.items()
    ]
    assert_same_rows(customer_identity_clusters(spark, awkward_dir), expected)


def test_constant_revenue_has_no_trend_or_level_shift(spark):
    facts_df = make_facts_df(spark, *(fact(offset, "19.99") for offset in range(30)))
    (trend,) = fit_revenue_trends(facts_df).collect()
    assert (trend.slope, trend.intercept, trend.r_squared) == (0.0, 19.99, None)
    assert detect_level_shifts(facts_df).isEmpty()


def test_level_shift_ties_resolve_to_earliest_date(spark):
    facts_df = make_facts_df(
        spark, *(fact(offset, 10) for offset in [*range(14), *range(28, 42)])
    )
    assert_same_rows(detect_level_shifts(facts_df), [("S1", day(14), 10.0, 5.0)])
