"""Tests for the models: holdout accuracy, absence of data leakage and valid output on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.analytics.incidents import assign_drops_to_incidents, summarise_incidents
from stallbook.models.churn import churn_scores
from stallbook.models.forecast import revenue_forecasts
from stallbook.models.logistic import fit_logistic_regression
from stallbook.models.mispricing import mispricing_scores
from stallbook.models.outliers import outlier_scores
from stallbook.models.recommendations import LOYALTY_WEIGHT, recommend
from stallbook.models.segments import segment_sellers
from stallbook.plans import models
from stallbook.plans.common import read
from stallbook.schemas import DIM_PRODUCT, DIM_SELLER, FACT_ORDERS, ORDER_AUDITS
from tests.building import day, fact, make_facts_df, make_df
from tests.comparing import assert_same_rows, fetch_rows


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positive = labels.sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )


def get_cutoff_date(input_dir, holdout_days):
    return fetch_rows(input_dir, f"SELECT max(dt) - {holdout_days} FROM fact_orders")[
        0
    ][0]


def test_forecasts_beat_zero_and_seasonal_naive_baselines(spark, sample_dir):
    daily_totals = fetch_rows(
        sample_dir,
        "SELECT seller_id, dt, coalesce(sum(total_amount), 0) FROM fact_orders GROUP BY ALL",
    )
    revenue = defaultdict(int, {(s, dt): amount for s, dt, amount in daily_totals})
    cutoff = get_cutoff_date(sample_dir, 14)
    errors = defaultdict(list)
    for seller, dt, actual, forecast in models.seller_revenue_forecast(
        spark, sample_dir
    ).collect():
        assert actual == revenue[seller, dt]
        naive_forecast = revenue[seller, cutoff - timedelta((cutoff - dt).days % 7)]
        errors[seller].append(
            np.array([forecast, 0, float(naive_forecast)]) - float(actual)
        )

    active_sellers = {
        seller
        for seller, dt, _ in daily_totals
        if seller is not None and 0 <= (cutoff - dt).days < 28
    }
    assert {
        seller: len(daily_errors) for seller, daily_errors in errors.items()
    } == dict.fromkeys(active_sellers, 14)
    model_rmse, zero_rmse, naive_rmse = sum(
        np.sqrt(np.mean(np.square(daily_errors), axis=0))
        for daily_errors in errors.values()
    )
    assert model_rmse < 0.9 * min(zero_rmse, naive_rmse)


def test_forecasts_capture_weekly_seasonality_and_ignore_facts_after_cutoff(spark):
    history = [
        fact(offset, 300 if offset % 7 == 5 else 100) for offset in range(70)
    ] + [fact(69, None, "S2")]
    forecasts = (
        revenue_forecasts(make_facts_df(spark, *history), day(69))
        .drop("actual")
        .collect()
    )
    assert sorted(row.dt for row in forecasts if row.forecast > 200) == [
        day(75),
        day(82),
    ]
    assert_same_rows(
        revenue_forecasts(make_facts_df(spark, *history, fact(72, 9999)), day(69)).drop(
            "actual"
        ),
        forecasts,
    )


def test_forecasts_are_robust_to_single_outlier_day(spark):
    facts_df = make_facts_df(
        spark, *(fact(offset, 100) for offset in range(70)), fact(68, 50_000)
    )
    assert all(
        90 < row.forecast < 125
        for row in revenue_forecasts(facts_df, day(69)).collect()
    )


def test_mispricing_classifier_meets_auc_threshold_on_holdout(spark, sample_dir):
    holdout_rows = (
        models.order_mispricing_classifier(spark, sample_dir)
        .where("fold = 'test'")
        .collect()
    )
    assert (
        compute_roc_auc(
            [row.label for row in holdout_rows], [row.score for row in holdout_rows]
        )
        > 0.9
    )


def test_mispricing_scores_every_order_without_label_leakage(spark, awkward_dir):
    facts_df = read(spark, awkward_dir, FACT_ORDERS)
    audits_df = read(spark, awkward_dir, ORDER_AUDITS)
    scored_rows = mispricing_scores(facts_df, audits_df, day(25)).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert_same_rows(
        [row[:4] for row in scored_rows],
        fetch_rows(
            awkward_dir,
            f"""SELECT order_id, dt, if(count(mispriced) = 0, 'unlabelled', if(dt > '{day(25)}', 'test', 'train')),
                       bool_or(mispriced)
                FROM fact_orders LEFT JOIN order_audits USING (order_id, dt) GROUP BY order_id, dt""",
        ),
    )
    rescored_df = mispricing_scores(
        facts_df, audits_df.where(F.col("dt") <= day(25)), day(25)
    )
    assert_same_rows(
        rescored_df.drop("fold", "label"),
        [(row.order_id, row.dt, row.score) for row in scored_rows],
    )


def test_churn_model_meets_auc_threshold_without_data_leakage(spark, large_sample_dir):
    scored_rows = models.seller_churn_scores(spark, large_sample_dir).collect()
    assert (
        compute_roc_auc(
            [row.churned for row in scored_rows], [row.score for row in scored_rows]
        )
        > 0.8
    )

    cutoff = get_cutoff_date(large_sample_dir, 28)
    rescored_df = churn_scores(
        read(spark, large_sample_dir, FACT_ORDERS).where(F.col("dt") <= cutoff), cutoff
    )
    assert_same_rows(
        rescored_df.select("seller_id", "score"),
        [(row.seller_id, row.score) for row in scored_rows],
    )


def test_churn_is_scored_without_training_examples(spark, awkward_dir):
    scored_rows = models.seller_churn_scores(spark, awkward_dir).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    expected_sql = f"""
        SELECT seller_id, count(*) FILTER (age BETWEEN 0 AND 27) AS n, min(age) >= 0
        FROM (SELECT *, DATE '{get_cutoff_date(awkward_dir, 28)}' - dt AS age FROM fact_orders)
        WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING n > 0"""
    assert_same_rows(
        [row[:3] for row in scored_rows], fetch_rows(awkward_dir, expected_sql)
    )


def test_segments_are_compact_and_assign_sellers_to_nearest_centroid(spark, sample_dir):
    rows = models.seller_segments(spark, sample_dir).collect()
    features = np.array(
        [
            (math.log(r.n_orders), r.n_days, r.weekend_share, math.log1p(r.mean_amount))
            for r in rows
        ]
    )
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        [row.segment for row in rows]
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        np.square(features - centroids[segments]).sum()
        < 0.45 * np.square(features).sum()
    )
    assert (
        np.mean(np.square(features[:, None] - centroids).sum(2).argmin(1) == segments)
        > 0.97
    )


def test_seller_features_match_sql_on_edge_cases(spark, awkward_dir):
    expected_sql = """
        SELECT seller_id, count(*), count(DISTINCT dt), avg((isodow(dt) > 5)::INT), avg(abs(total_amount))
        FROM fact_orders WHERE seller_id IS NOT NULL GROUP BY seller_id"""
    assert_same_rows(
        models.seller_segments(spark, awkward_dir).drop("segment"),
        fetch_rows(awkward_dir, expected_sql),
    )


def test_sellers_with_identical_features_share_one_segment(spark):
    segments_df = segment_sellers(
        make_facts_df(spark, fact(0, None, "S1"), fact(0, None, "S2"))
    )
    assert_same_rows(
        segments_df, [("S1", 1, 1, 0.0, 0.0, 0), ("S2", 1, 1, 0.0, 0.0, 0)]
    )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    purchases = defaultdict(set)
    holdout_purchases = set()
    cutoff = get_cutoff_date(sample_dir, 14)
    orders_sql = "SELECT customer_id c, product_id p, dt FROM fact_orders WHERE c IS NOT NULL AND p IS NOT NULL"
    for customer, product, dt in fetch_rows(sample_dir, orders_sql):
        if dt <= cutoff:
            purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (c, p)
        for c in purchases
        for p in [p for p in popularity_ranking if p not in purchases[c]][:10]
    }

    recommendations = {
        (c, p)
        for c, _, p in models.product_recommendations(spark, sample_dir).collect()
    }
    assert len(recommendations) == len(baseline)
    assert len(recommendations & holdout_purchases) > 2 * len(
        baseline & holdout_purchases
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(6)

    def sample_skewed_id(prefix, n):
        return f"{prefix}{int(rng.paretovariate(0.3)) % n}"

    orders = [
        (
            sample_skewed_id("C", 30),
            rng.choice([None, "shop", sample_skewed_id("S", 9)]),
            sample_skewed_id("P", 200),
        )
        for _ in range(900)
    ]
    buyers = defaultdict(lambda: defaultdict(set))
    weights = defaultdict(Counter)
    for customer, seller, product in orders:
        for scope, weight in {seller: LOYALTY_WEIGHT, None: 1}.items():
            buyers[scope][product].add(customer)
            weights[customer][scope] += weight

    expected = []
    for customer in weights:
        scores = Counter()
        for scope, weight in weights[customer].items():
            ranking = sorted(
                (-len(buyer_ids), product)
                for product, buyer_ids in buyers[scope].items()
            )
            scores |= Counter(
                {
                    product: Fraction(weight, rank)
                    for rank, (_, product) in enumerate(ranking, 1)
                }
            )
        candidates = sorted(
            (-score, product)
            for product, score in scores.items()
            if customer not in buyers[None][product]
        )
        expected += [
            (customer, position, product)
            for position, (_, product) in enumerate(candidates[:10], 1)
        ]
    facts_df = make_facts_df(
        spark, *(fact(0, 1, s, customer_id=c, product_id=p) for c, s, p in orders)
    )
    assert_same_rows(recommend(facts_df), expected)


def test_recommends_ten_unpurchased_products_or_all_remaining(spark):
    catalogue = [f"P{i}" for i in range(60)]
    purchases = {
        "all": catalogue,
        "nearly all": catalogue[:57],
        "most": catalogue[:45],
        "": ["P0"],
    }
    rows = [
        fact(0, customer_id=customer, product_id=product)
        for customer in purchases
        for product in purchases[customer]
    ]
    purchases["sellerless"] = ["P1"]
    rows += [
        fact(0, 1, None, customer_id="sellerless"),
        fact(0, customer_id=None),
        fact(0, product_id=None),
    ]

    recommendations = recommend(make_facts_df(spark, *rows)).collect()
    assert {row.customer_id for row in recommendations} == set(purchases) - {"all"}
    for customer, products in purchases.items():
        customer_rows, unpurchased = [
            row for row in recommendations if row.customer_id == customer
        ], set(catalogue) - set(products)
        assert sorted(row.place for row in customer_rows) == list(
            range(1, min(len(unpurchased), 10) + 1)
        )
        assert len({row.product_id for row in customer_rows} & unpurchased) == len(
            customer_rows
        )


def test_injected_outliers_rank_first_across_seller_sizes(spark):
    rng = Random(5)
    rows = [fact(0, None, "S0"), fact(1, -5, "S0", customer_id=None), fact(0, 1, None)]
    for seller, mean_orders in {"large": 30, "medium": 8, "small": 4}.items():
        for offset in range(40):
            price = 1 if (seller, offset) == ("medium", 10) else 50
            status = " Refunded" if (seller, offset) == ("large", 20) else "completed"
            n_orders = mean_orders + rng.randint(-mean_orders // 4, mean_orders // 4)
            rows += [
                fact(offset, price, seller, customer_id=f"C{n}", status=status)
                for n in range(n_orders)
            ]
    ranked_rows = outlier_scores(make_facts_df(spark, *rows)).orderBy("place").collect()
    assert [row.place for row in ranked_rows] == list(range(1, 123))
    assert {(row.seller_id, row.dt, row.main_signal) for row in ranked_rows[:2]} == {
        ("medium", day(10), "revenue low"),
        ("large", day(20), "refunds high"),
    }


def test_injected_outages_become_incidents_with_correct_cause(spark):
    countries = {f"S{n}": ["FR", "DE", "IT", None][n % 4] for n in range(60)}
    categories = {f"S{n}": ["Toys", "Pets", "Garden"][n % 3] for n in range(60)}

    def simulate_revenue(seller, offset):
        outage_conditions = [
            offset in (10, 11) and countries[seller] == "FR",
            offset == 20 and categories[seller] == "Pets",
            offset == 30,
            offset == 38 and seller in ("S1", "S2"),
        ]
        return 10 if any(outage_conditions) else 100

    facts_df = make_facts_df(
        spark,
        *(
            fact(offset, simulate_revenue(s, offset), s, product_id=s)
            for s in countries
            for offset in range(40)
        ),
    )
    sellers_df = make_df(
        spark, DIM_SELLER, [(key, None, value) for key, value in countries.items()]
    )
    products_df = make_df(
        spark, DIM_PRODUCT, [(key, None, value) for key, value in categories.items()]
    )
    assignments_df = assign_drops_to_incidents(facts_df, sellers_df, products_df)
    assert_same_rows(
        assignments_df.where("incident_id IS NULL").select("seller_id", "dt"),
        [("S1", day(38)), ("S2", day(38))],
    )
    assert_same_rows(
        [row[1:7] for row in summarise_incidents(assignments_df).collect()],
        [
            ("country", "FR", day(10), day(11), 15, 30),
            ("category", "Pets", day(20), day(20), 20, 20),
            ("shop", "all", day(30), day(30), 60, 60),
        ],
    )


@pytest.mark.parametrize("has_outage", [False, True])
def test_incident_detection_distinguishes_outage_from_independent_drops(
    spark, has_outage
):
    drop_condition = f"pmod(xxhash64(id), 10) = 0 OR ({has_outage} AND id div 2000 = 40 AND id % 2000 < 60)"
    facts_df = spark.range(2000 * 60).selectExpr(
        "string(id % 2000) AS seller_id",
        "string(id % 500) AS product_id",
        f"date_add(DATE '{day(0)}', int(id div 2000)) AS dt",
        f"CAST(if({drop_condition}, 10, 100) AS decimal(18,2)) AS total_amount",
    )
    sellers_df = make_df(
        spark, DIM_SELLER, [(str(i), None, f"land {i // 100}") for i in range(2000)]
    )
    incidents_df = summarise_incidents(
        assign_drops_to_incidents(facts_df, sellers_df, make_df(spark, DIM_PRODUCT, []))
    )
    assert_same_rows(
        incidents_df.select("cause", "start_dt", "end_dt"),
        [("land 0", day(40), day(40))] * has_outage,
    )


def test_logistic_regression_learns_minority_class_from_four_examples(spark):
    train_df = spark.range(1000).selectExpr(
        "id < 4 AS label", "double(id >= 4) AS overcharge"
    )
    scores = dict(
        train_df.select(
            "label", fit_logistic_regression(train_df, "label", ["overcharge"])
        )
        .distinct()
        .collect()
    )
    assert scores[True] > 0.5 > 0.01 > scores[False]


@pytest.mark.parametrize(("n_examples", "rate"), [(0, 0.5), (8, 0.1)])
def test_logistic_regression_falls_back_to_base_rate_without_both_classes(
    spark, n_examples, rate
):
    score_col = fit_logistic_regression(
        spark.range(n_examples).withColumn("label", F.lit(False)), "label", ["id"]
    )
    assert_same_rows(spark.range(3).select(score_col), [(rate,)] * 3)
