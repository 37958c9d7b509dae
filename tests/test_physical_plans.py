"""Tests for the physical plans of core transformations: column pruning, predicate pushdown and shuffles."""

import re

import pytest

from stallbook.analytics.drop_rules import find_metric_anomalies
from stallbook.analytics.star import build_revenue_cube
from stallbook.jobs import merges
from stallbook.models import outliers
from stallbook.models.recommendations import recommend
from stallbook.operators.anomalies import closing_figures, revenue_drops_for_days
from stallbook.operators.grouping import repartition_by_day
from stallbook.operators.kpis import seller_days, with_kpis
from stallbook.operators.merge import filter_non_stale_rows, upsert
from stallbook.plans import dashboard, sellers, shop
from stallbook.plans.common import read
from stallbook.schemas import (
    ARRIVAL_COLUMNS,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    ORDER_FEED,
    ORDER_KEY,
)
from stallbook.sources.tables import Table
from tests.building import (
    day,
    make_delivery,
    fact,
    make_facts_df,
    make_feed_df,
    make_df,
)


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_kpis_prune_columns_and_aggregate_before_window(spark, awkward_dir, explained):
    plan = explained(with_kpis(seller_days(read(spark, awkward_dir, FACT_ORDERS))))
    assert (
        "ReadSchema: struct<seller_id:string,dt:date,total_amount:decimal(18,2)>"
        in plan
    )
    main_operators = [
        op
        for op in parse_plan_operators(plan)
        if op in ("HashAggregate", "Exchange", "Window")
    ]
    assert main_operators == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Window",
    ]


def test_date_filter_is_pushed_through_upsert_to_both_scans(
    spark, awkward_dir, explained
):
    merged_df = upsert(
        read(spark, awkward_dir, FACT_ORDERS),
        read(spark, awkward_dir, ORDER_FEED),
        ORDER_KEY,
        ARRIVAL_COLUMNS,
    )
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        plan := explained(revenue_drops_for_days(merged_df, [day(9)])),
    )
    assert len(pushed_filters) == parse_plan_operators(plan).count("Scan")
    assert all("In(dt, " in filters for filters in pushed_filters)


def test_seller_detail_pushes_down_seller_filter(spark, awkward_dir, explained):
    assert "EqualTo(seller_id,S2)" in explained(
        dashboard.seller_detail(spark, awkward_dir, "S2")
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, awkward_dir, explained):
    assert "TakeOrderedAndProject" in parse_plan_operators(
        explained(dashboard.top_sellers(spark, awkward_dir))
    )
    assert "row_number(), 10, Partial" in explained(
        sellers.top_products_per_seller(spark, awkward_dir)
    )


def test_upsert_shuffles_full_target_rows_once(
    spark, warehouse, as_if_large, explained, monkeypatch
):
    warehouse.table(FACT_ORDERS).replace(
        make_facts_df(spark, fact(0, order_id="A"), fact(0))
    )
    plans, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: plans.append(explained(df)) or original_write(table, df),
    )
    merges.upsert(
        warehouse.table(FACT_ORDERS),
        feed_df := make_feed_df(spark, make_delivery(1, 0, order_id="A")),
    )
    assert [parse_plan_operators(plan).count("Exchange") for plan in plans] == [1]

    match_plan = explained(
        filter_non_stale_rows(
            warehouse.table(FACT_ORDERS).read(), feed_df, ORDER_KEY, ARRIVAL_COLUMNS
        )
    )
    assert (
        "ReadSchema: struct<order_id:string,batch_dt:date,feed_seq:bigint>"
        in match_plan
    )


def test_repartition_by_day_scales_partitions_with_row_count(spark):
    facts_df = make_facts_df(spark, fact(0))
    base_df, doubled_df = (
        repartition_by_day(facts_df, ["dt", "order_id"], {day(0): n_rows})
        for n_rows in (20_000_000, 40_000_000)
    )
    assert doubled_df.rdd.getNumPartitions() == 2 * base_df.rdd.getNumPartitions()


def test_closing_figures_apply_window_only_to_incoming_keys(
    spark, awkward_dir, as_if_large, explained
):
    facts_df = FACT_ORDERS.conform(read(spark, awkward_dir, FACT_ORDERS))
    plan_tree = explained(
        closing_figures(
            facts_df, read(spark, awkward_dir, ORDER_FEED), ARRIVAL_COLUMNS, [day(9)]
        )
    ).split("\n\n")[0]
    above_window, below_window = plan_tree.split("Window")
    assert "Scan" in above_window and "LeftSemi" in below_window


def test_list_price_join_keys_include_product_and_date(
    spark, awkward_dir, as_if_large, explained
):
    join_keys = re.findall(
        r"Left keys.*",
        explained(sellers.revenue_against_list_price(spark, awkward_dir)),
    )
    assert (
        len(join_keys) == 1 and "product_id" in join_keys[0] and "dt#" in join_keys[0]
    )


def test_heavy_key_sketches_are_not_merged_in_single_partition(
    spark, awkward_dir, explained
):
    assert "SinglePartition" not in explained(
        shop.approx_heavy_keys(spark, awkward_dir)
    )


def generate_orders(spark, n_rows):
    id_exprs = (
        f"string(id) AS {name}" for name in ("seller_id", "customer_id", "product_id")
    )
    dt_expr = f"date_add(DATE '{day(0)}', int(id % 100)) AS dt"
    return spark.range(n_rows).selectExpr(
        *id_exprs, dt_expr, "1 AS quantity", "1.00 AS total_amount"
    )


def tasks_after_shuffles_by_customer(plan):
    return [
        int(n_tasks)
        for n_tasks in re.findall(r"hashpartitioning\(.*customer_id.*, (\d+)\)", plan)
    ]


def test_revenue_cube_scales_shuffle_partitions_with_buyer_count(spark, explained):
    dimensions = make_df(spark, DIM_SELLER, [("1", None, "FR")]), make_df(
        spark, DIM_PRODUCT, [("1", None, "Toys")]
    )
    plans = [
        explained(build_revenue_cube(generate_orders(spark, n_rows), *dimensions))
        for n_rows in (200_000_000, 400_000_000)
    ]
    base_task_counts, doubled_task_counts = map(tasks_after_shuffles_by_customer, plans)
    assert base_task_counts and doubled_task_counts == [
        2 * n_tasks for n_tasks in base_task_counts
    ]


def test_candidates_are_scored_and_ranked_without_a_shuffle(spark, explained):
    facts_df = make_facts_df(spark, fact(0), fact(0, customer_id="C2", product_id="P2"))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", explained(recommend(facts_df)))
    assert shuffle_inputs and not any("score#" in columns for columns in shuffle_inputs)


def test_metric_anomalies_scale_shuffle_partitions_with_buyer_count(spark, explained):
    plans = [
        explained(find_metric_anomalies(generate_orders(spark, n_rows)))
        for n_rows in (200_000_000, 400_000_000)
    ]
    base_task_counts, doubled_task_counts = map(tasks_after_shuffles_by_customer, plans)
    assert base_task_counts and doubled_task_counts == [
        2 * n_tasks for n_tasks in base_task_counts
    ]


def test_outlier_scores_avoid_map_side_aggregation_of_buyers(
    spark, explained, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        outliers, "checkpoint", lambda df: plans.append(explained(df)) or df
    )
    anonymous_orders = [
        fact(0, None, customer_id=None, status=status) for status in ("refunded", None)
    ]
    (scored_row,) = outliers.outlier_scores(
        make_facts_df(spark, fact(0, None), fact(0, None), *anonymous_orders)
    ).collect()
    assert (
        scored_row.revenue,
        scored_row.n_orders,
        scored_row.n_buyers,
        scored_row.n_undone,
    ) == (0, 4, 1, 1)
    assert parse_plan_operators(plans[0]).index("Exchange") < parse_plan_operators(
        plans[0]
    ).index("HashAggregate")
