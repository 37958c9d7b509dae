"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from stallbook import DateRange
from stallbook.analytics.sketches import estimate_distinct_customers, find_heavy_hitters
from stallbook.jobs.publishing import CUSTOMER_SKETCHES, refresh_customer_sketches
from stallbook.plans.shop import (
    approx_active_customers,
    approx_heavy_keys,
    approx_order_amount_quantiles,
)
from tests.building import day, fact, make_facts_df
from tests.comparing import fetch_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    exact_rows = fetch_rows(
        folder,
        """SELECT d.dt, count(DISTINCT customer_id) FILTER (f.dt = d.dt),
                  count(DISTINCT customer_id) FILTER (d.dt - f.dt < 7), count(DISTINCT customer_id)
           FROM (SELECT DISTINCT dt FROM fact_orders) d JOIN fact_orders f ON f.dt BETWEEN d.dt - 27 AND d.dt
           GROUP BY ALL ORDER BY d.dt""",
    )
    for estimated, exact in zip(
        sorted(approx_active_customers(spark, folder).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimated.dt == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05)


def test_stored_sketches_estimate_distinct_customers_for_any_date_range(
    spark, warehouse
):
    customers = {0: "AB", 1: "BC", 2: "XYZ"}
    facts_df = make_facts_df(
        spark,
        *(
            fact(offset, customer_id=key)
            for offset in customers
            for key in customers[offset]
        ),
    )
    refresh_customer_sketches(warehouse, facts_df)
    refresh_customer_sketches(
        warehouse, make_facts_df(spark, fact(2, customer_id="")), DateRange.of(day(2))
    )
    sketches_df = warehouse.read(CUSTOMER_SKETCHES)
    periods = [DateRange(day(0), day(1)), DateRange(day(0)), DateRange(day(3))]
    assert [
        estimate_distinct_customers(sketches_df, period).first().customers
        for period in periods
    ] == [3, 4, 0]


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, folder):
    groups = fetch_rows(
        folder,
        """SELECT coalesce(category, 'unknown'), date_trunc('month', dt)::DATE, list_sort(list(total_amount))
           FROM fact_orders LEFT JOIN dim_product USING (product_id) WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted(approx_order_amount_quantiles(spark, folder).collect())
    for row, (category, month, amounts) in zip(estimates, sorted(groups), strict=True):
        assert row[:3] == (category, month, len(amounts))
        rank_tolerance = 0.002 * len(amounts) + 1
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("key_type", ["seller", "product"])
def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    spark, folder, key_type
):
    counts = dict(
        fetch_rows(
            folder,
            f"SELECT {key_type}_id k, count(*) FROM fact_orders WHERE k NOTNULL GROUP BY k",
        )
    )
    total = sum(counts.values())
    heavy_hitters = [
        row
        for row in approx_heavy_keys(spark, folder).collect()
        if row.key_type == key_type
    ]
    assert (
        {row.entity_id for row in heavy_hitters}
        >= {key for key in counts if counts[key] >= 0.004 * total}
        != set()
    )
    for row in heavy_hitters:
        assert row.n_total == total
        assert (
            abs(row.est_orders - counts[row.entity_id])
            <= 0.002 * total
            <= counts[row.entity_id]
        )


def test_partitions_without_heavy_hitters_count_towards_total(spark):
    seller_expr = "string(if(id < 100000, -1, id)) AS seller_id"
    facts_df = spark.range(0, 300_000, 1, 3).selectExpr(
        seller_expr, "string(NULL) AS product_id"
    )
    assert [tuple(row) for row in find_heavy_hitters(facts_df).collect()] == [
        ("seller", "-1", 100_000, 300_000)
    ]
