"""Compare each plan with its reference SQL on edge cases, with broadcast joins disabled, and on empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.plans.catalog import all_plans, sql_of
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

PLANS = all_plans()
# Plans that salt a join or merge into existing rows, and so take a different path when broadcasting is disabled.
SIZE_DEPENDENT = (
    "anomaly_product_attribution",
    "approx_similar_sellers",
    "bronze_envelope_read",
    "daily_run_end_to_end",
    "dim_customer_first_seen",
    "fact_orders_upsert",
    "order_amount_outliers",
    "order_wide_export",
    "products_bought_together",
    "revenue_against_list_price",
    "seller_monthly_scorecard",
    "star_revenue_cube",
    "stream_bronze_file_arrivals",
    "stream_category_trailing_revenue",
    "top_products_per_seller",
    "warehouse_build_daily",
)
CASES = [
    *((name, "awkward") for name in PLANS if sql_of(PLANS[name])),
    *((name, "as_if_large") for name in SIZE_DEPENDENT),
    *((name, "empty") for name in PLANS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since Spark overhead dominates the runtime on small inputs."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)

    def check_plan(name, scenario):
        input_dir = empty_dir if scenario == "empty" else awkward_dir
        result_df = PLANS[name](
            large_data_session if scenario == "as_if_large" else spark, input_dir
        )
        if reference_sql := sql_of(PLANS[name]):
            assert_matches_sql(
                result_df, input_dir, reference_sql, may_be_empty=scenario == "empty"
            )
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check_plan, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_matches_reference_sql(comparisons, case):
    comparisons[case].result()
