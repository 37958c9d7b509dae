"""Tests for the dashboard datasets and the order export."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallbook.functions.money import format_euros
from stallbook.jobs.publishing import export_orders, read_dashboard, refresh_dashboard
from stallbook.operators import dashboard
from stallbook.operators.kpis import seller_days
from stallbook.schemas import ANOMALY_LOG, DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER
from tests.building import day, fact, make_facts_df, make_df
from tests.comparing import assert_same_rows


def test_format_euros_groups_thousands_and_rounds_half_to_even(spark):
    expected_by_amount = {
        "0.5": "0 €",
        "1.5": "2 €",
        "2.5": "2 €",
        "2.51": "3 €",
        "999.5": "1 000 €",
        "1234567.5": "1 234 568 €",
        "-1234.5": "-1 234 €",
        "-0.4": "-0 €",
        "0": "0 €",
        "9999999999999999.49": "9 999 999 999 999 999 €",
    }
    facts_df = make_facts_df(spark, *(fact(0, amount) for amount in expected_by_amount))
    assert_same_rows(
        facts_df.select("total_amount", format_euros(F.col("total_amount"))),
        [(Decimal(amount), text) for amount, text in expected_by_amount.items()],
    )


def test_format_euros_preserves_precision_of_means_near_rounding_boundary(spark):
    totals = [
        Decimal("25000000.01"),
        Decimal("25000000.00"),
        Decimal("34999999.99"),
        None,
    ]
    formatted_cols = (
        format_euros(F.lit(total).cast("decimal(28,2)"), F.lit(10_000_000))
        for total in totals
    )
    assert tuple(spark.range(1).select(*formatted_cols).first()) == (
        "3 €",
        "2 €",
        "3 €",
        None,
    )


def test_top_products_groups_by_name_and_ranks_null_revenue_first(spark):
    products_df = make_df(
        spark,
        DIM_PRODUCT,
        [("1", "Lamp"), ("2", "Lamp"), ("3", None), ("4", "Rug"), ("5", "Unsold")],
    )
    amounts = {"1": 5, "2": 5, "3": 10, "4": None, "orphan": 99}
    facts_df = make_facts_df(
        spark, *(fact(0, amount, product_id=key) for key, amount in amounts.items())
    )
    assert_same_rows(
        dashboard.top_products_by_revenue(facts_df, products_df),
        [(1, "Rug", None), (2, "Lamp", 10), (3, None, 10)],
    )


def test_seller_series_accepts_empty_seller_id(spark):
    seller_days_df = seller_days(
        make_facts_df(spark, fact(5, 1, ""), fact(2, 2, ""), fact(0, 3))
    )
    assert_same_rows(
        dashboard.seller_series(seller_days_df, ""),
        [("", day(2), 1, 2), ("", day(5), 2, 1)],
    )


def test_dashboard_refresh_is_atomic(spark, warehouse):
    products_df = make_df(spark, DIM_PRODUCT, [("P1", "Lamp")])
    anomalies_df = make_df(spark, ANOMALY_LOG, [])
    assert not refresh_dashboard(
        warehouse, make_facts_df(spark), products_df, anomalies_df
    )
    assert read_dashboard(warehouse) == {}

    assert refresh_dashboard(
        warehouse, make_facts_df(spark, fact(0, 1)), products_df, anomalies_df
    )
    failing_df = products_df.withColumn(
        "name", F.raise_error(F.lit("planned failure")).cast("string")
    )
    with pytest.raises(Exception, match="planned failure"):
        refresh_dashboard(
            warehouse, make_facts_df(spark, fact(0, 2)), failing_df, anomalies_df
        )

    published = read_dashboard(warehouse)
    assert len(published) == 7
    assert published["tiles"].first().total_text == "1 €"


def test_export_writes_monthly_parquet_partitions_and_replaces_previous_export(
    spark, warehouse
):
    dimensions = [
        make_df(spark, spec, []) for spec in (DIM_SELLER, DIM_CUSTOMER, DIM_PRODUCT)
    ]
    export_orders(warehouse, make_facts_df(spark, fact(0), fact(40)), *dimensions)
    export_dir = export_orders(warehouse, make_facts_df(spark, fact(40)), *dimensions)
    partition_dirs = Path(export_dir.removeprefix("file:")).glob("year=*/month=*")
    assert [path.parts[-2:] for path in partition_dirs] == [("year=2026", "month=4")]
    assert spark.read.parquet(export_dir).count() == 1
