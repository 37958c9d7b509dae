"""Datasets for the dashboard.

`daily_df` always holds `revenue` per seller-day: either the KPI table or facts aggregated by `seller_days`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import format_euros, ratio, total, sum_or_zero
from stallbook.operators.ordering import top_rows, with_row_number

TOP_N = 10
# Column headings shown on the dashboard.
DISPLAY_NAMES = {"seller_id": "vendeur", "dt": "date"}


def tiles(daily_df: DataFrame) -> DataFrame:
    """Return the summary metrics and their euro-formatted strings, or no rows if the input is empty.

    The maximum revenue is per seller-day, not per calendar day.
    """
    per_seller = daily_df.groupBy("seller_id").agg(
        total("revenue").alias("amount"),
        F.count("revenue").alias("n_days"),
        F.max("revenue").alias("best"),
    )
    totals = per_seller.agg(
        F.count("*").alias("n_groups"),
        F.count("seller_id").alias("n_sellers"),
        sum_or_zero("amount").alias("amount"),
        F.nullifzero(F.sum("n_days")).alias("n_days"),
        F.max("best").alias("best"),
    )
    amount = F.col("amount")
    n_days = F.col("n_days")
    max_revenue = F.col("best")
    return totals.filter(F.col("n_groups") > 0).select(
        amount.alias("total_revenue"),
        ratio(amount, n_days).alias("avg_revenue"),
        "n_sellers",
        max_revenue.alias("max_seller_day_revenue"),
        format_euros(amount).alias("total_text"),
        format_euros(amount, divided_by=n_days).alias("avg_text"),
        format_euros(max_revenue).alias("max_text"),
    )


def daily_revenue(daily_df: DataFrame) -> DataFrame:
    """Return total revenue across all sellers for each day with orders."""
    return daily_df.groupBy("dt").agg(sum_or_zero("revenue").alias("revenue"))


def top_sellers_by_revenue(daily_df: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top sellers by revenue, breaking ties by ascending id."""
    valid_df = daily_df.filter(F.col("seller_id").isNotNull())
    sellers = valid_df.groupBy("seller_id").agg(sum_or_zero("revenue").alias("revenue"))
    return top_rows(sellers, [-F.col("revenue"), "seller_id"], limit)


def top_products_by_revenue(
    facts: DataFrame, products: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return the top products by revenue, grouped by name. Null revenue sorts first."""
    per_product = facts.groupBy("product_id").agg(
        total("total_amount").alias("revenue")
    )
    joined_df = per_product.join(
        products.select("product_id", F.col("name").alias("product_name")), "product_id"
    )
    per_name = joined_df.groupBy("product_name").agg(total("revenue").alias("revenue"))
    return top_rows(
        per_name,
        [-F.col("revenue"), F.col("product_name").isNull(), "product_name"],
        limit,
    )


def seller_filter_options(daily_df: DataFrame) -> DataFrame:
    """Return the first date, last date and day count per seller, including the null seller."""
    return daily_df.groupBy("seller_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("n_days"),
    )


def seller_series(
    daily_df: DataFrame, seller_id: Column | str | None = None
) -> DataFrame:
    """Return the daily revenue series for one seller (all by default), with points numbered in date order."""
    seller_filter = (
        F.col("seller_id").isNotNull()
        if seller_id is None
        else F.col("seller_id") == seller_id
    )
    point_no = F.row_number().over(Window.partitionBy("seller_id").orderBy("dt"))
    return daily_df.filter(seller_filter).select(
        "seller_id", "dt", point_no.alias("point_no"), "revenue"
    )


def busiest_seller(facts: DataFrame) -> str | None:
    """Return the seller with the most orders (the drill-down default), breaking ties by ascending id."""
    order_counts = (
        facts.filter(F.col("seller_id").isNotNull()).groupBy("seller_id").count()
    )
    top_seller = order_counts.orderBy(F.desc("count"), "seller_id").first()
    return top_seller.seller_id if top_seller else None


def anomaly_list(anomalies: DataFrame) -> DataFrame:
    """Return all anomalies with display column names, numbered by descending date with nulls first."""
    sort_cols = [
        F.desc_nulls_first("dt"),
        *map(F.asc_nulls_last, ["seller_id", "metric", "value", "threshold"]),
    ]
    numbered_df = with_row_number(anomalies, "line_no", sort_cols)
    return numbered_df.select("line_no", *anomalies.columns).withColumnsRenamed(
        DISPLAY_NAMES
    )


def explorer(kpis: DataFrame) -> DataFrame:
    """Return the KPI rows with display column names."""
    return kpis.select(
        "seller_id", "dt", "revenue", "avg_7d", "drop_flag"
    ).withColumnsRenamed(DISPLAY_NAMES)
