"""Seller analytics: monthly scorecards, revenue bridge, top products, and revenue concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.analytics.star import with_country
from stallbook.functions.money import ratio, total, sum_or_zero
from stallbook.functions.orders import is_cancelled_or_refunded
from stallbook.operators.dashboard import TOP_N
from stallbook.operators.ordering import top_rows_per_group, with_running_totals
from stallbook.operators.skew import skew_join
from stallbook.session import checkpoint

# ABC tiers: a seller qualifies if higher-ranked sellers account for less than this percentage of total revenue.
TIER_LIMITS = {"A": 80, "B": 95}
LAST_TIER = "C"


def build_monthly_scorecards(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute revenue, month-over-month growth, country rank and cancellation/refund rate per seller and month."""
    seller_orders = facts.filter(F.col("seller_id").isNotNull())
    monthly = seller_orders.groupBy(
        "seller_id", F.trunc("dt", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_orders"),
        sum_or_zero("total_amount").alias("revenue"),
        (F.count_if(is_cancelled_or_refunded()) / F.count("*")).alias("undone_share"),
    )
    prev_row = F.lag(F.struct("month_start", "revenue")).over(
        Window.partitionBy("seller_id").orderBy("month_start")
    )
    prev_revenue = F.col("before.revenue")
    is_comparable = (F.add_months("before.month_start", 1) == F.col("month_start")) & (
        prev_revenue > 0
    )
    growth = F.when(is_comparable, ratio(F.col("revenue") - prev_revenue, prev_revenue))
    with_growth = (
        monthly.withColumn("before", prev_row)
        .withColumn("growth", growth)
        .drop("before")
    )
    scorecards = checkpoint(with_country(with_growth, sellers))

    # Sellers with equal revenue share a rank, so rank the distinct revenue values, weighted by seller count.
    rank_keys = ["country", "month_start"]
    revenue_counts = scorecards.groupBy(*rank_keys, "revenue").agg(
        F.count("*").alias("n_tied")
    )
    cumulative = with_running_totals(
        revenue_counts, {"n_as_high": F.col("n_tied")}, [F.desc("revenue")], rank_keys
    )
    ranks = cumulative.select(
        *rank_keys,
        "revenue",
        (F.col("n_as_high") - F.col("n_tied") + 1).alias("country_rank")
    )
    return skew_join(scorecards, ranks, [*rank_keys, "revenue"]).select(
        "seller_id",
        "month_start",
        "country",
        "n_orders",
        "revenue",
        "growth",
        "country_rank",
        "undone_share",
    )


def build_revenue_bridge(facts: DataFrame) -> DataFrame:
    """Break down the month-over-month revenue change by seller movement.

    A seller's `movement` is 'new', 'returned' after a month without orders, 'grown', 'steady', 'shrunk', or 'lost'
    in its first month without orders. Each month's changes sum to the total revenue change across non-null sellers.
    """
    seller_orders = facts.filter(F.col("seller_id").isNotNull())
    monthly = seller_orders.groupBy(
        "seller_id", F.trunc("dt", "month").alias("month_start")
    ).agg(sum_or_zero("total_amount").alias("revenue"))
    window = Window.partitionBy("seller_id").orderBy("month_start")
    month = F.col("month_start")
    is_consecutive = F.lag(month).over(window).eqNullSafe(F.add_months(month, -1))
    changes = monthly.withColumns(
        {
            "is_first": F.row_number().over(window) == 1,
            "carries_on": is_consecutive,
            "stops": ~F.lead(month).over(window).eqNullSafe(F.add_months(month, 1)),
            "change": F.col("revenue")
            - F.when(is_consecutive, F.lag("revenue").over(window)).otherwise(0),
        }
    )
    movement = (
        F.when(F.col("is_first"), "new")
        .when(~F.col("carries_on"), "returned")
        .when(F.col("change") > 0, "grown")
        .when(F.col("change") < 0, "shrunk")
        .otherwise("steady")
    )
    active_row = F.struct(month, movement.alias("movement"), "change")
    churn_row = F.struct(
        F.when(F.col("stops"), F.add_months(month, 1)).alias("month_start"),
        F.lit("lost").alias("movement"),
        (-F.col("revenue")).alias("change"),
    )
    movements = changes.select(F.inline(F.array(active_row, churn_row))).filter(
        month <= facts.agg(F.max("dt")).scalar()
    )
    return movements.groupBy("month_start", "movement").agg(
        F.count("*").alias("n_sellers"), total("change").alias("revenue_change")
    )


def get_top_products_per_seller(
    facts: DataFrame, products: DataFrame, limit: int = TOP_N
) -> DataFrame:
    """Return each seller's top products by revenue, with their share of the seller's total."""
    valid_orders = facts.dropna(subset=["seller_id", "product_id", "total_amount"])
    sales = valid_orders.groupBy("seller_id", "product_id").agg(
        total("total_amount").alias("revenue")
    )
    seller_totals = sales.groupBy("seller_id").agg(F.sum("revenue").alias("takings"))
    top_products = top_rows_per_group(
        sales, [F.desc("revenue"), "product_id"], ["seller_id"], limit
    )
    names = products.select("product_id", F.col("name").alias("product_name"))
    enriched = skew_join(
        top_products.join(seller_totals, "seller_id"),
        names,
        ["product_id"],
        "left",
        keys_like=valid_orders,
    )
    share = F.when(F.col("takings") > 0, ratio(F.col("revenue"), F.col("takings")))
    return enriched.select(
        "seller_id",
        "place",
        "product_id",
        "product_name",
        "revenue",
        share.alias("revenue_share"),
    )


def compute_revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank sellers with positive revenue, highest first, and add their cumulative revenue share and ABC tier."""
    seller_orders = facts.filter(F.col("seller_id").isNotNull())
    totals = (
        seller_orders.groupBy("seller_id")
        .agg(total("total_amount").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    sellers = checkpoint(totals)
    order_by = [F.desc("revenue"), "seller_id"]
    ranked = with_running_totals(
        sellers, {"place": F.lit(1), "reached": F.col("revenue")}, order_by
    )

    grand_total = F.col("overall")
    preceding_total = F.col("reached") - F.col("revenue")
    tiers = (
        F.when(preceding_total * 100 < grand_total * percent, tier)
        for tier, percent in TIER_LIMITS.items()
    )
    return ranked.withColumn("overall", sellers.agg(F.sum("revenue")).scalar()).select(
        "seller_id",
        "place",
        "revenue",
        ratio(F.col("reached"), grand_total).alias("cumulative_share"),
        F.coalesce(*tiers, F.lit(LAST_TIER)).alias("tier"),
    )
