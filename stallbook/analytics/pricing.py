"""Seller pricing analytics: price outliers, list price comparisons, and relative price levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import ratio, total
from stallbook.functions.orders import has_unit_price
from stallbook.operators.merge import last_per_key, union_by_name
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.skew import skew_join, repeated_lookups
from stallbook.schemas import MONEY, ORDER_KEY
from stallbook.session import checkpoint, materialize_as_parquet

OFFER_KEY = ["seller_id", "product_id"]
MIN_ORDERS_FOR_OUTLIERS = 5
OUTLIER_FACTOR = 2
N_ITERATIONS = 10


def compute_unit_prices(facts: DataFrame) -> DataFrame:
    """Compute `unit_price`, rounded half up to the cent, for orders where it can be derived."""
    unit_price = (F.col("total_amount") / F.col("quantity")).cast(MONEY)
    return facts.filter(has_unit_price()).select(
        *ORDER_KEY, *OFFER_KEY, unit_price.alias("unit_price")
    )


def compute_lower_medians(
    df: DataFrame, keys: list[str], value_column: str, min_rows: int = 1
) -> DataFrame:
    """Compute the exact lower `median` of each group with at least `min_rows` rows. Scales to any group size."""
    histogram = materialize_as_parquet(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("n_equal"))
    )
    sizes = (
        histogram.groupBy(*keys)
        .agg(F.sum("n_equal").alias("n"))
        .filter(F.col("n") >= min_rows)
    )
    cumulative = with_running_totals(
        skew_join(histogram, sizes, keys),
        {"n_up_to": F.col("n_equal")},
        [value_column],
        keys,
    )
    upper_half = cumulative.filter(F.col("n_up_to") * 2 >= F.col("n"))
    return upper_half.groupBy(*keys).agg(F.min(value_column).alias("median"))


def find_price_outliers(facts: DataFrame) -> DataFrame:
    """Return orders whose unit price is at most half or at least twice the seller's median for that product."""
    unit_prices = compute_unit_prices(facts)
    medians = compute_lower_medians(
        unit_prices, OFFER_KEY, "unit_price", MIN_ORDERS_FOR_OUTLIERS
    )
    baselines = materialize_as_parquet(
        medians.filter(F.col("median") > 0).withColumnRenamed("median", "usual_price")
    )
    joined = skew_join(unit_prices, baselines, OFFER_KEY, keys_like=facts)
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    is_low = price * OUTLIER_FACTOR <= median_price
    is_high = price >= median_price * OUTLIER_FACTOR
    return joined.filter(is_low | is_high).withColumn(
        "direction", F.when(is_low, "low").otherwise("high")
    )


def build_list_price_history(product_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's positive `list_price`, with `valid_to` exclusive.

    A product has at most one version per pull date.
    """
    valid_entries = product_feed.filter(
        F.col("product_id").isNotNull() & (F.col("base_price") > 0)
    )
    daily_prices = last_per_key(
        valid_entries.select("product_id", "pull_dt", "entry_seq", "base_price"),
        ["product_id", "pull_dt"],
        ["entry_seq"],
    )
    window = Window.partitionBy("product_id").orderBy("pull_dt")
    changes = daily_prices.withColumn(
        "is_new", ~F.lag("base_price").over(window).eqNullSafe(F.col("base_price"))
    )
    return changes.filter("is_new").select(
        "product_id",
        F.col("pull_dt").alias("valid_from"),
        F.lead("pull_dt").over(window).alias("valid_to"),
        F.col("base_price").alias("list_price"),
        F.lag("base_price").over(window).alias("previous_price"),
    )


def get_list_prices_as_of(
    product_days: DataFrame, product_feed: DataFrame
) -> DataFrame:
    """Return the effective `list_price` for each distinct (`product_id`, `dt`) that has one."""
    changes = build_list_price_history(product_feed).select(
        "product_id", F.col("valid_from").alias("dt"), "list_price"
    )
    lookup_keys = product_days.select("product_id", "dt", F.lit(True).alias("is_asked"))
    grouped = union_by_name([changes, lookup_keys]).groupBy("product_id", "dt")
    timeline = grouped.agg(
        F.max("list_price").alias("list_price"), F.max("is_asked").alias("is_asked")
    )
    effective_price = F.last("list_price", ignorenulls=True).over(
        Window.partitionBy("product_id").orderBy("dt")
    )
    return timeline.withColumn("list_price", effective_price).dropna().drop("is_asked")


def compare_to_list_prices(facts: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Compare each seller's revenue to the value of its orders at the list price as of each order date."""
    seller_orders = facts.filter(F.col("seller_id").isNotNull()).select(
        *OFFER_KEY, "dt", "quantity", "total_amount"
    )
    joined = skew_join(
        seller_orders,
        get_list_prices_as_of(seller_orders, product_feed),
        ["product_id", "dt"],
        "left",
    )
    is_valid = (F.col("quantity") > 0) & F.col("total_amount").isNotNull()
    with_list_value = joined.withColumn(
        "value", F.when(is_valid, F.col("quantity") * F.col("list_price"))
    )

    is_priced = F.col("value").isNotNull()
    seller_totals = with_list_value.groupBy("seller_id").agg(
        F.count_if(is_priced).alias("n_priced"),
        F.count_if(~is_priced).alias("n_unpriced"),
        total(F.when(is_priced, F.col("total_amount"))).alias("revenue"),
        F.sum("value").cast("decimal(38,2)").alias("list_value"),
    )
    return seller_totals.withColumn(
        "price_ratio", ratio(F.col("revenue"), F.col("list_value"))
    )


def estimate_price_factors(
    facts: DataFrame, n_iterations: int = N_ITERATIONS
) -> DataFrame:
    """Estimate each seller's price level, controlling for product mix; 1.1 means 10% above other sellers.

    Log unit price is decomposed into product and seller fixed effects by alternately averaging the residuals
    of each. The iterations run on one pre-aggregated row per seller and product rather than on the facts.
    """
    log_price = F.log(F.col("total_amount").cast("double") / F.col("quantity"))
    priced = facts.filter(has_unit_price())
    offers = materialize_as_parquet(
        priced.groupBy(*OFFER_KEY).agg(
            F.count("*").alias("n"), F.sum(log_price).alias("y")
        )
    )

    def estimate_effects(offers_with_effect: DataFrame, id_column: str) -> DataFrame:
        mean_residual = F.sum(F.col("y") - F.col("n") * F.col("effect")) / F.sum("n")
        return offers_with_effect.groupBy(id_column).agg(
            F.sum("n").alias("n_orders"), mean_residual.alias("effect")
        )

    seller_effects = offers.groupBy("seller_id").agg(
        F.sum("n").alias("n_orders"), F.lit(0.0).alias("effect")
    )
    with repeated_lookups(offers, ["seller_id"]) as join_on_seller, repeated_lookups(
        offers, ["product_id"]
    ) as join_on_product:
        for _ in range(n_iterations):
            product_effects = estimate_effects(
                join_on_seller(seller_effects), "product_id"
            )
            seller_effects = checkpoint(
                estimate_effects(join_on_product(product_effects), "seller_id")
            )
    return seller_effects.select(
        "seller_id", "n_orders", F.exp("effect").alias("price_factor")
    )
