"""Recommend products that a customer has not bought yet.

Customers return to a seller far more reliably than to a product category. So products are ranked by buyer count,
both per seller and globally; `shelf` identifies the ranking. A customer's affinity (`pull`) for a ranking is based on
the share of their orders placed there, and a product's score is its maximum of affinity / rank over all rankings.

The top products are exact, although not all are scored. At some depth, the global ranking contains enough products
that are new to the customer. The score at that depth is a lower bound for any recommendation, which limits how deep
every other ranking has to be scanned. A scan also stops once that ranking must have yielded enough new products itself.

That still leaves several times as many candidates as recommendations. Like the purchased products, they are shuffled
to the customer's task as arrays and only exploded there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.grouping import spread
from stallbook.operators.merge import union_by_name
from stallbook.operators.ordering import top_rows_per_group, with_running_totals
from stallbook.operators.skew import skew_join, salt_count
from stallbook.session import materialize_as_parquet

N_RECOMMENDATIONS = 10
# Combined weight of a customer's own sellers, relative to the global ranking.
LOYALTY_WEIGHT = 4
# Rankings are joined in chunks of this many products, each stored as one array.
RANKING_CHUNK_SIZE = 32

GLOBAL_RANKING = "shop"
CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def recommend(facts: DataFrame, limit: int = N_RECOMMENDATIONS) -> DataFrame:
    """Return each customer's top `limit` products that only other customers have bought, ranked by `place`."""
    orders = facts.dropna(subset=CUSTOMER_PRODUCT_KEY).select(
        *CUSTOMER_PRODUCT_KEY, "seller_id"
    )
    n_facts = facts.count()
    n_salts = salt_count(orders, ["customer_id"])
    purchases = _aggregate_purchases(orders, n_salts, n_facts)
    global_purchases = purchases.filter(F.col("shelf") == GLOBAL_RANKING)

    rankings = _build_product_rankings(purchases)
    affinities = _compute_affinities(
        purchases, _build_customer_profiles(global_purchases, rankings, limit), n_salts
    )
    product_lists = union_by_name(
        [
            _generate_candidates(affinities, rankings),
            global_purchases.select("customer_id", "products"),
        ]
    )
    (n_candidates,) = affinities.agg(F.zeroifnull(F.sum("depth"))).first()
    # A hot customer has too many lists for one task, so they skip this repartition and are shuffled per product.
    repartitioned = spread(
        product_lists.filter(n_salts == 1), ["customer_id"], n_candidates + n_facts
    )
    return union_by_name(
        [
            _top_unpurchased_products(repartitioned, limit),
            _top_unpurchased_products(product_lists, limit).filter(n_salts > 1),
        ]
    )


def _aggregate_purchases(
    orders: DataFrame, n_salts: Column, n_orders: int
) -> DataFrame:
    """Aggregate `n_orders` and distinct `products` per customer and ranking, salting hot customers `n_salts` ways."""
    salted = orders.withColumn("part", F.pmod(F.xxhash64("product_id"), n_salts))
    ranking_key = F.explode(
        F.array(F.concat(F.lit("seller "), "seller_id"), F.lit(GLOBAL_RANKING))
    )
    exploded = (
        spread(salted, ["customer_id", "part"], n_orders)
        .withColumn("shelf", ranking_key)
        .dropna(subset="shelf")
    )
    purchases = exploded.groupBy("customer_id", "part", "shelf").agg(
        F.count("*").alias("n_orders"), F.collect_set("product_id").alias("products")
    )
    return materialize_as_parquet(purchases.drop("part"))


def _build_product_rankings(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count and split each ranking into chunks (`section`) of `products` in rank order."""
    sales = purchases.select("shelf", F.explode("products").alias("product_id"))
    buyer_counts = sales.groupBy("shelf", "product_id").agg(
        F.count("*").alias("n_buyers")
    )
    ranked = with_running_totals(
        buyer_counts, {"rank": F.lit(1)}, [F.desc("n_buyers"), "product_id"], ["shelf"]
    )
    chunks = ranked.groupBy(
        "shelf", F.expr(f"(rank - 1) div {RANKING_CHUNK_SIZE}").alias("section")
    )
    by_rank = F.sort_array(F.collect_list(F.struct("rank", "product_id")))
    return materialize_as_parquet(chunks.agg(by_rank["product_id"].alias("products")))


def _build_customer_profiles(
    global_purchases: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Compute each customer's order count (`n_all`) and the scan depths that cover `limit` new products.

    `shop_depth` applies to the global ranking, and `any_depth` to any ranking.
    """
    top_chunk = rankings.filter(
        (F.col("shelf") == GLOBAL_RANKING) & (F.col("section") == 0)
    ).select("products")
    with_overlap = global_purchases.withColumn(
        "n_in_front", F.size(F.array_intersect(top_chunk.scalar(), "products"))
    )
    top_chunk_depth = F.sum("n_in_front") + limit
    max_depth = F.sum(F.size("products")) + limit
    global_depth = F.when(
        top_chunk_depth <= RANKING_CHUNK_SIZE, top_chunk_depth
    ).otherwise(max_depth)
    return with_overlap.groupBy("customer_id").agg(
        F.sum("n_orders").alias("n_all"),
        global_depth.alias("shop_depth"),
        max_depth.alias("any_depth"),
    )


def _compute_affinities(
    purchases: DataFrame, customers: DataFrame, n_salts: Column
) -> DataFrame:
    """Compute the affinity (`pull`) and scan `depth` per customer and ranking. The global affinity equals `n_all`."""
    weight = F.when(F.col("shelf") == GLOBAL_RANKING, 1).otherwise(LOYALTY_WEIGHT)
    hot_totals = (
        purchases.filter(n_salts > 1)
        .groupBy("customer_id", "shelf")
        .agg(F.sum("n_orders").alias("n_orders"))
    )
    weighted_counts = union_by_name(
        [purchases.filter(n_salts == 1), hot_totals]
    ).select("customer_id", "shelf", (F.col("n_orders") * weight).alias("pull"))
    depth = F.least(
        F.expr("CAST(shop_depth AS decimal(19)) * pull div n_all"), "any_depth"
    )
    affinities = skew_join(
        weighted_counts, customers, ["customer_id"], keys_like=purchases
    ).withColumn("depth", depth)
    return materialize_as_parquet(
        affinities.filter(F.col("depth") > 0).drop("shop_depth", "any_depth")
    )


def _generate_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the candidate `products` within the scan depth, per customer, ranking and chunk."""
    chunks = affinities.withColumn(
        "section",
        F.explode(F.expr(f"sequence(0, (depth - 1) div {RANKING_CHUNK_SIZE})")),
    )
    slice_length = F.least(
        F.col("depth") - F.col("section") * RANKING_CHUNK_SIZE,
        F.lit(RANKING_CHUNK_SIZE),
    ).cast("int")
    return skew_join(chunks, rankings, ["shelf", "section"]).select(
        "customer_id",
        "n_all",
        "pull",
        "section",
        F.slice("products", 1, slice_length).alias("products"),
    )


def _top_unpurchased_products(product_lists: DataFrame, limit: int) -> DataFrame:
    """Return each customer's top candidates. Lists with a null `pull` hold past purchases, which are excluded."""
    exploded = product_lists.select(
        "*", F.posexplode("products").alias("index", "product_id")
    )
    rank = F.col("section") * RANKING_CHUNK_SIZE + F.col("index") + 1
    pairs = exploded.select(
        *CUSTOMER_PRODUCT_KEY, (F.col("pull") / (F.col("n_all") * rank)).alias("score")
    ).groupBy(*CUSTOMER_PRODUCT_KEY)
    scored = pairs.agg(
        F.max("score").alias("score"),
        F.bool_and(F.col("score").isNotNull()).alias("is_new"),
    )
    top_products = top_rows_per_group(
        scored.filter("is_new"), [F.desc("score"), "product_id"], ["customer_id"], limit
    )
    return top_products.select("customer_id", "place", "product_id")
