"""Customer analytics: cohort retention, RFM scoring, market basket analysis and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.keys import normalise_key
from stallbook.functions.money import total, sum_or_zero
from stallbook.operators.components import component_roots
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.overlap import overlapping_sets
from stallbook.operators.payloads import decode_payloads
from stallbook.operators.skew import skew_join
from stallbook.schemas import MONEY_SUM
from stallbook.session import checkpoint, materialize_as_parquet

N_SCORES = 5
MIN_SHARED_BASKETS = 3
MIN_SIMILARITY_PERCENT = 20


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly active customers, retention and revenue for cohorts defined by week of first purchase."""
    orders = facts.filter(F.col("customer_id").isNotNull())
    week_start = F.date_sub("dt", F.weekday("dt"))
    weekly = orders.groupBy("customer_id", week_start.alias("week")).agg(
        total("total_amount").alias("revenue")
    )
    with_cohort = weekly.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = with_cohort.groupBy("cohort_week", week_no.alias("week_no")).agg(
        F.count("*").alias("n_customers"), total("revenue").alias("revenue")
    )
    cohort_size = F.first("n_customers").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    retention = (F.col("n_customers") / cohort_size).alias("retention")
    return cohorts.select("cohort_week", "week_no", "n_customers", retention, "revenue")


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 by the exact share of customers ranked lower."""
    orders = facts.filter(F.col("customer_id").isNotNull())
    totals = orders.groupBy("customer_id").agg(
        F.max("dt").alias("last_dt"),
        F.count("*").alias("n_orders"),
        sum_or_zero("total_amount").alias("spend"),
    )
    recency = F.datediff(facts.agg(F.max("dt")).scalar(), "last_dt")
    customers = checkpoint(
        totals.select("customer_id", recency.alias("recency_days"), "n_orders", "spend")
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("n_orders"),
        "spend_score": F.col("spend"),
    }

    # Scores are monotonic in their metric, so the minimum metric value per score fully defines the buckets.
    # Applying these cutoffs (at most fifteen) as literals avoids a skewed join on common values such as 1.
    value_counts = (
        customers.select(
            *(metric.cast(MONEY_SUM).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .agg(F.count("*").alias("n_tied"))
    )
    cumulative = with_running_totals(
        value_counts, {"n_up_to": F.col("n_tied")}, ["merit"], ["name"]
    )
    score = F.expr(
        f"1 + {N_SCORES} * (n_up_to - n_tied) div {max(customers.count(), 1)}"
    )
    cutoffs = (
        cumulative.groupBy("name", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def assign_score(name: str) -> Column:
        candidates = [
            F.when(metrics[name] >= cutoff.least, cutoff.score)
            for cutoff in cutoffs
            if cutoff.name == name
        ]
        return F.array_max(F.array(*candidates)).cast("int")

    return customers.withColumns({name: assign_score(name) for name in metrics})


def find_copurchased_products(
    facts: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs bought together, with their lift. A basket is one customer's orders on one day."""
    orders = facts.dropna(subset=["customer_id", "product_id"])
    basket = F.concat_ws(" ", F.unix_date("dt"), "customer_id")
    items = materialize_as_parquet(
        orders.select(
            F.col("product_id").alias("set_id"), basket.alias("element")
        ).distinct()
    )
    pairs = overlapping_sets(
        items,
        least_overlap=lambda size: F.lit(min_baskets),
        is_enough=lambda overlap, size_a, size_b: overlap >= min_baskets,
    )
    total_baskets = items.agg(F.count_distinct("element")).scalar()
    return pairs.select(
        F.col("set_a").alias("product_a"),
        F.col("set_b").alias("product_b"),
        F.col("overlap").alias("n_baskets"),
        (
            F.col("overlap").cast("double")
            * total_baskets
            / F.col("size_a")
            / F.col("size_b")
        ).alias("lift"),
    )


def find_similar_sellers(
    facts: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return seller pairs whose customer sets have a Jaccard similarity of at least `min_percent` percent."""
    orders = facts.dropna(subset=["seller_id", "customer_id"])
    buyer_sets = materialize_as_parquet(
        orders.selectExpr("seller_id AS set_id", "customer_id AS element").distinct()
    )
    pairs = overlapping_sets(
        buyer_sets,
        least_overlap=lambda size: F.ceil(size * min_percent / 100),
        is_enough=lambda overlap, size_a, size_b: overlap * 100
        >= (size_a + size_b - overlap) * min_percent,
    )
    similarity = F.col("overlap") / (
        F.col("size_a") + F.col("size_b") - F.col("overlap")
    )
    return pairs.select(
        F.col("set_a").alias("seller_a"),
        F.col("set_b").alias("seller_b"),
        similarity.alias("similarity"),
    )


def resolve_customer_identities(customers: DataFrame, raw: DataFrame) -> DataFrame:
    """Cluster customer ids into connected components linked by shared email addresses."""
    decoded = decode_payloads(raw, ["customer_id", "customer_email"])
    order_emails = decoded.select(
        "customer_id", F.col("customer_email").alias("email")
    ).dropna()
    address = F.when(F.col("email").contains("@"), normalise_key("email")).alias(
        "address"
    )
    all_emails = customers.select("customer_id", "email").unionByName(order_emails)
    customer_emails = materialize_as_parquet(
        all_emails.select("customer_id", address).distinct()
    )

    # Link each customer to the smallest id sharing the address, which connects the group with one edge per customer.
    valid_emails = customer_emails.dropna()
    hubs = valid_emails.groupBy("address").agg(
        F.min("customer_id").alias("hub"), F.count("*").alias("n_users")
    )
    edges = skew_join(valid_emails, hubs.filter(F.col("n_users") > 1), ["address"])
    roots = component_roots(edges.select("customer_id", "hub")).toDF(
        "customer_id", "cluster_id"
    )

    sizes = roots.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    clustered = skew_join(roots, sizes, ["cluster_id"]).unionByName(
        sizes.withColumn("customer_id", F.col("cluster_id"))
    )
    all_customers = (
        customer_emails.select("customer_id")
        .distinct()
        .join(clustered, "customer_id", "left")
    )
    return all_customers.select(
        "customer_id",
        F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
