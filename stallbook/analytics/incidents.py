"""Group simultaneous revenue drops across sellers into incidents with a likely root cause.

A seller's candidate causes are the shop itself, its country, and the categories and products that it
depends on. A cause is significant on a day when more of its sellers dropped than their historical drop rates
can explain by chance. Each drop is attributed to its most significant cause, and a cause's consecutive days
form one incident. Sellers are only aggregated per cause, never compared pairwise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.analytics.star import with_category, with_country
from stallbook.functions.means import Mean
from stallbook.operators.anomalies import is_drop, revenue_days, with_baseline
from stallbook.operators.kpis import SELLER_DAY_KEY
from stallbook.operators.merge import last_per_key, union_by_name
from stallbook.operators.skew import skew_join
from stallbook.schemas import UNKNOWN
from stallbook.session import materialize_as_parquet

SHOP = "shop"
# A seller depends on a category or product that accounts for at least this share of its orders.
DEPENDENCE = 0.2
MIN_INCIDENT_SELLERS = 3
# Maximum daily probability of reporting an incident when sellers drop independently: once a year on average.
FALSE_ALARM_RATE = 1 / 365
N_CAUSE_TYPES = 4

CAUSE_KEY = ["cause_type", "cause"]


def assign_drops_to_incidents(
    facts: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Return every revenue drop with its `shortfall` and, where assigned, its incident, cause and `surprise` score."""
    evaluated = materialize_as_parquet(_estimate_drop_probabilities(facts))
    exposures = evaluated.join(
        materialize_as_parquet(_build_seller_exposures(facts, sellers, products)),
        "seller_id",
    )
    causes = materialize_as_parquet(
        _find_significant_causes(exposures, false_alarm_rate)
    )
    candidates = skew_join(
        exposures.filter("is_drop").select(*SELLER_DAY_KEY, *CAUSE_KEY),
        causes,
        [*CAUSE_KEY, "dt"],
    )
    attributed = materialize_as_parquet(
        last_per_key(candidates, SELLER_DAY_KEY, ["surprise", *CAUSE_KEY])
    )

    cause_days = (
        attributed.groupBy(*CAUSE_KEY, "dt")
        .count()
        .filter(F.col("count") >= MIN_INCIDENT_SELLERS)
    )
    cause_window = Window.partitionBy(*CAUSE_KEY).orderBy("dt")
    is_consecutive = F.lag("dt").over(cause_window).eqNullSafe(F.date_sub("dt", 1))
    starts = cause_days.withColumn("start", F.when(~is_consecutive, F.col("dt")))
    incident_id = F.concat_ws(" ", F.max("start").over(cause_window), *CAUSE_KEY).alias(
        "incident_id"
    )
    assignments = skew_join(
        attributed, starts.select(*CAUSE_KEY, "dt", incident_id), [*CAUSE_KEY, "dt"]
    )
    drops = evaluated.filter("is_drop").join(assignments, SELLER_DAY_KEY, "left")
    return drops.select(
        *SELLER_DAY_KEY, "shortfall", "incident_id", *CAUSE_KEY, "surprise"
    )


def summarise_incidents(assignments: DataFrame) -> DataFrame:
    """Aggregate `assign_drops_to_incidents` output per incident: cause, dates, seller and drop counts, shortfall."""
    return (
        assignments.filter(F.col("incident_id").isNotNull())
        .groupBy("incident_id", *CAUSE_KEY)
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count_distinct("seller_id").alias("n_sellers"),
            F.count("*").alias("n_anomalies"),
            F.round(F.sum("shortfall"), 2).alias("shortfall"),
            F.max(F.struct("shortfall", "seller_id"))["seller_id"].alias(
                "worst_hit_seller"
            ),
            F.max("surprise").alias("surprise"),
        )
    )


def _estimate_drop_probabilities(facts: DataFrame) -> DataFrame:
    """Estimate a smoothed leave-one-out drop probability (`chance`) for each seller-day with a non-zero baseline."""
    baseline = Mean.of("baseline")
    seller_window = Window.partitionBy("seller_id")
    evaluated = (
        with_baseline(revenue_days(facts))
        .filter(baseline.total != 0)
        .withColumn("is_drop", is_drop())
    )
    n_other_drops = F.count_if("is_drop").over(seller_window) - F.col("is_drop").cast(
        "int"
    )
    drop_probability = (n_other_drops + 1) / (F.count("*").over(seller_window) + 1)
    shortfall = baseline.shortfall(F.col("revenue"))
    return evaluated.select(
        *SELLER_DAY_KEY,
        "is_drop",
        shortfall.alias("shortfall"),
        drop_probability.alias("chance")
    )


def _build_seller_exposures(
    facts: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the candidate causes for each seller. The `DEPENDENCE` threshold limits these to twelve per seller."""
    orders = facts.filter(F.col("seller_id").isNotNull())
    product_counts = materialize_as_parquet(
        orders.groupBy("seller_id", "product_id").agg(F.count("*").alias("n"))
    )
    seller_totals = product_counts.groupBy("seller_id").agg(F.sum("n").alias("n_all"))
    categorised = with_category(product_counts, products, keys_like=product_counts)
    category_counts = categorised.groupBy("seller_id", "category").agg(
        F.sum("n").alias("n")
    )

    def filter_by_order_share(counts: DataFrame) -> DataFrame:
        with_totals = skew_join(
            counts, seller_totals, ["seller_id"], keys_like=product_counts
        )
        return with_totals.filter(F.col("n") >= DEPENDENCE * F.col("n_all"))

    def select_causes(df: DataFrame, cause_type: str, cause: Column) -> DataFrame:
        return df.select(
            "seller_id", F.lit(cause_type).alias("cause_type"), cause.alias("cause")
        )

    exposures = [
        select_causes(seller_totals, SHOP, F.lit("all")),
        select_causes(
            with_country(seller_totals, sellers), "country", F.col("country")
        ),
        select_causes(
            filter_by_order_share(category_counts), "category", F.col("category")
        ),
        select_causes(
            filter_by_order_share(product_counts), "product", F.col("product_id")
        ),
    ]
    return union_by_name(exposures).filter(F.col("cause") != UNKNOWN)


def _find_significant_causes(
    exposures: DataFrame, false_alarm_rate: float
) -> DataFrame:
    """Return the cause-days with significantly more drops than expected, with their `surprise` score.

    Applies a weighted Bonferroni correction: the false alarm rate is split equally across cause types, then across the
    causes of each type tested that day. Testing many products thus does not weaken the shop or country tests.
    """
    counts = exposures.groupBy(*CAUSE_KEY, "dt").agg(
        F.count("*").alias("n"),
        F.count_if("is_drop").alias("drops"),
        F.sum("chance").alias("expected"),
    )
    tested = materialize_as_parquet(counts.filter(F.col("n") >= MIN_INCIDENT_SELLERS))
    min_surprise = F.log(F.count("*") * N_CAUSE_TYPES / false_alarm_rate).alias(
        "least_surprise"
    )
    cutoffs = tested.groupBy("cause_type", "dt").agg(min_surprise)

    counts = tested.filter(F.col("drops") >= MIN_INCIDENT_SELLERS)
    shop = counts.filter(F.col("cause_type") == SHOP).selectExpr(
        "dt", "struct(drops, expected) AS shop"
    )
    n = F.col("n")
    n_drops = F.col("drops")
    expected = F.col("expected")
    # Scale up the expected count when sellers not exposed to the cause also dropped more often than expected.
    # Every seller is exposed to the shop, so a shop-wide drop is attributed to the shop alone.
    day_factor = F.greatest(
        (F.col("shop.drops") - n_drops + 1) / (F.col("shop.expected") - expected + 1),
        F.lit(1.0),
    )
    adjusted = skew_join(counts, shop, ["dt"]).withColumn(
        "chance", F.least(expected * day_factor / n, F.lit(0.99))
    )
    scored = adjusted.select(
        *CAUSE_KEY, "dt", _surprise_score(n, n_drops, F.col("chance")).alias("surprise")
    )
    return (
        skew_join(scored, cutoffs, ["cause_type", "dt"])
        .filter("surprise >= least_surprise")
        .drop("least_surprise")
    )


def _surprise_score(n: Column, n_drops: Column, p: Column) -> Column:
    """Return a score such that P(X >= n_drops) <= exp(-score) for X ~ Binomial(n, p), or null if n_drops <= n * p.

    The bound holds for any group size. It is the Chernoff bound on the binomial tail, tightened with Stirling's formula
    for the tail's first term and a geometric series for the remaining terms.
    """
    n_unaffected = n - n_drops
    chernoff = n_drops * F.log(n_drops / (n * p)) + F.zeroifnull(
        n_unaffected * F.log(n_unaffected / (n * (1 - p)))
    )
    geometric_sum = (n_drops + 1) * (1 - p) / (n_drops + 1 - (n + 1) * p)
    correction = F.greatest(
        F.log(F.sqrt(2 * math.pi * n_drops * n_unaffected / n) / geometric_sum),
        F.lit(0.0),
    )
    return F.when(n_drops > n * p, F.round(chernoff + correction, 3))
